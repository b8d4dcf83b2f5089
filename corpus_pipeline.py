"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one. `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.decontamination import decontaminate
from tillmark.llm.jaccard_join import drop_near_duplicates
from tillmark.llm.mixing import cyclic_weights, mix_sources, replicate_rows
from tillmark.llm.parcels import materialize_and_free_shuffle
from tillmark.llm.quality_classifier import fit_quality_model, score_quality
from tillmark.llm.queries import SHARDS, SOURCE_WEIGHTS, read, training_labels
from tillmark.llm.sharding import assign_shards, write_shards
from tillmark.session import build_session
from tillmark.workspace import disposable_intermediates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Without usable labels, all documents are kept."""
    model = fit_quality_model(docs, training_labels(spark, sf_dir))
    return (
        score_quality(_to_operator_input(docs), model)
        .filter(F.col("predicted") == 1)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate group, and all rows with a null doc_id."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap the benchmark, as the remaining text may leak answers."""
    flagged_df = decontaminate(
        _to_operator_input(docs), read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the source weights. Drop texts with no words."""
    mixed_df = mix_sources(
        _to_operator_input(docs), cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return replicate_rows(mixed_df).select("row.*")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and a slot to every row, placing duplicates independently."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting all columns in `row` so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))


def main() -> None:
    """Run the pipeline from the command line and write the shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to store the shards")
    args = parser.parse_args()
    with build_session() as spark, disposable_intermediates(spark):
        write_shards(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
