from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, outcome, generate_overlapping_rows
from tests.llm.test_decontamination import brute_force_decontaminate
from tests.llm.test_jaccard_join import brute_force_groups
from tillmark.llm import queries


def test_each_stage_applies_to_previous_stage_output(spark, small_dir):
    docs = queries.read(spark, small_dir, "documents")
    high_quality_df = docs.join(
        queries.quality_scores(spark, small_dir).filter("predicted = 1"), "doc_id"
    )
    rows = high_quality_df.select("doc_id", "text").collect()
    deduped_ids = {component for *_, component in brute_force_groups(rows)}
    items = (
        queries.read(spark, small_dir, "benchmark").select("item_id", "text").collect()
    )
    clean_ids = deduped_ids - {
        doc_id
        for doc_id, _, n_hit, *_ in brute_force_decontaminate(rows, items)
        if n_hit
    }
    assert docs.count() > len(rows) > len(deduped_ids) > len(clean_ids)
    clean_df = docs.filter(F.col("doc_id").isin(clean_ids))
    mixed_df = corpus_pipeline.mix_to_weights(spark, clean_df, small_dir)

    result = corpus_pipeline.run(spark, small_dir)
    row_counts = Counter(result.select(docs.columns).collect())
    assert row_counts == Counter(mixed_df.collect()) and max(row_counts.values()) in (
        2,
        3,
    )
    positions = [8 * row.slot + row.shard for row in result.collect()]
    assert sorted(positions) == list(range(row_counts.total()))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
@pytest.mark.parametrize(
    "rows", [generate_overlapping_rows(), []], ids=["awkward", "empty"]
)
def test_stages_preserve_input_columns_and_values(spark, small_dir, name, stage, rows):
    user_columns = ["row", "score", "size", "copies", "contaminated", "component_id"]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(user_columns, F.lit("mine"))
    )
    result = stage(spark, docs, small_dir)
    row_counts = outcome(result, "doc_id", "text", *user_columns)
    assert result.columns == docs.columns or name == "sharding"
    assert bool(row_counts) == bool(rows) and set(row_counts) <= {
        (*row, *["mine"] * len(user_columns)) for row in rows
    }
    if name == "jaccard_join" and rows:
        deduped_ids = {component for *_, component in brute_force_groups(rows)}
        assert Counter(row[0] for row in row_counts.elements()) == Counter(
            [*deduped_ids, None]
        )
