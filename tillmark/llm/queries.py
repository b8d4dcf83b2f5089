"""Queries that run each operator on a directory's full tables, with one result per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.columns import text_or_empty
from tillmark.llm.decontamination import decontaminate
from tillmark.llm.html_extraction import extract_main_text
from tillmark.llm.jaccard_join import group_near_duplicates
from tillmark.llm.labels import held_out
from tillmark.llm.mixing import cyclic_weights, mix_sources
from tillmark.llm.quality_classifier import fit_quality_model, score_quality
from tillmark.llm.quality_rules import apply_rules
from tillmark.llm.sharding import assign_shards
from tillmark.llm.substring_dedup import remove_repeated_windows
from tillmark.llm.suffix_dedup import remove_repeated_bytes
from tillmark.llm.toxicity import fit_lexicon, score_toxicity
from tillmark.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read(spark, data_dir, "labels").filter(~held_out())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality rules."""
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < 20) | (100 * n_repeat_words > 30 * n_words)
    return apply_rules(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    grouped_df = group_near_duplicates(read(spark, data_dir, "documents"))
    return grouped_df.select("doc_id", "n_shingles", "component_id")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and assignment to one of eight row-balanced shards."""
    text_bytes = text_or_empty().cast("binary")
    manifest_df = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes) + 1).cast("long").alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(manifest_df, SHARDS).select(
        *manifest_df.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    flagged_df = decontaminate(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training folds."""
    docs = read(spark, data_dir, "documents")
    return _select_score_columns(
        score_toxicity(docs, fit_lexicon(docs, training_labels(spark, data_dir)))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    docs = read(spark, data_dir, "documents")
    mixed_df = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    n_sampled = F.col("copies") * F.col("size")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled.alias("taken"), "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training folds."""
    docs = read(spark, data_dir, "documents")
    return _select_score_columns(
        score_quality(docs, fit_quality_model(docs, training_labels(spark, data_dir)))
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeated_windows(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def _select_score_columns(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
