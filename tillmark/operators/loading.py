"""Classify the rows of every source and route them to the trusted sales or to quarantine."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.measures import sum_columns
from tillmark.operators import feed
from tillmark.operators.corrections import LINE_KEY, get_latest_corrections
from tillmark.operators.joins import fits_broadcast, join_dimension
from tillmark.operators.lines import with_month_start
from tillmark.operators.quality import with_rejection_reasons
from tillmark.sources.schemas import CORRECTIONS, FEED, SALE_COLUMNS, SALES
from tillmark.workspace import materialize

LOADED = "loaded"

# A row's duplicates are exploded in chunks of this size, so no single array holds them all.
_DUPLICATES_PER_CHUNK = 100_000


def classify_rows(
    sales: DataFrame,
    exports: DataFrame,
    corrections: DataFrame,
    dimensions: Mapping[str, DataFrame],
    read_once: bool = False,
) -> DataFrame:
    """Return each distinct row with its `source`, `outcome` and `duplicates` count.

    The first matching outcome applies: `unreadable` (an export line that cannot be parsed),
    `superseded` (replaced by a later correction), `void` (a voiding correction), `quarantined`
    (fails a `with_rejection_reasons` rule), otherwise `loaded`. A quarantined correction still
    supersedes earlier rows.

    Hot and orphan keys are detected from the sales' key columns before the aggregation and joins,
    so those run only once. Set `read_once` for formats without cheap column pruning, such as CSV.
    """
    parsed = materialize(feed.parse_feed(exports)).withColumn(
        "source", F.lit(FEED.name)
    )
    lines = _union_by_name(
        sales.withColumn("source", F.lit(SALES.name)), parsed.filter("outcome = 'ok'")
    )
    deduplicated = lines.groupBy("source", *SALE_COLUMNS).agg(
        (F.count("*") - 1).alias("duplicates")
    )

    corrections = corrections.select(
        *CORRECTIONS.columns, F.lit(CORRECTIONS.name).alias("source")
    )
    latest_corrections = materialize(get_latest_corrections(corrections))
    superseded = F.lit("superseded").alias("outcome")
    corrected_keys = latest_corrections.select(*LINE_KEY, superseded)
    # A broadcast join would otherwise run in the aggregation's tasks and raise their memory use.
    if read_once or fits_broadcast(corrected_keys):
        lines = deduplicated = materialize(deduplicated)
    readable = _union_by_name(
        join_dimension(deduplicated, corrected_keys, LINE_KEY, origin=lines),
        corrections.join(latest_corrections, "correction_id", "left_anti").select(
            "*", superseded
        ),
        latest_corrections.withColumn("outcome", F.when(F.col("is_void"), "void")),
    ).select("source", "outcome", "duplicates", *SALE_COLUMNS)

    validation_outcome = F.when(F.isnull("reasons"), LOADED).otherwise("quarantined")
    source_rows = _union_by_name(
        lines.select(*SALE_COLUMNS), corrections.select(*SALE_COLUMNS)
    )
    validated = with_rejection_reasons(readable, dimensions, origin=source_rows)
    classified = validated.withColumn(
        "outcome", F.coalesce("outcome", validation_outcome)
    )
    unreadable = feed.rejected_lines(parsed).withColumnRenamed("outcome", "reasons")
    return _union_by_name(
        classified, unreadable.withColumn("outcome", F.lit("unreadable"))
    )


def loaded_rows(classified: DataFrame) -> DataFrame:
    """Return the trusted sales, each with its source."""
    return classified.filter(F.col("outcome") == LOADED).select(*SALE_COLUMNS, "source")


def holds_back() -> Column:
    """Return a predicate for classified rows that are rejected or have duplicates to reject."""
    return (F.col("outcome") != LOADED) | (F.coalesce("duplicates", F.lit(0)) > 0)


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Return all rows not loaded, with one row per duplicate and unreadable lines as raw text."""
    # Index 0 is the original row, and its duplicates are numbered from 1.
    first = (F.col("outcome") == LOADED).cast("long")
    last = F.coalesce("duplicates", F.lit(0))
    index = F.col("_copy")
    step = F.lit(_DUPLICATES_PER_CHUNK)
    return (
        classified.filter(holds_back())
        .withColumn("_copy", F.explode(F.sequence(first, last, step)))
        .withColumn(
            "_copy", F.explode(F.sequence(index, F.least(index + step - 1, last)))
        )
        .withColumn(
            "outcome", F.when(index > 0, "duplicate").otherwise(F.col("outcome"))
        )
        .drop("duplicates", "_copy")
    )


def summarize_load(loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Aggregate row count and net revenue by source, outcome and month of sale."""
    rows = with_month_start(
        _union_by_name(loaded.withColumn("outcome", F.lit(LOADED)), rejected)
    )
    aggregates = F.count("*").alias("row_count"), *sum_columns("net_revenue")
    return rows.groupBy("source", "outcome", "month_start").agg(*aggregates)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
