"""Merge corrections into sale lines with last-write-wins semantics.

A ledger is the sales table with three extra columns: the `correction_id` and `corrected_at` of
the row's source correction, and `is_void`. Cancelled lines are kept as tombstones (void rows) so
that a late-arriving older correction, or the original line, cannot restore them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.joins import join_dimension
from tillmark.operators.ordering import top_per_group
from tillmark.workspace import materialize

LINE_KEY = ("sale_id", "product_id")
_VERSION_COLUMNS = ("corrected_at", "correction_id")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each line, breaking ties by highest `correction_id`."""
    return top_per_group(
        corrections, list(map(F.desc, _VERSION_COLUMNS)), 1, LINE_KEY
    ).drop("place")


def ledger_entries(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union sales and corrections into the ledger schema, without applying the corrections."""
    lines = sales.withColumn("is_void", F.lit(False))
    return lines.unionByName(corrections, allowMissingColumns=True).select(
        *lines.columns, *_VERSION_COLUMNS
    )


def post_entries(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge entries into the ledger; a line's latest correction replaces all its other rows.

    The result is independent of batch order, and applying a correction is idempotent.
    """
    rows = ledger.unionByName(entries, allowMissingColumns=True)
    is_correction = F.col("correction_id").isNotNull()
    latest = materialize(get_latest_corrections(rows.filter(is_correction)))
    unchanged = join_dimension(
        rows.filter(~is_correction), latest.select(*LINE_KEY), LINE_KEY, "left_anti"
    )
    return latest.unionByName(unchanged)


def current_sales(ledger: DataFrame) -> DataFrame:
    """Return the ledger's non-void sale lines with an `is_corrected` flag."""
    flagged = ledger.withColumn("is_corrected", F.col("correction_id").isNotNull())
    return flagged.filter(~F.col("is_void")).drop(*_VERSION_COLUMNS, "is_void")
