"""Report measures for arbitrary groupings and their subtotals."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.numbers import safe_divide
from tillmark.operators.attributes import sum_by_attributes
from tillmark.operators.filters import filter_not_null


def sales_measures(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, cost, profit, margin, average order value and sale line count per group."""
    return sales.groupBy(*by).agg(
        measures.gross_revenue(),
        measures.net_revenue(),
        measures.total_cost(),
        measures.gross_profit(),
        measures.gross_margin(),
        measures.average_order_value(),
        measures.sales_count(),
    )


def discount_measures(
    sales: DataFrame, by: Sequence[str] = (), **dimensions: DataFrame
) -> DataFrame:
    """Compute gross revenue, revenue lost to discounts and average discount per group."""
    discount_aggs = F.sum("discount").alias("_discounts"), F.count("discount").alias(
        "_lines"
    )
    aggregates = [measures.gross_revenue(), measures.discount_loss(), *discount_aggs]
    average_discount = safe_divide(F.col("_discounts"), F.col("_lines"), default=None)
    totals = sum_by_attributes(sales, by, aggregates, **dimensions)
    return totals.withColumn("average_discount", average_discount).drop(
        "_discounts", "_lines"
    )


def measures_cube(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the core measures over the cube of `by`; `all_<column>` flags a rolled-up column."""
    additive_columns = ["gross_revenue", "net_revenue", "gross_profit"]
    return (
        sales.groupBy(*by)
        .agg(measures.gross_revenue(), measures.net_revenue(), measures.gross_profit())
        .select(_explode_grouping_sets(by), *additive_columns)
        .unionByName(_receipts_per_level(sales, by), allowMissingColumns=True)
        .groupBy(*(f"all_{column}" for column in by), *by)
        .agg(
            *measures.sum_columns(*additive_columns),
            safe_divide(F.sum("gross_profit"), F.sum("net_revenue")).alias(
                "gross_margin"
            ),
            *measures.sum_columns("receipts"),
            safe_divide(F.sum("gross_revenue"), F.sum("receipts")).alias(
                "average_order_value"
            ),
        )
    )


def _receipts_per_level(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return partial `receipts` counts that sum to the exact distinct count per cell and subtotal.

    `cube` with a distinct count shuffles each sale once per grouping set. Here each receipt is
    shuffled once with its set of cells, which is bounded by the cube size regardless of line
    count. Receipts with identical sets are counted together, and only those counts are exploded.
    """
    return (
        filter_not_null(sales, "sale_id")
        .groupBy("sale_id")
        .agg(F.sort_array(F.collect_set(F.struct(*by))).alias("_cells"))
        .groupBy("_cells")
        .agg(F.min("sale_id").alias("_set_id"), F.count("*").alias("receipts"))
        .select("_set_id", "receipts", F.inline("_cells"))
        .select("_set_id", "receipts", _explode_grouping_sets(by))
        .distinct()
        .drop("_set_id")
    )


def _explode_grouping_sets(by: Sequence[str]) -> Column:
    """Explode a row into one row per grouping set of `by`, with its rollup flags and keys."""
    grouping_sets = []
    for rollup_mask in product((False, True), repeat=len(by)):
        flags = {column: F.lit(flag) for column, flag in zip(by, rollup_mask)}
        flag_columns = [flags[column].alias(f"all_{column}") for column in by]
        key_columns = [
            F.when(~flags[column], F.col(column)).alias(column) for column in by
        ]
        grouping_sets.append(F.struct(*flag_columns, *key_columns))
    return F.inline(F.array(*grouping_sets))
