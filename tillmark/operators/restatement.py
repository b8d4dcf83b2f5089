"""Incremental mart restatement, applying corrections as deltas per month, customer and product.

The totals table has one row per month, customer or product, with exactly one of the `ITEM_KEYS`
non-null.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike
from tillmark.functions.measures import sum_columns
from tillmark.functions.numbers import total
from tillmark.operators import abc_analysis, reports, rfm
from tillmark.operators.corrections import LINE_KEY, get_latest_corrections
from tillmark.operators.filters import filter_not_null
from tillmark.operators.joins import join_dimension
from tillmark.operators.lines import with_month_start
from tillmark.workspace import materialize

ITEM_KEYS = ("month_start", "customer_id", "product_id")

_AMOUNT_COLUMNS = ("net_revenue", "gross_profit", "quantity")
_SUM_COLUMNS = (*_AMOUNT_COLUMNS, "sale_count", "sale_rows")
_LINE_COLUMNS = (*LINE_KEY, "customer_id", "sale_date", *_AMOUNT_COLUMNS)
_COMPARISON_COLUMNS = ("revenue", "volume", "recency", "label")


def item_totals(sales: DataFrame) -> DataFrame:
    """Compute totals per month, per customer and per product in a single scan of the sales."""
    return _signed_totals(sales.withColumn("_sign", F.lit(1))).drop("last_removed")


def restate_totals(
    totals: DataFrame, sales: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Apply corrections incrementally to the `item_totals` of the uncorrected sales.

    Only the corrected lines are summed. `last_sale_date` is not additive, so it is recomputed for
    customers whose latest purchase may have been removed.
    """
    latest_corrections = materialize(get_latest_corrections(corrections))
    lines = sales.select(*_LINE_COLUMNS)
    corrected_keys = latest_corrections.select(*LINE_KEY)
    added = latest_corrections.filter(~F.col("is_void")).select(*_LINE_COLUMNS)
    removed = join_dimension(lines, corrected_keys, LINE_KEY, "left_semi").withColumn(
        "_sign", F.lit(-1)
    )
    deltas = _signed_totals(added.withColumn("_sign", F.lit(1)).unionByName(removed))
    max_sale_date = F.max("last_sale_date").alias("last_sale_date")
    restated = materialize(
        totals.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*ITEM_KEYS)
        .agg(
            *sum_columns(*_SUM_COLUMNS),
            max_sale_date,
            (F.max("last_removed") >= max_sale_date).alias("_in_doubt"),
        )
        .filter(F.col("sale_rows") > 0)
    )
    affected_customers = materialize(
        filter_not_null(restated.filter("_in_doubt"), "customer_id").select(
            "customer_id"
        )
    )
    customer_lines = materialize(
        join_dimension(lines, affected_customers, "customer_id", "left_semi")
    )
    current_lines = join_dimension(
        customer_lines, corrected_keys, LINE_KEY, "left_anti"
    ).unionByName(added)
    recomputed_dates = current_lines.groupBy("customer_id").agg(
        F.max("sale_date").alias("_found")
    )
    last_sale_date = F.when(F.col("_in_doubt"), F.col("_found")).otherwise(
        F.col("last_sale_date")
    )
    joined = join_dimension(restated, materialize(recomputed_dates), "customer_id")
    return joined.withColumn("last_sale_date", last_sale_date).to(
        totals.schema.toNullable()
    )


def monthly_mart(totals: DataFrame) -> DataFrame:
    """Build the monthly mart from a totals table."""
    month_columns = F.year("month_start").alias("sale_year"), F.month(
        "month_start"
    ).alias("sale_month")
    months = filter_not_null(totals, "month_start").select(
        *month_columns, *_AMOUNT_COLUMNS, "sale_count"
    )
    return reports.with_average_ticket(months)


def customer_mart(totals: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Build the customer mart from a totals table. Any change can shift everyone's quintiles."""
    column_mapping = {"sale_count": "frequency", "net_revenue": "monetary"}
    customers = rfm.with_recency(
        filter_not_null(totals, "customer_id").withColumnsRenamed(column_mapping), as_of
    )
    return rfm.rfm_segments(
        rfm.rfm_scores(customers.select("customer_id", *rfm.MEASURES))
    )


def product_mart(totals: DataFrame) -> DataFrame:
    """Build the product mart from a totals table."""
    products = filter_not_null(totals, "product_id").select(
        "product_id", "net_revenue", "quantity"
    )
    return abc_analysis.with_abc_classes(products)


def mart_items(
    monthly: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Union the three marts in a common schema: mart, item, revenue, volume, recency and label."""
    month_key = F.format_string("%04d-%02d", *reports.MONTH_KEYS)
    null_value = F.lit(None)
    customer_key = F.col("customer_id").cast("string")
    product_key = F.col("product_id").cast("string")
    marts = [
        monthly.select(
            F.lit("monthly"),
            month_key,
            "net_revenue",
            "sale_count",
            null_value,
            null_value,
        ),
        customers.select(
            F.lit("rfm"), customer_key, "monetary", "frequency", "recency", "segment"
        ),
        products.select(
            F.lit("abc"),
            product_key,
            "net_revenue",
            "quantity",
            null_value,
            "abc_class",
        ),
    ]
    return reduce(
        DataFrame.union,
        (mart.toDF("mart", "item", *_COMPARISON_COLUMNS) for mart in marts),
    )


def compare_items(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `mart_items` snapshots, returning each item's `change` type and both its values."""
    old, new = (
        items.select("mart", "item", F.struct(*_COMPARISON_COLUMNS).alias(side))
        for side, items in (("before", before), ("after", after))
    )
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.isnull("after"), "deleted")
        .when(F.col("before") != F.col("after"), "updated")
        .otherwise("unchanged")
    )
    sides = ("before", "after")
    value_columns = [
        F.col(side)[name].alias(f"{name}_{side}")
        for name in _COMPARISON_COLUMNS
        for side in sides
    ]
    joined = old.join(new, ["mart", "item"], "full")
    return joined.select("mart", "item", change_type.alias("change"), *value_columns)


def _signed_totals(lines: DataFrame) -> DataFrame:
    sign = F.col("_sign")
    sale_date = F.col("sale_date")
    grouped = with_month_start(lines).groupingSets(
        [[key] for key in ITEM_KEYS], *ITEM_KEYS
    )
    return grouped.agg(
        *(total(sign * F.col(column)).alias(column) for column in _AMOUNT_COLUMNS),
        total(F.when(F.isnotnull("sale_id"), sign)).alias("sale_count"),
        total(sign).alias("sale_rows"),
        F.max(F.when(sign > 0, sale_date)).alias("last_sale_date"),
        F.max(F.when(sign < 0, sale_date)).alias("last_removed"),
    ).dropna("all", subset=ITEM_KEYS)
