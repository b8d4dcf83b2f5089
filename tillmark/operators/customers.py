"""Customer metrics: active and new customers, distinct buyers, and lifetime value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.dates import DateLike, resolve_as_of_date
from tillmark.functions.numbers import safe_divide
from tillmark.operators.filters import filter_not_null
from tillmark.operators.joins import join_dimension
from tillmark.operators.lines import with_month_start

ACTIVE_STATUS = "Ativo"
# Default assumptions for customer lifetime value.
REPURCHASE_RATE = 0.3
LIFETIME_MONTHS = 24

# HyperLogLog sketches with 2 ** 14 registers take 16 KB each and have a standard error of 0.8%.
_SKETCH_PRECISION = 14


def has_status(status: str) -> Column:
    """Return a case-insensitive predicate matching customers with the given status."""
    return F.lower("status") == status.lower()


def sales_of_customers(
    sales: DataFrame, customers: DataFrame, predicate: Column
) -> DataFrame:
    """Return the sales of customers with at least one row matching `predicate`."""
    matching_ids = customers.filter(predicate).select("customer_id").distinct()
    return join_dimension(sales, matching_ids, "customer_id", "left_semi").select(
        *sales.columns
    )


def active_customers(
    sales: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
    status: str = ACTIVE_STATUS,
) -> DataFrame:
    """Count distinct active buyers per group."""
    return revenue_per_customer(sales, customers, by, status).select(
        *by, "active_customers"
    )


def revenue_per_customer(
    sales: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
    status: str = ACTIVE_STATUS,
) -> DataFrame:
    """Count active buyers per group and divide the gross revenue of all its sales by that count."""
    revenue_per_buyer = safe_divide(F.col("gross_revenue"), F.col("active_customers"))
    return (
        _flag_matching_buyers(sales, customers, has_status(status), by)
        .groupBy(*by)
        .agg(
            F.count("_passes").alias("active_customers"),
            *measures.sum_columns("gross_revenue")
        )
        .withColumn("revenue_per_customer", revenue_per_buyer)
    )


def new_customers(
    sales: DataFrame,
    customers: DataFrame,
    as_of: DateLike | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count distinct buyers per group, and those who signed up month-to-date through `as_of`."""
    as_of_date = resolve_as_of_date(as_of)
    is_new = F.col("signup_date").between(as_of_date.replace(day=1), as_of_date)
    return (
        _flag_matching_buyers(sales, customers, is_new, by)
        .groupBy(*by)
        .agg(
            F.count("customer_id").alias("buyers"),
            F.count("_passes").alias("new_customers"),
        )
    )


def customer_lifetime_value(
    sales: DataFrame,
    repurchase_rate: float = REPURCHASE_RATE,
    months: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Compute each customer's average ticket per purchase day and lifetime value over `months`."""
    average_ticket = safe_divide(F.col("net_revenue"), F.col("purchase_days"))
    lifetime_value = average_ticket * F.col("purchase_days") * repurchase_rate * months
    return (
        filter_not_null(sales, "customer_id")
        .groupBy("customer_id")
        .agg(
            measures.net_revenue(),
            F.count_distinct("sale_date").cast("int").alias("purchase_days"),
        )
        .withColumns(
            {"average_ticket": average_ticket, "lifetime_value": lifetime_value}
        )
    )


def approx_distinct_buyers(sales: DataFrame, column: str = "store_id") -> DataFrame:
    """Estimate monthly, year-to-date and cumulative distinct buyers, by `column` and overall.

    The overall rows have a null `column`. Only one HyperLogLog sketch per value and month is
    shuffled; the totals and the running counts are unions of those sketches.
    """
    sketches = (
        with_month_start(filter_not_null(sales, column, "sale_date", "customer_id"))
        .groupBy(column, "month_start")
        .agg(F.hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("_sketch"))
        .groupingSets([[column, "month_start"], ["month_start"]], column, "month_start")
        .agg(F.hll_union_agg("_sketch").alias("_sketch"))
    )

    def estimate_running_count(*partition_columns: Column | str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy("month_start")
        return F.hll_sketch_estimate(F.hll_union_agg("_sketch").over(window))

    return sketches.select(
        column,
        "month_start",
        F.hll_sketch_estimate("_sketch").alias("month_buyers"),
        estimate_running_count(column, F.year("month_start")).alias("ytd_buyers"),
        estimate_running_count(column).alias("cumulative_buyers"),
    )


def _flag_matching_buyers(
    sales: DataFrame, customers: DataFrame, predicate: Column, by: Sequence[str]
) -> DataFrame:
    """Return one row per group and customer, with `_passes` non-null where `predicate` matches.

    Pre-aggregating avoids join skew: even the walk-in account has only one row per group.
    """
    matching_ids = customers.filter(predicate).select("customer_id").distinct()
    buyers = sales.groupBy(*by, "customer_id").agg(measures.gross_revenue())
    return buyers.join(
        matching_ids.withColumn("_passes", F.lit(True)), "customer_id", "left"
    )
