"""Cohort analysis: first purchases, monthly cohorts and customer retention.

Per-customer windows run on one row per month, so partition size is bounded by the number of
months, however many sale lines the customer has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import (
    DateLike,
    resolve_as_of_date,
    count_month_boundaries,
    month_bounds,
    month_start,
)
from tillmark.functions.measures import gross_revenue, sum_columns
from tillmark.functions.numbers import safe_divide
from tillmark.operators.calendar import (
    fill_calendar,
    filter_to_calendar,
    previous_month_value,
)
from tillmark.operators.filters import filter_not_null
from tillmark.operators.joins import join_dimension
from tillmark.operators.lines import with_month_start
from tillmark.workspace import materialize


def first_purchase(sales: DataFrame) -> DataFrame:
    """Return each customer's `first_purchase_date`. Pass the full history and filter afterwards."""
    return (
        filter_not_null(sales, "customer_id", "sale_date")
        .groupBy("customer_id")
        .agg(F.min("sale_date").alias("first_purchase_date"))
    )


def with_first_purchase(sales: DataFrame) -> DataFrame:
    """Add the customer's `first_purchase_date` and an `is_first_day` flag to each sale line."""
    is_first_day = F.coalesce(
        F.col("sale_date") == F.col("first_purchase_date"), F.lit(False)
    )
    joined = join_dimension(sales, materialize(first_purchase(sales)), "customer_id")
    return joined.select(
        *sales.columns, "first_purchase_date", is_first_day.alias("is_first_day")
    )


def cohort_index(sales: DataFrame) -> DataFrame:
    """Return one row per customer and purchase month, indexed by months since first purchase."""
    return _customer_months(sales).drop("gross_revenue")


def cohort_matrix(sales: DataFrame) -> DataFrame:
    """Compute customer count, retention rate and revenue per cohort month and cohort index."""
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        _customer_months(sales)
        .groupBy(
            month_start("first_purchase_date").alias("cohort_month"), "cohort_index"
        )
        .agg(F.count("*").alias("customers"), *sum_columns("gross_revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "cohort_index",
            "customers",
            "cohort_size",
            (F.col("customers") / F.col("cohort_size")).alias("retention"),
            "gross_revenue",
        )
    )


def customer_retention(
    sales: DataFrame,
    calendar: DataFrame,
    by: Sequence[str] = (),
    members: DataFrame | None = None,
) -> DataFrame:
    """Compute, per month, the share of each group's previous-month buyers that it retained."""
    customer_window = Window.partitionBy(*by, "customer_id").orderBy("month_start")
    month_gap = count_month_boundaries(
        F.lag("month_start").over(customer_window), "month_start"
    )
    counts = (
        _monthly_buyers(sales, calendar, by)
        .withColumn("_gap", month_gap)
        .groupBy(*by, "month_start")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(F.col("_gap") == 1).alias("retained_buyers"),
        )
    )
    previous_buyers = previous_month_value("buyers", by).alias("previous_buyers")
    return (
        fill_calendar(counts, calendar, by, "month", members)
        .select(*by, "month_start", "buyers", previous_buyers, "retained_buyers")
        .withColumn(
            "retention", safe_divide(F.col("retained_buyers"), F.col("previous_buyers"))
        )
    )


def retention_ratio(
    sales: DataFrame,
    calendar: DataFrame,
    as_of: DateLike | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Divide the buyer count of the month before `as_of` by each row's previous-month count.

    The two buyer sets are not intersected, so the ratio can exceed 1; see `customer_retention`.
    """
    ref_month, _ = month_bounds(F.lit(resolve_as_of_date(as_of)), -1)
    counts = _monthly_buyers(sales, calendar, by).groupBy(*by, "month_start").count()
    ref_count = F.when(F.col("month_start") == ref_month, F.col("count")).otherwise(0)
    ratio = safe_divide(F.col("reference_buyers"), F.col("previous_buyers"))
    return (
        fill_calendar(counts, calendar, by, "month")
        .select(
            *by,
            "month_start",
            previous_month_value("count", by).alias("previous_buyers"),
            F.max(ref_count).over(Window.partitionBy(*by)).alias("reference_buyers"),
        )
        .withColumn("retention_ratio", ratio)
    )


def _customer_months(sales: DataFrame) -> DataFrame:
    first_purchase_date = F.min("_first").over(Window.partitionBy("customer_id"))
    return (
        with_month_start(filter_not_null(sales, "customer_id", "sale_date"))
        .groupBy("customer_id", "month_start")
        .agg(
            F.min("sale_date").alias("_first"),
            F.max("sale_date").alias("last_sale_date"),
            gross_revenue(),
        )
        .withColumn("_first", first_purchase_date)
        .withColumnRenamed("_first", "first_purchase_date")
        .withColumn(
            "cohort_index",
            count_month_boundaries("first_purchase_date", "last_sale_date"),
        )
    )


def _monthly_buyers(
    sales: DataFrame, calendar: DataFrame, by: Sequence[str]
) -> DataFrame:
    customer_sales = filter_to_calendar(filter_not_null(sales, "customer_id"), calendar)
    return (
        with_month_start(customer_sales)
        .select(*by, "customer_id", "month_start")
        .distinct()
    )
