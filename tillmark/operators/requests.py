"""Batch processing of saved report requests, using one query plan for any number of requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import parse_iso_date
from tillmark.functions.measures import sum_columns
from tillmark.operators.filters import MAX_REPORT_ROWS, filter_not_null
from tillmark.operators.ordering import top_per_group
from tillmark.operators.products import (
    best_selling_first,
    join_products,
    product_totals,
)
from tillmark.operators.reports import (
    KPI_COMPONENTS,
    kpi_metrics,
    kpi_sums,
    month_desc_order,
)
from tillmark.workspace import materialize

DEFAULT_MONTHS = 12
DEFAULT_PRODUCTS = 10

# Epoch days outside the valid date range. Only a fully unbounded range includes undated sales.
_NULL_DAY_SENTINEL = -(2**32)
_MAX_DAY_SENTINEL = 2**32
_DAYS_PER_BUCKET = 16


def serve_kpi_requests(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the KPIs for each `kpis` request's date range, or nulls if a bound is invalid.

    Sales are pre-aggregated into daily components, whose size is bounded by the calendar rather
    than by sales volume. The range join then runs as an equi-join on fixed-width date buckets.
    """
    components = materialize(
        _daily_kpi_components(sales).withColumn("_bucket", _bucket(F.col("_day")))
    )
    covered_buckets = F.filter(
        "_buckets",
        lambda bucket: bucket.between(_bucket(F.col("_from")), _bucket(F.col("_to"))),
    )
    ranges = (
        _parse_date_ranges(requests.filter(F.col("report_name") == "kpis"))
        .withColumn("_buckets", components.agg(F.collect_set("_bucket")).scalar())
        .withColumn("_covered", F.explode_outer(covered_buckets))
    )
    join_conditions = [
        F.col("_covered") == F.col("_bucket"),
        F.col("_day").between(F.col("_from"), F.col("_to")),
        F.col("_previous_day").isNull() | (F.col("_previous_day") < F.col("_from")),
    ]
    return (
        ranges.join(components, join_conditions, "left")
        .groupBy("request_id", "is_valid")
        .agg(*sum_columns(*KPI_COMPONENTS))
        .withColumn("_figures", F.when(F.col("is_valid"), F.struct(*kpi_metrics())))
        .select("request_id", "is_valid", "_figures.*")
    )


def serve_monthly_requests(requests: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return the latest monthly mart rows for each `monthly` request's year and limit."""
    return _serve_top_n_requests(
        requests.filter(F.col("report_name") == "monthly"),
        monthly,
        month_desc_order(),
        filter_column="sale_year",
        no_filter=F.lit(0),
        default_limit=DEFAULT_MONTHS,
    )


def top_product_requests(
    requests: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the best-selling products for each `top_products` request's category and limit."""
    return _serve_top_n_requests(
        requests.filter(F.col("report_name") == "top_products"),
        join_products(product_totals(sales), products),
        best_selling_first(),
        filter_column="category",
        no_filter=F.lit(""),
        default_limit=DEFAULT_PRODUCTS,
    )


def _serve_top_n_requests(
    requests: DataFrame,
    candidates: DataFrame,
    order_by: list[Column],
    filter_column: str,
    no_filter: Column,
    default_limit: int,
) -> DataFrame:
    """Rank candidates once overall and once per filter value, then return each request's top N."""
    scopes = F.array_distinct(F.array(no_filter, F.coalesce(filter_column, no_filter)))
    scoped_candidates = candidates.withColumn("_scope", F.explode(scopes))
    valid_requests = requests.select(
        "request_id",
        F.coalesce(filter_column, no_filter).alias("_scope"),
        F.coalesce("row_limit", F.lit(default_limit)).alias("_limit"),
    ).filter(F.col("_limit").between(0, MAX_REPORT_ROWS))
    return (
        valid_requests.join(
            top_per_group(scoped_candidates, order_by, MAX_REPORT_ROWS, ["_scope"]),
            "_scope",
        )
        .filter(F.col("place") <= F.col("_limit"))
        .select("request_id", "place", *candidates.columns)
    )


def _parse_date_ranges(requests: DataFrame) -> DataFrame:
    start_text, end_text = (
        F.nullif(column, F.lit("")) for column in ("start_text", "end_text")
    )
    start, end = (
        _to_epoch_day(parse_iso_date(text)) for text in (start_text, end_text)
    )
    is_valid = (start_text.isNull() == start.isNull()) & (
        end_text.isNull() == end.isNull()
    )
    default_start = F.when(end.isNull(), _NULL_DAY_SENTINEL).otherwise(
        _NULL_DAY_SENTINEL + 1
    )
    return requests.select(
        "request_id",
        is_valid.alias("is_valid"),
        F.when(is_valid, F.coalesce(start, default_start)).alias("_from"),
        F.coalesce(end, F.lit(_MAX_DAY_SENTINEL)).alias("_to"),
    )


def _daily_kpi_components(sales: DataFrame) -> DataFrame:
    """Return daily KPI totals, plus daily customer counts grouped by previous purchase day.

    Within a range, each buyer has exactly one purchase day whose previous purchase day is null or
    before the range. The exact distinct customer count for any range is therefore a sum.
    """
    sales_with_day = sales.withColumn(
        "_day", F.coalesce(_to_epoch_day(F.col("sale_date")), F.lit(_NULL_DAY_SENTINEL))
    )
    customer_counts = (
        filter_not_null(sales_with_day, "customer_id")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("_day")).alias("_days"))
        .select("_days", F.posexplode("_days").alias("_position", "_day"))
        .groupBy("_day", F.get("_days", F.col("_position") - 1).alias("_previous_day"))
        .agg(F.count("*").alias("customers"))
    )
    return (
        sales_with_day.groupBy("_day")
        .agg(*kpi_sums())
        .unionByName(customer_counts, allowMissingColumns=True)
    )


def _to_epoch_day(day: Column) -> Column:
    return F.unix_date(day).cast("bigint")


def _bucket(epoch_day: Column) -> Column:
    return F.floor(epoch_day / _DAYS_PER_BUCKET)
