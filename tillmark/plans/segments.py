"""Reports on the RFM scores and segments of the customer base."""

from calendar import monthrange
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import DateLike, resolve_report_year
from tillmark.operators import rfm
from tillmark.operators.attributes import with_attributes
from tillmark.plans.common import cast_decimals_to_double, load_or_build_mart
from tillmark.sources.schemas import PRODUCTS, RFM_MART, SALES
from tillmark.sources.tables import read_table, read_tables
from tillmark.workspace import materialize


def rfm_metrics(
    spark: SparkSession, data_dir: str, as_of: DateLike | None = None
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value, without scores."""
    return cast_decimals_to_double(
        rfm.rfm_metrics(read_table(spark, data_dir, SALES), as_of)
    )


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: DateLike | None = None
) -> DataFrame:
    """Compute RFM scores from approximate quintiles to avoid sorting a large customer base."""
    metrics = rfm.rfm_metrics(read_table(spark, data_dir, SALES), as_of)
    return cast_decimals_to_double(rfm.approx_rfm_scores(metrics))


def segment_distribution(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Count customers per segment in the customer mart, largest segment first."""
    if marts_dir is not None:
        return rfm.segment_distribution(read_table(spark, marts_dir, RFM_MART))
    metrics = materialize(rfm.rfm_metrics(read_table(spark, data_dir, SALES), as_of))
    return rfm.segment_distribution(rfm.with_segment(metrics))


def segment_summary(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Return the size and current mean revenue and frequency of each customer mart segment."""
    build = partial(rfm.customer_mart, as_of=as_of)
    mart = load_or_build_mart(spark, RFM_MART, marts_dir, data_dir, build)
    return rfm.segment_summary(mart, read_table(spark, data_dir, SALES))


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Compute customer migration between segments over the given year."""
    sales = read_table(spark, data_dir, SALES)
    year = resolve_report_year(year)
    return rfm.segment_migration(sales, date(year - 1, 12, 31), date(year, 12, 31))


def rfm_segment_history(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return month-end snapshots of each segment's size and value for the given year."""
    year = resolve_report_year(year)
    month_ends = [
        date(year, month, monthrange(year, month)[1]) for month in range(1, 13)
    ]
    return cast_decimals_to_double(
        rfm.segment_history(read_table(spark, data_dir, SALES), month_ends)
    )


def segment_category_mix(
    spark: SparkSession, data_dir: str, as_of: DateLike | None = None
) -> DataFrame:
    """Break down each segment's spend by product category."""
    sales = with_attributes(*read_tables(spark, data_dir, SALES, PRODUCTS))
    return cast_decimals_to_double(rfm.segment_mix(sales, "category", as_of))
