"""Management reports on revenue and profit as recorded at the point of sale."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import DateLike, resolve_report_period
from tillmark.operators import reports, requests
from tillmark.plans.common import cast_decimals_to_double, load_or_build_mart
from tillmark.sources.schemas import MONTHLY_MART, PRODUCTS, REQUESTS, SALES, STORES
from tillmark.sources.tables import read_table, read_tables


def kpis(
    spark: SparkSession,
    data_dir: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Compute revenue, profit, margin, average ticket, and sale and customer counts for a period.

    An empty `start` or `end` leaves that side of the date range unbounded.
    """
    return reports.kpis(read_table(spark, data_dir, SALES), start, end)


def kpi_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each saved request's date range and flag invalid requests."""
    return requests.serve_kpi_requests(*read_tables(spark, data_dir, REQUESTS, SALES))


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    year: int | None = None,
    limit: int = 12,
) -> DataFrame:
    """Return the latest months from the monthly mart, optionally filtered by year."""
    mart = load_or_build_mart(
        spark, MONTHLY_MART, marts_dir, data_dir, reports.monthly_sales
    )
    return cast_decimals_to_double(
        reports.latest_months(mart, year, limit).select("place", *mart.columns)
    )


def latest_months(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Serve each saved monthly request from the monthly mart, latest months first."""
    mart = load_or_build_mart(
        spark, MONTHLY_MART, marts_dir, data_dir, reports.monthly_sales
    )
    requests_df = read_table(spark, data_dir, REQUESTS)
    return cast_decimals_to_double(
        requests.serve_monthly_requests(requests_df, mart.drop("quantity"))
    )


def daily_sales(
    spark: SparkSession,
    data_dir: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Compute revenue, profit and sales count per trading day (year to date by default)."""
    sales = read_table(spark, data_dir, SALES)
    return cast_decimals_to_double(
        reports.daily_sales(sales, *resolve_report_period(start, end))
    )


def revenue_summary(
    spark: SparkSession,
    data_dir: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Compute a period's revenue, transactions, average ticket and year-over-year growth."""
    sales = read_table(spark, data_dir, SALES)
    return cast_decimals_to_double(
        reports.revenue_summary(sales, *resolve_report_period(start, end))
    )


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, revenue share, profit and margin by product category."""
    return cast_decimals_to_double(
        reports.category_breakdown(*read_tables(spark, data_dir, SALES, PRODUCTS))
    )


def regional_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, revenue share, profit and margin by store region."""
    return cast_decimals_to_double(
        reports.regional_breakdown(*read_tables(spark, data_dir, SALES, STORES))
    )
