"""Gross revenue time series: growth, running totals, seasonality and projections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike, resolve_report_year
from tillmark.functions.measures import sales_count
from tillmark.operators import trends
from tillmark.plans.common import cast_decimals_to_double
from tillmark.sources.schemas import CALENDAR, PRODUCTS, SALES, STORES
from tillmark.sources.tables import read_table, read_tables

_STORE = ("store_id",)
_PRODUCT = ("product_id",)
_CATEGORY = ("category",)


def fill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and sale line counts per store, including days without sales."""
    sales, stores, calendar = read_tables(spark, data_dir, SALES, STORES, CALENDAR)
    store_ids = stores.select(*_STORE)
    return cast_decimals_to_double(
        trends.revenue_series(
            sales, calendar, _STORE, "day", store_ids, [sales_count()]
        )
    )


def growth_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth per catalogue product, with colour and trend indicators."""
    sales, products, calendar = read_tables(spark, data_dir, SALES, PRODUCTS, CALENDAR)
    series = trends.revenue_series(
        sales, calendar, _PRODUCT, members=products.select(*_PRODUCT)
    )
    return cast_decimals_to_double(trends.growth_mom(series, _PRODUCT))


def growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth in monthly revenue per region and category."""
    group_keys = ["region_name", "category"]
    tables = read_tables(spark, data_dir, SALES, CALENDAR, PRODUCTS, STORES)
    sales, calendar, products, stores = tables
    series = trends.revenue_series(
        sales, calendar, group_keys, products=products, stores=stores
    )
    return cast_decimals_to_double(trends.growth_yoy(series, group_keys))


def daily_prior_periods(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return daily revenue per store for `year`, with prior-month and prior-year values."""
    sales, stores, calendar = read_tables(spark, data_dir, SALES, STORES, CALENDAR)
    return cast_decimals_to_double(
        trends.revenue_series(sales, calendar, _STORE, "day", stores.select(*_STORE))
        .transform(trends.previous_month_revenue, _STORE, "day")
        .transform(trends.previous_year_revenue, _STORE, "day")
        .filter(F.year("cal_date") == resolve_report_year(year))
    )


def revenue_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date revenue per category and day."""
    sales, calendar, products = read_tables(spark, data_dir, SALES, CALENDAR, PRODUCTS)
    series = trends.revenue_series(sales, calendar, _CATEGORY, "day", products=products)
    return cast_decimals_to_double(trends.revenue_ytd(series, _CATEGORY, "day"))


def revenue_cumulative(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return all-time cumulative revenue per product at each month end of `year`."""
    series = trends.revenue_series(
        *read_tables(spark, data_dir, SALES, CALENDAR), _PRODUCT
    )
    running_totals = trends.with_cumulative_revenue(series, _PRODUCT)
    return cast_decimals_to_double(
        running_totals.filter(F.year("month_start") == resolve_report_year(year))
    )


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonality index per category and calendar month, across all years."""
    sales, products = read_tables(spark, data_dir, SALES, PRODUCTS)
    return cast_decimals_to_double(
        trends.seasonality_index(sales, _CATEGORY, products=products)
    )


def run_rate_forecast(
    spark: SparkSession, data_dir: str, as_of: DateLike | None = None
) -> DataFrame:
    """Project each product's revenue for the next 30 days from its recent daily average."""
    return cast_decimals_to_double(
        trends.run_rate_forecast(read_table(spark, data_dir, SALES), as_of, _PRODUCT)
    )


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each product's daily revenue to identify growth or decline."""
    return trends.linear_trend(*read_tables(spark, data_dir, SALES, CALENDAR), _PRODUCT)
