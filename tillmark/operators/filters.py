"""Report filters and parameter validation."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike, as_date

MAX_REPORT_ROWS = 100


def validate_limit(limit: int) -> int:
    """Return a report's row limit, or raise ValueError if it is outside 0 to 100."""
    if not 0 <= limit <= MAX_REPORT_ROWS:
        raise ValueError(f"limit must be from 0 to {MAX_REPORT_ROWS}, got {limit}")
    return limit


def filter_date_range(
    sales: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Keep sales dated from `start` to `end` inclusive.

    None or "" means unbounded; setting either bound drops rows with a null date. Enriched sales are
    partitioned by `sale_year`, so the bounds also apply to that column for partition pruning.
    """
    has_year = "sale_year" in sales.columns
    if start:
        start_date = as_date(start)
        sales = sales.filter(F.col("sale_date") >= start_date)
        sales = (
            sales.filter(F.col("sale_year") >= start_date.year) if has_year else sales
        )
    if end:
        end_date = as_date(end)
        sales = sales.filter(F.col("sale_date") <= end_date)
        sales = sales.filter(F.col("sale_year") <= end_date.year) if has_year else sales
    return sales


def filter_years(sales: DataFrame, *years: int) -> DataFrame:
    """Keep sales in any of the given years, using date ranges to allow predicate pushdown."""
    ranges = [
        F.col("sale_date").between(date(year, 1, 1), date(year, 12, 31))
        for year in years
    ]
    return sales.filter(reduce(operator.or_, ranges))


def filter_year(df: DataFrame, year: int | None = None) -> DataFrame:
    """Filter by `sale_year`, or return all rows if `year` is None or 0."""
    return df.filter(F.col("sale_year") == year) if year else df


def filter_category(df: DataFrame, category: str | None = None) -> DataFrame:
    """Filter by exact category, or return all rows if `category` is None or empty."""
    return df.filter(F.col("category") == category) if category else df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df
