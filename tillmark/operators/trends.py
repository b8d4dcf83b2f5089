"""Gross revenue over time: growth, running totals, seasonality and simple projections.

Comparisons and running totals depend on earlier periods, so filter their result, not their input.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike, resolve_as_of_date
from tillmark.functions.labels import growth_color, trend_icon
from tillmark.functions.measures import gross_revenue, line_gross
from tillmark.functions.numbers import growth_rate, safe_divide, total
from tillmark.operators.attributes import sum_by_attributes
from tillmark.operators.calendar import (
    PERIOD_COLUMNS,
    Grain,
    fill_calendar,
    filter_to_calendar,
    previous_month_value,
    truncate_to_period,
    previous_year_value,
)
from tillmark.operators.filters import filter_date_range, filter_not_null
from tillmark.operators.joins import with_group_values


def revenue_series(
    sales: DataFrame,
    calendar: DataFrame,
    by: Sequence[str] = (),
    grain: Grain = "month",
    members: DataFrame | None = None,
    extra_measures: Sequence[Column] = (),
    **dimensions: DataFrame,
) -> DataFrame:
    """Aggregate gross revenue and `extra_measures` by group and calendar period, zero-filling gaps.

    With `products` or `stores`, `by` may name their attributes, and the measures must be additive.
    """
    period = truncate_to_period("sale_date", grain)
    sales_with_period = filter_to_calendar(sales, calendar).withColumn(
        PERIOD_COLUMNS[grain], period
    )
    group_keys = [*by, PERIOD_COLUMNS[grain]]
    aggregates = [gross_revenue(), *extra_measures]
    totals = sum_by_attributes(sales_with_period, group_keys, aggregates, **dimensions)
    return fill_calendar(totals, calendar, by, grain, members)


def previous_month_revenue(
    series: DataFrame, by: Sequence[str] = (), grain: Grain = "month"
) -> DataFrame:
    """Add the revenue of the same period a month earlier to a `revenue_series`."""
    return series.withColumn(
        "previous_month_revenue", previous_month_value("gross_revenue", by, grain)
    )


def previous_year_revenue(
    series: DataFrame, by: Sequence[str] = (), grain: Grain = "month"
) -> DataFrame:
    """Add the revenue of the same period a year earlier to a `revenue_series`."""
    return series.withColumn(
        "previous_year_revenue", previous_year_value("gross_revenue", by, grain)
    )


def growth_mom(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add month-over-month growth, its colour and a trend icon to a monthly `revenue_series`."""
    current = F.col("gross_revenue")
    previous = F.col("previous_revenue")
    growth = growth_rate(current, previous)
    return series.withColumn(
        "previous_revenue", previous_month_value("gross_revenue", by)
    ).withColumns(
        {
            "growth": growth,
            "growth_color": growth_color(growth),
            "trend_icon": trend_icon(current, previous),
        }
    )


def growth_yoy(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add year-over-year growth to a monthly `revenue_series`."""
    growth = growth_rate(F.col("gross_revenue"), F.col("previous_year_revenue"))
    return previous_year_revenue(series, by).withColumn("growth", growth)


def revenue_ytd(
    series: DataFrame, by: Sequence[str] = (), grain: Grain = "month"
) -> DataFrame:
    """Add `ytd_revenue`, which resets on 1 January, to a `revenue_series`."""
    period = PERIOD_COLUMNS[grain]
    ytd_window = Window.partitionBy(*by, F.year(period)).orderBy(period)
    return series.withColumn("ytd_revenue", F.sum("gross_revenue").over(ytd_window))


def with_cumulative_revenue(
    series: DataFrame, by: Sequence[str] = (), grain: Grain = "month"
) -> DataFrame:
    """Add `cumulative_revenue` since the start of the calendar to a `revenue_series`."""
    cumulative_window = Window.partitionBy(*by).orderBy(PERIOD_COLUMNS[grain])
    return series.withColumn(
        "cumulative_revenue", F.sum("gross_revenue").over(cumulative_window)
    )


def seasonality_index(
    sales: DataFrame, by: Sequence[str] = (), **dimensions: DataFrame
) -> DataFrame:
    """Index revenue per month of year, summed over all years, against the group's monthly mean."""
    group_window = Window.partitionBy(*by)
    revenue = F.col("gross_revenue")
    index = safe_divide(
        revenue * F.count("*").over(group_window), F.sum(revenue).over(group_window)
    )
    valid_sales = filter_not_null(sales, "sale_date", "quantity", "unit_price")
    lines = valid_sales.withColumn("month_of_year", F.month("sale_date"))
    totals = sum_by_attributes(
        lines, [*by, "month_of_year"], [gross_revenue()], **dimensions
    )
    return totals.withColumn("seasonality_index", index)


def run_rate_forecast(
    sales: DataFrame,
    as_of: DateLike | None = None,
    by: Sequence[str] = (),
    days: int = 30,
) -> DataFrame:
    """Forecast revenue for the next `days` days from the mean revenue per selling day.

    The lookback window runs from `days` days before `as_of` through `as_of`, inclusive.
    """
    as_of_date = resolve_as_of_date(as_of)
    recent_sales = filter_date_range(
        sales, as_of_date - timedelta(days=days), as_of_date
    )
    daily_mean = safe_divide(F.col("gross_revenue"), F.col("selling_days"))
    return (
        filter_not_null(recent_sales, "quantity", "unit_price")
        .groupBy(*by)
        .agg(
            F.count_distinct("sale_date").cast("int").alias("selling_days"),
            gross_revenue(),
        )
        .withColumns(
            {"mean_daily_revenue": daily_mean, "forecast_revenue": daily_mean * days}
        )
        .drop("gross_revenue")
    )


def linear_trend(
    sales: DataFrame, calendar: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares line to each group's daily revenue over the full calendar.

    Days without sales count as 0 and do not affect a group's sums. The fit therefore needs only
    two sums per group and the moments of the calendar dates, so no gap filling is required.
    """
    epoch_day = F.unix_date("cal_date").cast("decimal(10,0)")
    moments = calendar.agg(
        F.count("*").alias("_n"),
        F.sum(epoch_day).alias("_sum_x"),
        F.sum(epoch_day * epoch_day).alias("_sum_xx"),
        F.min(epoch_day).alias("_first"),
        F.max(epoch_day).alias("_last"),
    )
    group_sums = (
        filter_to_calendar(sales, calendar)
        .groupBy(*by)
        .agg(
            gross_revenue(),
            total(line_gross() * F.unix_date("sale_date")).alias("_sum_xy"),
        )
    )
    n = F.col("_n")
    sum_x = F.col("_sum_x")
    sum_y = F.col("gross_revenue")
    slope = safe_divide(
        n * F.col("_sum_xy") - sum_x * sum_y, n * F.col("_sum_xx") - sum_x * sum_x
    )

    def predict_at(day_col: str) -> Column:
        return safe_divide(sum_y, n) + slope * safe_divide(
            n * F.col(day_col) - sum_x, n
        )

    return with_group_values(group_sums, moments, []).select(
        *by,
        slope.alias("slope"),
        predict_at("_first").alias("intercept"),
        predict_at("_last").alias("trend_value"),
    )
