"""Gap-filled daily or monthly time series based on the calendar dimension."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import (
    days_between,
    absolute_month_index,
    month_start,
    shift_date,
)
from tillmark.operators.joins import with_group_values

Grain = Literal["day", "month"]

PERIOD_COLUMNS = {"day": "cal_date", "month": "month_start"}


def truncate_to_period(column: str, grain: Grain) -> Column:
    """Truncate a date column to `grain`, aliased as `cal_date` (day) or `month_start` (month)."""
    if grain not in PERIOD_COLUMNS:
        raise ValueError(f"grain must be one of {tuple(PERIOD_COLUMNS)}, got {grain!r}")
    return (F.col(column) if grain == "day" else month_start(column)).alias(
        PERIOD_COLUMNS[grain]
    )


def filter_to_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep only sales whose date exists in the calendar."""
    dates = calendar.select(F.col("cal_date").alias("sale_date"))
    # Safe to broadcast: at one row per day, even 10,000 years is under four million rows.
    return sales.join(F.broadcast(dates), "sale_date", "left_semi")


def fill_calendar(
    totals: DataFrame,
    calendar: DataFrame,
    by: Sequence[str] = (),
    grain: Grain = "day",
    members: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group and calendar period, filling gaps in `totals` with 0.

    `totals` must consist of `by`, the period column and numeric values, with no periods outside
    the calendar. Groups come from `totals`, or from `members`, whose other columns are preserved.

    Each row of `totals` is exploded over the periods up to its group's next row, so only the
    sparse rows are shuffled, and windows over `by` on the result need no further shuffle.
    """
    period = PERIOD_COLUMNS[grain]
    value_columns = [column for column in totals.columns if column not in (*by, period)]
    periods = calendar.select(truncate_to_period("cal_date", grain))
    if not by:
        zero_filled = [F.coalesce(name, F.lit(0)).alias(name) for name in value_columns]
        series = (
            periods.distinct().join(totals, period, "left").select(period, *zero_filled)
        )
        return series if members is None else with_group_values(series, members, by)

    window = Window.partitionBy(*by).orderBy(period)
    boundary_exprs = {
        "_is_first": F.row_number().over(window) == 1,
        "_next": F.lead(period).over(window),
    }
    if members is None:
        sparse = totals.withColumns(boundary_exprs)
    else:
        # Member rows have a null period and sort first, so `first` copies them across the group.
        member_rows = members.withColumn("_is_member", F.lit(True))
        member_exprs = {
            name: F.first(name).over(window) for name in member_rows.drop(*by).columns
        }
        combined = totals.unionByName(member_rows, allowMissingColumns=True)
        sparse = combined.withColumns(boundary_exprs | member_exprs).filter(
            "_is_member"
        )

    timeline = F.col("_timeline")
    start = F.when(F.col("_is_first"), 1).otherwise(
        F.array_position(timeline, F.col(period))
    )
    stop = F.coalesce(F.array_position(timeline, F.col("_next")), F.size(timeline) + 1)
    covered_periods = F.slice(timeline, start.cast("int"), (stop - start).cast("int"))
    is_observed = F.col("_covered") == F.col(period)
    return (
        sparse.withColumn(
            "_timeline", periods.agg(F.sort_array(F.collect_set(period))).scalar()
        )
        .withColumn("_covered", F.explode(covered_periods))
        .select(
            *(by if members is None else members.columns),
            F.col("_covered").alias(period),
            *(
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in value_columns
            ),
        )
    )


def previous_month_value(
    column: str, by: Sequence[str] = (), grain: Grain = "month"
) -> Column:
    """Lag `column` by one month per group of a gap-filled series, using 0 outside the calendar."""
    return _lag_by_months(column, by, grain, months=1, day_gaps=(28, 29, 30, 31))


def previous_year_value(
    column: str, by: Sequence[str] = (), grain: Grain = "month"
) -> Column:
    """Lag `column` by one year per group of a gap-filled series, using 0 outside the calendar."""
    return _lag_by_months(column, by, grain, months=12, day_gaps=(365, 366))


def _lag_by_months(
    column: str, by: Sequence[str], grain: Grain, months: int, day_gaps: Sequence[int]
) -> Column:
    # Use range frames rather than `lag`, because the calendar itself may have gaps.
    def lag_by(order_key: Column, offset: int) -> Column:
        window = (
            Window.partitionBy(*by).orderBy(order_key).rangeBetween(-offset, -offset)
        )
        return F.max(column).over(window)

    if grain == "month":
        return F.coalesce(lag_by(absolute_month_index("month_start"), months), F.lit(0))
    gap = days_between(shift_date("cal_date", months=-months), "cal_date")
    candidates = [
        F.when(gap == days, lag_by(F.unix_date("cal_date"), days)) for days in day_gaps
    ]
    return F.coalesce(*candidates, F.lit(0))
