"""Promotion lift, measured against a baseline forecast fitted on non-promotion days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.measures import sum_columns
from tillmark.functions.numbers import growth_rate
from tillmark.models.forecast import fit_forecast, predict
from tillmark.operators.calendar import fill_calendar
from tillmark.operators.filters import filter_not_null
from tillmark.operators.joins import with_group_values
from tillmark.operators.quantiles import percentile_cuts
from tillmark.workspace import materialize

# Tukey's fence for extreme outliers, in interquartile ranges above the upper quartile.
_OUTLIER_FENCE_FACTOR = 3
_MEASURES = {"net_revenue": "revenue", "gross_profit": "profit"}


def with_promotion_flag(scored_days: DataFrame) -> DataFrame:
    """Add `is_promotion`, true for anomalous days whose mean discount is an extreme high outlier.

    The discount condition excludes days that are anomalous for other reasons, such as outages.
    """
    quartiles = percentile_cuts(
        scored_days, ["mean_discount_pct"], [0.25, 0.75], few_values=True
    )
    q1, q3 = (F.col("mean_discount_pct_cuts")[i] for i in (0, 1))
    is_discount_outlier = (
        F.col("mean_discount_pct") > q3 + (q3 - q1) * _OUTLIER_FENCE_FACTOR
    )
    return with_group_values(scored_days, quartiles, []).select(
        *scored_days.columns,
        (F.col("is_anomaly") & is_discount_outlier).alias("is_promotion"),
    )


def promotion_impact(
    sales: DataFrame, trading_days: DataFrame, holidays: DataFrame, group_column: str
) -> DataFrame:
    """Return actual, expected and incremental promotion-day revenue and profit per `group_column`.

    `trading_days` has one row per `sale_date` with an `is_promotion` flag. The baseline is fitted
    on non-promotion days, so trend, seasonality and holidays are not attributed to a promotion.
    `revenue_noise` and `profit_noise` are the 80% interval half-widths of the incremental values.
    """
    series_keys = [group_column, "_measure"]
    # One row per calendar day, so it is always small enough to broadcast.
    days = materialize(
        trading_days.select(F.col("sale_date").alias("cal_date"), "is_promotion")
    )
    daily_totals = (
        filter_not_null(sales, "sale_date")
        .groupBy(group_column, F.col("sale_date").alias("cal_date"))
        .agg(*sum_columns(*_MEASURES))
    )
    series = materialize(
        fill_calendar(daily_totals, days, [group_column])
        .join(F.broadcast(days), "cal_date")
        .withColumnRenamed("cal_date", "ds")
        .unpivot([group_column, "ds", "is_promotion"], list(_MEASURES), "_measure", "y")
    )
    baseline_model = fit_forecast(
        series.filter(~F.col("is_promotion")), holidays, series_keys
    )

    agg_exprs = [F.count_if(F.col("_measure") == "net_revenue").alias("promotion_days")]
    half_width = (F.col("yhat_upper") - F.col("yhat_lower")) / 2
    for measure, name in _MEASURES.items():
        actual, expected, variance = (
            F.sum(F.when(F.col("_measure") == measure, value))
            for value in (F.col("y"), F.col("yhat"), half_width**2)
        )
        agg_exprs += [
            actual.alias(measure),
            expected.alias(f"expected_{name}"),
            (actual - expected).alias(f"added_{name}"),
            F.sqrt(variance).alias(f"{name}_noise"),
        ]
    predictions = predict(
        baseline_model, series.filter("is_promotion"), holidays, series_keys
    )
    lift = growth_rate(F.col("net_revenue"), F.col("expected_revenue"))
    return (
        predictions.groupBy(group_column)
        .agg(*agg_exprs)
        .withColumn("revenue_lift", lift)
    )
