"""Daily time series forecasting, with one model per series.

A series has `ds` and `y` columns plus its `by` grouping keys. A model is a table with one row of
coefficients per series. Only fitting uses a Python UDF; predictions are Spark expressions over
that table, so a saved model can forecast without the sales data.
"""

import math
from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.functions.numbers import safe_divide, total
from tillmark.models.holidays import with_holidays
from tillmark.models.seasonal_fit import (
    COEFFICIENTS_SCHEMA,
    INTERVAL_COVERAGE,
    YEAR_DAYS,
    YEARLY_HARMONICS,
    fit_series,
)
from tillmark.operators.filters import filter_not_null
from tillmark.operators.joins import null_safe_join, with_group_values
from tillmark.session import get_shuffle_partitions
from tillmark.sources import files
from tillmark.sources.tables import (
    list_complete_partitions,
    is_complete,
    create_local_dataframe,
    write_parquet,
)
from tillmark.workspace import materialize

SEASONALITY_MODES = ("multiplicative", "additive")
HORIZON_DAYS = 90
PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
COMPONENT_COLUMNS = ("trend", "weekly_effect", "yearly_effect", "holiday_effect")
REQUEST_SCHEMA = "request_id int, version int, periods int"

_RESPONSE_SCHEMA = """
    request_id int, ds date, status string, model_version int, trained_through date,
    yhat double, yhat_lower double, yhat_upper double
"""
# Each holiday name becomes a regression feature, so the number of distinct names is capped.
_MAX_HOLIDAY_NAMES = 1000


def daily_revenue_series(
    sales: DataFrame, by: Sequence[str] = (), value_column: str = "net_revenue"
) -> DataFrame:
    """Sum `value_column` per day as `y`, dropping null keys. Days without sales have no row."""
    grouped = filter_not_null(sales, *by, "sale_date").groupBy(
        *by, F.col("sale_date").alias("ds")
    )
    return grouped.agg(total(value_column).alias("y"))


def fit_forecast(
    series: DataFrame,
    holidays: DataFrame,
    by: Sequence[str] = (),
    seasonality_mode: str = "multiplicative",
    changepoint_prior_scale: float = 0.05,
    zero_through: Column | None = None,
) -> DataFrame:
    """Fit trend, weekly, yearly and holiday effects to each series with at least two days of data.

    If the `zero_through` date is given, every series is fitted, with missing days zero-filled
    through that date. Filling happens inside the UDF, so only days with sales are shuffled.

    A series has one point per day, so its date range bounds the memory it needs in a task.
    """
    if seasonality_mode not in SEASONALITY_MODES:
        raise ValueError(
            f"seasonality_mode must be in {SEASONALITY_MODES}: {seasonality_mode!r}"
        )
    is_multiplicative = seasonality_mode == "multiplicative"
    fit_args = (_holiday_days(holidays), is_multiplicative, changepoint_prior_scale)

    @F.pandas_udf(COEFFICIENTS_SCHEMA)
    def fit_udf(
        day_arrays: pd.Series, value_arrays: pd.Series, lengths: pd.Series
    ) -> pd.DataFrame:
        order = lengths.sort_values().index
        histories = map(
            _fill_missing_days, day_arrays[order], value_arrays[order], lengths[order]
        )
        return pd.DataFrame(fit_series(histories, *fit_args), index=order).sort_index()

    if zero_through is None:
        last_day = F.col("_last_day")
        length = F.size("_points")
        min_days = 2
    else:
        last_day = zero_through
        length = F.datediff(zero_through, "first_day") + 1
        min_days = 1
    point = F.struct(
        F.unix_date("ds").alias("day"), F.col("y").cast("double").alias("y")
    )
    # Fitting is CPU-heavy for its input size, so repartition explicitly to prevent AQE coalescing.
    partitioned = (
        series.repartition(get_shuffle_partitions(series.sparkSession), *by)
        if by
        else series
    )
    histories = (
        partitioned.groupBy(*by)
        .agg(
            F.min("ds").alias("first_day"),
            F.max("ds").alias("_last_day"),
            F.sum("y").alias("history_total"),
            F.sort_array(F.collect_list(point)).alias("_points"),
        )
        .where(F.size("_points") >= min_days)
        .withColumns({"trained_through": last_day, "history_days": length})
    )
    return histories.withColumn(
        "_fit", fit_udf("_points.day", "_points.y", "history_days")
    ).select(
        *by,
        "first_day",
        "trained_through",
        "history_days",
        "history_total",
        F.lit(is_multiplicative).alias("multiplicative"),
        "_fit.*",
    )


def forecast(
    model: DataFrame, holidays: DataFrame, periods: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the `periods` days after each series' training period, keeping the model columns."""
    if periods < 1:
        raise ValueError(f"periods must be at least 1, got {periods}")
    horizon = F.sequence(
        F.date_add("trained_through", 1), F.date_add("trained_through", periods)
    )
    return _with_predictions(model.withColumn("ds", F.explode(horizon)), holidays)


def predict(
    model: DataFrame, dates: DataFrame, holidays: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Predict each series on the given `ds` dates. Series without a model are dropped."""
    joined = (
        null_safe_join(dates, model, by, "inner")
        if by
        else with_group_values(dates, model, by)
    )
    return _with_predictions(filter_not_null(joined, "trained_through"), holidays)


def forecast_horizon(predictions: DataFrame, days: int | None = None) -> DataFrame:
    """Filter to predictions after the training period, optionally only the first `days` days."""
    days_ahead = F.datediff("ds", "trained_through")
    return predictions.where(
        days_ahead >= 1 if days is None else days_ahead.between(1, days)
    )


def forecast_components(
    model: DataFrame,
    series: DataFrame,
    holidays: DataFrame,
    periods: int = HORIZON_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Decompose `yhat` into trend and effects for the `series` dates and `periods` future days."""
    past = predict(model, series, holidays, by)
    future = forecast(model, holidays, periods)
    predictions = past.unionByName(future, allowMissingColumns=True)
    return predictions.select(*by, "ds", "y", *COMPONENT_COLUMNS, "yhat")


def forecast_backtest(
    series: DataFrame,
    holidays: DataFrame,
    by: Sequence[str] = (),
    holdout_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Hold out each series' last `holdout_days`, fit on the rest and compute the forecast error."""
    series_window = Window.partitionBy(*by)
    is_held_out = F.datediff(F.max("ds").over(series_window), "ds") < holdout_days
    flagged = materialize(series.withColumn("_held_out", is_held_out))
    model = materialize(fit_forecast(flagged.where(~F.col("_held_out")), holidays, by))
    abs_pct_error = safe_divide(
        F.abs(F.col("y") - F.col("yhat")) * 100, F.abs("y"), default=None
    )
    return (
        predict(model, flagged.where("_held_out"), holidays, by)
        .select(
            *by, "ds", "y", *PREDICTION_COLUMNS, abs_pct_error.alias("abs_pct_error")
        )
        .withColumn("mape", F.avg("abs_pct_error").over(series_window))
    )


def forecast_accuracy(backtest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `forecast_backtest` results into accuracy metrics per series.

    Low-revenue days dominate `mape`, so `weighted_error_pct` (WAPE) divides total absolute error
    by total absolute revenue instead. `bias_pct` is positive when the model over-forecasts, and
    `coverage` is the fraction of days whose actual value is within the prediction interval.
    """
    error = F.col("yhat") - F.col("y")
    actual_total = F.sum(F.abs("y"))
    is_covered = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return backtest.groupBy(*by).agg(
        F.count("*").alias("held_out_days"),
        F.avg("abs_pct_error").alias("mape"),
        safe_divide(F.sum(F.abs(error)) * 100, actual_total, None).alias(
            "weighted_error_pct"
        ),
        safe_divide(F.sum(error) * 100, actual_total, None).alias("bias_pct"),
        F.avg(is_covered.cast("int")).alias("coverage"),
    )


def demand_forecast(sales: DataFrame, holidays: DataFrame, periods: int) -> DataFrame:
    """Forecast daily units per product, clipped at 0, for `periods` days after the last sale.

    Days without sales count as zero demand. Seasonality is additive because most products' sales
    are too sparse for multiplicative effects to be stable.
    """
    units = daily_revenue_series(sales, ["product_id"], "quantity")
    last_day = sales.agg(F.max("sale_date")).scalar()
    model = fit_forecast(
        units, holidays, ["product_id"], "additive", zero_through=last_day
    )
    return forecast(model, holidays, periods).select(
        "product_id",
        "ds",
        "history_days",
        F.col("history_total").alias("history_units"),
        *(
            F.greatest(column, F.lit(0.0)).alias(column)
            for column in PREDICTION_COLUMNS
        ),
    )


def serve_forecast_requests(requests: DataFrame, folder: str) -> DataFrame:
    """Return forecasts for `REQUEST_SCHEMA` rows, using only the model versions saved in `folder`.

    A null `version` defaults to the latest, and a null `periods` to 90 days. An invalid request
    returns a single row whose `status` is `unknown_version` or `bad_periods` instead of `ok`.
    """
    spark = requests.sparkSession
    version_col = F.col("model_version")
    versions = list_complete_partitions(spark, folder, "version")
    resolved = requests.select(
        "request_id",
        F.coalesce("version", F.lit(max(versions, default=0))).alias("model_version"),
        F.coalesce("periods", F.lit(HORIZON_DAYS)).alias("periods"),
    )
    status = F.when(~version_col.isin(versions), "unknown_version").when(
        resolved.periods < 1, "bad_periods"
    )
    with_status = resolved.withColumn("status", status.otherwise("ok"))
    valid = with_status.where("status = 'ok'")
    empty_response = create_local_dataframe(spark, [], _RESPONSE_SCHEMA)
    responses = [
        empty_response,
        with_status.where("status != 'ok'").select("request_id", "status"),
    ]
    horizon = F.sequence(
        F.date_add("trained_through", 1), F.date_add("trained_through", "periods")
    )
    for (version,) in valid.select(version_col).distinct().collect():
        model = load_forecast_model(spark, folder, version)
        series_keys = model.columns[: model.columns.index("first_day")]
        version_requests = (
            valid.where(version_col == version)
            .agg(F.collect_list(F.struct("*")))
            .scalar()
        )
        future = model.select("*", F.inline(version_requests)).withColumn(
            "ds", F.explode(horizon)
        )
        holidays = spark.read.parquet(_holidays_path(folder, version))
        responses.append(
            _with_predictions(future, holidays).select(
                *empty_response.columns, *series_keys
            )
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), responses
    )


def save_forecast_model(
    model: DataFrame, holidays: DataFrame, folder: str, version: int | None = None
) -> DataFrame:
    """Save the model and its holidays as `version` (default: next) and return the saved model."""
    if version is None:
        version = next_model_version(model.sparkSession, folder)
    write_parquet(holidays, _holidays_path(folder, version))
    return write_parquet(model, _version_path(folder, version))


def load_forecast_model(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Load a saved model version, defaulting to the latest."""
    if version is None:
        version = next_model_version(spark, folder) - 1
    path = _version_path(folder, version)
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no forecast model is stored in {path}")
    return spark.read.parquet(path)


def next_model_version(spark: SparkSession, folder: str) -> int:
    """Return the highest fully written version plus one, or 1 if there is none."""
    return max(list_complete_partitions(spark, folder, "version"), default=0) + 1


def _version_path(folder: str, version: int) -> str:
    return files.join(folder, f"version={version}")


def _holidays_path(folder: str, version: int) -> str:
    return files.join(folder, f"holidays={version}")


def _holiday_days(holidays: DataFrame) -> dict[str, np.ndarray]:
    """Map each holiday name to its epoch days, which tasks use to build holiday features."""
    by_name = holidays.groupBy("holiday_name").agg(
        F.collect_set(F.unix_date("holiday_date"))
    )
    rows = by_name.take(_MAX_HOLIDAY_NAMES + 1)
    if len(rows) > _MAX_HOLIDAY_NAMES:
        raise ValueError(
            f"cannot learn effects for more than {_MAX_HOLIDAY_NAMES} holidays"
        )
    return {name: np.array(days) for name, days in sorted(rows)}


def _fill_missing_days(
    days: np.ndarray, values: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    if length == len(days):
        return days, values
    return days[0] + np.arange(length), np.bincount(days - days[0], values, length)


def _with_predictions(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `COMPONENT_COLUMNS` and `PREDICTION_COLUMNS` to rows with `ds` and the model columns."""
    trend = F.col("trend")
    effects = F.col("weekly_effect") + F.col("yearly_effect") + F.col("holiday_effect")
    yhat = F.when(F.col("multiplicative"), trend * (1 + effects)).otherwise(
        trend + effects
    )
    return (
        with_holidays(df, holidays)
        .withColumn("_piece", _trend_segment_index())
        .withColumns(_components())
        .withColumn("yhat", yhat)
        .withColumns(_prediction_interval())
        .drop("_piece")
    )


def _trend_segment_index() -> Column:
    """Return the index of the last changepoint on or before `ds`. Future dates skip the search."""
    elapsed_days = F.datediff("ds", "first_day")
    filtered = F.filter("changepoints", lambda day: day <= elapsed_days)
    is_last_segment = elapsed_days >= F.element_at("changepoints", -1)
    past_changepoints = F.when(is_last_segment, F.col("changepoints")).otherwise(
        filtered
    )
    return F.greatest(F.size(past_changepoints) - 1, F.lit(0))


def _components() -> dict[str, Column]:
    start, level, slope = (
        F.get(name, "_piece") for name in ("changepoints", "levels", "slopes")
    )
    angle = F.unix_date("ds") * (2 * math.pi / YEAR_DAYS)
    fourier_terms = [
        F.get("amplitudes", i) * F.cos(angle * (i + 1) - F.get("phases", i))
        for i in range(YEARLY_HARMONICS)
    ]

    def add_holiday_effect(acc: Column, name: Column) -> Column:
        return acc + F.coalesce(F.try_element_at("holiday_effects", name), F.lit(0.0))

    holiday_effect = F.aggregate("holiday_names", F.lit(0.0), add_holiday_effect)
    return {
        "trend": level + slope * (F.datediff("ds", "first_day") - start),
        "weekly_effect": F.get("weekly", F.weekday("ds")),
        "yearly_effect": sum(fourier_terms),
        "holiday_effect": F.when(F.col("is_holiday"), holiday_effect).otherwise(0.0),
    }


def _prediction_interval() -> dict[str, Column]:
    """Return prediction interval bounds that combine observation noise and trend uncertainty."""
    days_ahead = F.greatest(F.datediff("ds", "trained_through"), F.lit(0))
    z_critical = NormalDist().inv_cdf((1 + INTERVAL_COVERAGE) / 2)
    trend_margin = F.sqrt(F.col("drift") * days_ahead**3) * z_critical
    noise_scale = F.abs("yhat") + F.col("noise_floor")
    return {
        "yhat_lower": F.col("yhat")
        - F.hypot(F.col("lower_margin") * noise_scale, trend_margin),
        "yhat_upper": F.col("yhat")
        + F.hypot(F.col("upper_margin") * noise_scale, trend_margin),
    }
