"""Revenue and demand forecasting, backtesting and model persistence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike, resolve_training_cutoff
from tillmark.models import forecast
from tillmark.models.forecast import HORIZON_DAYS, PREDICTION_COLUMNS
from tillmark.models.holidays import read_holidays, with_holidays
from tillmark.models.seasonal_fit import INTERVAL_COVERAGE
from tillmark.operators import inventory
from tillmark.plans.common import resolve_output_folder, cast_decimals_to_double
from tillmark.sources import files
from tillmark.sources.schemas import INVENTORY, SALES
from tillmark.sources.tables import (
    read_table,
    read_tables,
    create_local_dataframe,
    table_path,
    write_parquet,
)
from tillmark.workspace import materialize

REVENUE_MODEL = "revenue_model"
STORE_MODELS = "store_models"


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast input series: daily revenue per store with national holidays flagged."""
    series = forecast.daily_revenue_series(
        read_table(spark, data_dir, SALES), ["store_id"]
    )
    series_with_holidays = with_holidays(series, read_holidays(spark, data_dir))
    return cast_decimals_to_double(
        series_with_holidays.withColumn(
            "holiday_names", F.array_join("holiday_names", ",")
        )
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: int = HORIZON_DAYS,
    seasonality_mode: str = "multiplicative",
) -> DataFrame:
    """Fit and save a model of chain-wide daily net revenue, then forecast `periods` days ahead."""
    model_dir = files.join(
        resolve_output_folder(spark, data_dir, output_dir), REVENUE_MODEL
    )
    series = _chain_revenue(spark, data_dir)
    holidays = read_holidays(spark, data_dir)
    model = forecast.fit_forecast(series, holidays, seasonality_mode=seasonality_mode)
    saved_model = forecast.save_forecast_model(model, holidays, model_dir)
    return forecast.forecast(saved_model, holidays, periods).select(
        "ds", *PREDICTION_COLUMNS
    )


def forecast_by_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit and save one revenue model per store, then forecast `periods` days ahead."""
    model_dir = files.join(
        resolve_output_folder(spark, data_dir, output_dir), STORE_MODELS
    )
    series = forecast.daily_revenue_series(
        read_table(spark, data_dir, SALES), ["store_id"]
    )
    holidays = read_holidays(spark, data_dir)
    models = forecast.fit_forecast(series, holidays, ["store_id"])
    saved_models = forecast.save_forecast_model(models, holidays, model_dir)
    predictions = forecast.forecast(saved_models, holidays, periods)
    return predictions.select("store_id", "ds", "history_days", *PREDICTION_COLUMNS)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, periods: int = 30
) -> DataFrame:
    """Forecast daily unit demand using one model per product."""
    sales = read_table(spark, data_dir, SALES)
    return forecast.demand_forecast(sales, read_holidays(spark, data_dir), periods)


def replenishment_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, periods: int = 30
) -> DataFrame:
    """Compare each product's latest stock with its forecast demand and write the shortfalls."""
    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir), "replenishment_plan"
    )
    sales, stock = read_tables(spark, data_dir, SALES, INVENTORY)
    demand = forecast.demand_forecast(sales, read_holidays(spark, data_dir), periods)
    return write_parquet(
        inventory.replenishment_plan(sales, stock, demand, periods), path
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the revenue forecast's percentage error on a holdout set of the latest days."""
    series = _chain_revenue(spark, data_dir)
    holidays = read_holidays(spark, data_dir)
    errors = forecast.forecast_backtest(series, holidays, holdout_days=holdout_days)
    return cast_decimals_to_double(
        errors.select("ds", "y", "yhat", "abs_pct_error", "mape")
    )


def store_forecast_accuracy(
    spark: SparkSession, data_dir: str, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each store's forecast error, bias and interval coverage on its holdout period."""
    series = forecast.daily_revenue_series(
        read_table(spark, data_dir, SALES), ["store_id"]
    )
    holidays = read_holidays(spark, data_dir)
    backtest = forecast.forecast_backtest(series, holidays, ["store_id"], holdout_days)
    return forecast.forecast_accuracy(backtest, ["store_id"])


def forecast_components(
    spark: SparkSession, data_dir: str, periods: int = HORIZON_DAYS
) -> DataFrame:
    """Decompose past and forecast daily revenue into trend, weekly, yearly and holiday effects."""
    series = materialize(_chain_revenue(spark, data_dir))
    holidays = read_holidays(spark, data_dir)
    model = materialize(forecast.fit_forecast(series, holidays))
    return cast_decimals_to_double(
        forecast.forecast_components(model, series, holidays, periods)
    )


def forecast_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_through: DateLike | None = None,
    periods: int = 30,
) -> DataFrame:
    """Save two versions of the revenue model, then reload them and forecast from both.

    The first is trained up to the `first_through` cutoff and the second on the full history.
    `yhat_before_save` is the prediction made before saving, to show that saving is lossless.
    """
    model_dir = files.join(
        resolve_output_folder(spark, data_dir, output_dir), REVENUE_MODEL
    )
    holidays = read_holidays(spark, data_dir)
    first_version = forecast.next_model_version(spark, model_dir)
    versions = [first_version, first_version + 1]
    is_within_cutoff = F.col("ds") <= resolve_training_cutoff(first_through)
    training_versions = F.when(is_within_cutoff, F.lit(versions)).otherwise(
        F.lit(versions[1:])
    )
    series = _chain_revenue(spark, data_dir).withColumn(
        "model_version", F.explode(training_versions)
    )
    fitted_models = materialize(
        forecast.fit_forecast(series, holidays, ["model_version"])
    )
    for version in versions:
        model = fitted_models.filter(F.col("model_version") == version)
        forecast.save_forecast_model(model, holidays, model_dir, version)
    first_model, second_model = (
        forecast.load_forecast_model(spark, model_dir, version) for version in versions
    )

    join_keys = ["model_version", "ds"]
    original_forecast = forecast.forecast(fitted_models, holidays, periods)
    reloaded_forecast = forecast.forecast(
        first_model.union(second_model), holidays, periods
    )
    confidence = F.lit(INTERVAL_COVERAGE).alias("confidence")
    return reloaded_forecast.select(
        *join_keys, "trained_through", *PREDICTION_COLUMNS, confidence
    ).join(
        original_forecast.select(*join_keys, F.col("yhat").alias("yhat_before_save")),
        join_keys,
    )


def serve_forecasts(
    spark: SparkSession,
    model_dir: str,
    version: int | None = None,
    periods: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast from a saved model version (the latest by default) without reading sales data.

    `model_dir` contains the model versions, e.g. `revenue_model` in a training job's output.
    """
    requests = create_local_dataframe(
        spark, [(1, version, periods)], forecast.REQUEST_SCHEMA
    )
    return forecast.serve_forecast_requests(requests, model_dir)


def _chain_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_revenue_series(read_table(spark, data_dir, SALES))
