"""Training job for the revenue forecast, customer clustering and anomaly detection models."""

import logging
from collections.abc import Callable
from functools import cache, partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike
from tillmark.functions.numbers import safe_divide
from tillmark.models import anomalies, clustering, forecast
from tillmark.models.holidays import read_holidays
from tillmark.operators.rfm import rfm_metrics
from tillmark.plans.clusters import store_clusters
from tillmark.plans.common import resolve_output_folder
from tillmark.plans.forecasts import REVENUE_MODEL
from tillmark.session import run_concurrently
from tillmark.sources import files
from tillmark.sources.schemas import (
    CUSTOMER_CLUSTERS,
    DAILY_ANOMALIES,
    REVENUE_FORECAST,
    SALES,
)
from tillmark.sources.tables import read_table, create_local_dataframe, write_table
from tillmark.workspace import materialize

_log = logging.getLogger(__name__)

# Output table for each model.
MODEL_OUTPUTS = {
    "forecast": REVENUE_FORECAST,
    "clusters": CUSTOMER_CLUSTERS,
    "anomalies": DAILY_ANOMALIES,
}

_REPORT_SCHEMA = """
    model string, status string, input_rows bigint, output_rows bigint, fit_measure double
"""

# A model's saved output and its fit metric.
_TrainingResult = tuple[DataFrame, float]


class InsufficientDataError(ValueError):
    """Raised when there are too few days or customers to fit a model."""


class ModelReport(NamedTuple):
    """Training status and metrics for one model.

    `fit_measure` is the fraction of variance unexplained for the forecast and clustering models,
    and the fraction of days flagged for the anomaly detector.
    """

    model: str
    status: str
    input_rows: int
    output_rows: int
    fit_measure: float | None


def train_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    output_format: str = "parquet",
    as_of: DateLike | None = None,
) -> DataFrame:
    """Train all three models, save them with their outputs, and return one report row per model."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    sales = read_table(spark, data_dir, SALES)
    load_holidays = partial(read_holidays, spark, data_dir)
    reports = train_all(
        sales, rfm_metrics(sales, as_of), load_holidays, folder, output_format
    )
    return create_local_dataframe(spark, reports, _REPORT_SCHEMA)


def train_all(
    sales: DataFrame,
    rfm: DataFrame,
    open_holidays: Callable[[], DataFrame],
    folder: str,
    fmt: str = "parquet",
) -> list[ModelReport]:
    """Train the models concurrently. A failure in one model or its input does not stop the rest."""
    lock = Lock()
    cached_daily_features = cache(lambda: materialize(anomalies.daily_features(sales)))

    def get_daily_features() -> DataFrame:
        with lock:
            return cached_daily_features()

    get_points = partial(clustering.customer_points, rfm)
    jobs = [
        lambda: _try_train_model(
            "forecast", _train_forecast, get_daily_features, open_holidays, folder, fmt
        ),
        lambda: _try_train_model("clusters", _train_clusters, get_points, folder, fmt),
        lambda: _try_train_model(
            "anomalies", _train_anomalies, get_daily_features, folder, fmt
        ),
    ]
    return run_concurrently(sales.sparkSession, jobs)


def _try_train_model(
    model_name: str,
    train: Callable[..., _TrainingResult],
    prepare_input: Callable[[], DataFrame],
    *args: object,
) -> ModelReport:
    input_rows = 0
    try:
        input_df = prepare_input()
        input_rows = input_df.count()
        if input_rows < 2:
            raise InsufficientDataError("fewer than two rows to learn from")
        output_df, fit_measure = train(input_df, *args)
        return ModelReport(model_name, "ok", input_rows, output_df.count(), fit_measure)
    except Exception:
        _log.exception("training of model %s failed", model_name)
        return ModelReport(model_name, "failed", input_rows, 0, None)


def _train_forecast(
    days: DataFrame, open_holidays: Callable[[], DataFrame], folder: str, fmt: str
) -> _TrainingResult:
    holidays = open_holidays()
    series = days.select(
        F.col("sale_date").alias("ds"), F.col("net_revenue").alias("y")
    )
    fitted_model = forecast.fit_forecast(series, holidays)
    model = forecast.save_forecast_model(
        fitted_model, holidays, files.join(folder, REVENUE_MODEL)
    )
    predictions = forecast.forecast(model, holidays).select(
        "ds", *forecast.PREDICTION_COLUMNS
    )
    variance = F.when(F.min("y") < F.max("y"), F.var_pop("y"))
    unexplained_ratio_expr = safe_divide(
        F.avg((F.col("y") - F.col("yhat")) ** 2), variance
    )
    (unexplained_ratio,) = (
        forecast.predict(model, series, holidays).agg(unexplained_ratio_expr).first()
    )
    # Cap at 1: with no signal in the data, the priors make the fit slightly worse than the mean.
    return write_table(predictions, folder, REVENUE_FORECAST, fmt), min(
        unexplained_ratio, 1.0
    )


def _train_clusters(points: DataFrame, folder: str, fmt: str) -> _TrainingResult:
    model = clustering.fit_clusters(points)
    if not model.centres:
        raise InsufficientDataError(
            f"fewer than {clustering.DEFAULT_NUM_CLUSTERS} distinct customers"
        )
    num_varying_features = sum(stddev > 0 for stddev in model.scaling.deviations)
    unexplained_ratio = model.inertia / (model.customers * num_varying_features)
    return store_clusters(points, model, folder, fmt), unexplained_ratio


def _train_anomalies(days: DataFrame, folder: str, fmt: str) -> _TrainingResult:
    output_df = write_table(
        anomalies.anomalous_days(days), folder, DAILY_ANOMALIES, fmt
    )
    (anomaly_rate,) = output_df.agg(F.avg(F.col("is_anomaly").cast("int"))).first()
    return output_df, anomaly_rate
