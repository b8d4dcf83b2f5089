"""Dashboard tables, published atomically to keep all panels consistent."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillmark.functions.dates import DateLike
from tillmark.functions.measures import sum_columns
from tillmark.models import anomalies, forecast
from tillmark.models.holidays import read_holidays
from tillmark.operators import reports, rfm
from tillmark.operators.filters import filter_not_null
from tillmark.operators.products import top_products
from tillmark.plans.common import resolve_output_folder, cast_decimals_to_double
from tillmark.session import run_concurrently
from tillmark.sources import files
from tillmark.sources.schemas import PRODUCTS, SALES, STORES
from tillmark.sources.tables import (
    list_complete_partitions,
    mark_complete,
    read_tables,
    table_path,
    write_parquet,
)
from tillmark.workspace import materialize

# Maps each panel to its key column.
PANELS = {
    "kpis": None,
    "trend": "month_start",
    "categories": "category",
    "regions": "region_name",
    "best_sellers": "product_id",
    "segments": "segment",
    "forecast": "ds",
}

_GRAINS = ("sale_date", "product_id", "store_id", "customer_id")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Publish all dashboard tables as one release and return its values by panel, item and metric.

    Readers see the previous release until every table in the new one has been written.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    tables = read_tables(spark, data_dir, SALES, PRODUCTS, STORES)
    builders = _panel_builders(*tables, read_holidays(spark, data_dir), as_of)
    release_number = (
        max(list_complete_partitions(spark, folder, "release"), default=0) + 1
    )
    release_dir = files.join(folder, f"release={release_number}")

    def write_panel(name: str) -> DataFrame:
        return _figures(
            name,
            write_parquet(
                cast_decimals_to_double(builders[name]()), table_path(release_dir, name)
            ),
        )

    panel_metrics = run_concurrently(
        spark, [partial(write_panel, name) for name in PANELS]
    )
    mark_complete(spark, release_dir)
    return reduce(DataFrame.unionByName, panel_metrics)


def read_dashboard(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the panels of the latest complete release."""
    releases = list_complete_partitions(spark, folder, "release")
    if not releases:
        raise FileNotFoundError(f"no dashboard has been published in {folder}")
    release_dir = files.join(folder, f"release={releases[-1]}")
    return {name: spark.read.parquet(table_path(release_dir, name)) for name in PANELS}


def _panel_builders(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    holidays: DataFrame,
    as_of: DateLike,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the `PANELS`, sharing one scan of the full sales history."""
    per_day, per_product, per_store, per_customer = _rollups(sales)
    daily_features = filter_not_null(per_day, "sale_date").select(
        "sale_date", *anomalies.DAY_FEATURES
    )
    additive_columns = [
        column for column in reports.KPI_COMPONENTS if column != "customers"
    ]
    kpi_totals = per_customer.agg(
        *sum_columns(*additive_columns), F.count("customer_id").alias("customers")
    )
    customers = rfm.with_recency(filter_not_null(per_customer, "customer_id"), as_of)
    model = forecast.fit_forecast(
        forecast.daily_revenue_series(daily_features), holidays
    )
    return {
        "kpis": lambda: kpi_totals.select(*reports.kpi_metrics()),
        "trend": lambda: anomalies.monthly_trend_with_anomalies(
            anomalies.anomalous_days(daily_features)
        ),
        "categories": lambda: reports.category_breakdown(per_product, products),
        "regions": lambda: reports.regional_breakdown(per_store, stores),
        "best_sellers": lambda: top_products(per_product, products),
        "segments": lambda: rfm.segment_means(rfm.with_segment(customers)),
        "forecast": lambda: forecast.forecast(model, holidays).select(
            "ds", *forecast.PREDICTION_COLUMNS
        ),
    }


def _rollups(sales: DataFrame) -> list[DataFrame]:
    """Aggregate sales to each of the `_GRAINS`, computing every measure the panels need."""
    grain = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in _GRAINS))
    rollups = materialize(
        sales.groupingSets([[name] for name in _GRAINS], *_GRAINS).agg(
            grain.alias("_grain"),
            *anomalies.day_features(),
            *rfm.purchase_history_aggregates(),
            *sum_columns("gross_profit"),
            *reports.kpi_counts(),
        )
    )
    return [rollups.filter(F.col("_grain") == name) for name in _GRAINS]


def _figures(name: str, panel: DataFrame) -> DataFrame:
    key_column = PANELS[name]
    item = (
        (F.col(key_column) if key_column else F.lit(None)).cast("string").alias("item")
    )
    numeric_columns = [
        field.name for field in panel.schema if isinstance(field.dataType, NumericType)
    ]
    metrics = [
        F.col(column).cast("double")
        for column in numeric_columns
        if column != key_column
    ]
    wide_df = panel.select(F.lit(name).alias("panel"), item, *metrics)
    return wide_df.unpivot(["panel", "item"], None, "metric", "value")
