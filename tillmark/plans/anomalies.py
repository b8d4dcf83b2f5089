"""Anomaly detection for trading days and receipts, and promotion impact analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike, resolve_training_cutoff
from tillmark.functions.measures import sum_columns
from tillmark.models import anomalies, promotions
from tillmark.models.holidays import read_holidays
from tillmark.models.isolation_forest import CONTAMINATION
from tillmark.operators.attributes import sum_by_attributes
from tillmark.plans.common import resolve_output_folder, cast_decimals_to_double
from tillmark.sources.schemas import DAILY_ANOMALIES, PRODUCTS, SALES
from tillmark.sources.tables import (
    is_complete,
    read_table,
    read_tables,
    table_path,
    write_parquet,
    write_table,
)

DAY_DETECTOR = "day_detector"
STORE_DAY_SCORES = "store_day_anomalies"


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unscored daily features: revenue, units, sale count, mean discount and mean ticket."""
    return cast_decimals_to_double(
        anomalies.daily_features(read_table(spark, data_dir, SALES))
    )


def daily_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contamination: float = CONTAMINATION,
    output_format: str = "parquet",
) -> DataFrame:
    """Score every trading day, flag the top `contamination` fraction, and write all days."""
    output_folder = resolve_output_folder(spark, data_dir, output_dir)
    scored = _scored_days(read_table(spark, data_dir, SALES), contamination)
    return cast_decimals_to_double(
        write_table(scored, output_folder, DAILY_ANOMALIES, output_format)
    )


def store_day_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score and flag each store's trading days against its own history, and write all days."""
    output_path = table_path(
        resolve_output_folder(spark, data_dir, output_dir), STORE_DAY_SCORES
    )
    store_days = anomalies.daily_features(
        read_table(spark, data_dir, SALES), ["store_id"]
    )
    features = store_days.select("store_id", "sale_date", *anomalies.DAY_FEATURES)
    scored = anomalies.anomalous_days(features, ["store_id"], contamination)
    return cast_decimals_to_double(write_parquet(scored, output_path))


def screen_new_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_through: DateLike | None = None,
) -> DataFrame:
    """Score and flag trading days after the training cutoff using a saved detector.

    The detector is fitted only if it is missing from the output folder, so a daily run reads no
    older sales and always gives the same result for an unchanged day.
    """
    training_cutoff = resolve_training_cutoff(trained_through)
    model_path = table_path(
        resolve_output_folder(spark, data_dir, output_dir),
        f"{DAY_DETECTOR}_{training_cutoff}",
    )
    features = anomalies.daily_features(read_table(spark, data_dir, SALES))
    is_new = F.col("sale_date") > training_cutoff
    if not is_complete(spark, model_path):
        write_parquet(anomalies.fit_day_detector(features.filter(~is_new)), model_path)
    return cast_decimals_to_double(
        anomalies.screen_days(features.filter(is_new), spark.read.parquet(model_path))
    )


def top_anomalies(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the flagged trading days, most anomalous first."""
    flagged = anomalies.top_anomalies(
        _scored_days(read_table(spark, data_dir, SALES)), limit
    )
    return cast_decimals_to_double(
        flagged.select("place", "sale_date", "net_revenue", "sale_count", "score")
    )


def flag_sales_on_anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale line with its day's anomaly score and flag, for auditing."""
    sales = read_table(spark, data_dir, SALES)
    audit_lines = sales.select("sale_id", "sale_date", "product_id", "net_revenue")
    return anomalies.flag_sales_on_anomalous_days(audit_lines, _scored_days(sales))


def monthly_trend_with_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue trend with each month's anomalous days."""
    scored = _scored_days(read_table(spark, data_dir, SALES))
    return cast_decimals_to_double(anomalies.monthly_trend_with_anomalies(scored))


def receipt_anomalies(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Screen every receipt for fraud or data entry errors using its amounts, size and discount."""
    return cast_decimals_to_double(
        anomalies.anomalous_receipts(read_table(spark, data_dir, SALES), contamination)
    )


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue and profit uplift per category on anomalous high-discount days."""
    sales, products = read_tables(spark, data_dir, SALES, PRODUCTS)
    scored_days = promotions.with_promotion_flag(_scored_days(sales))
    aggregates = sum_columns("net_revenue", "gross_profit")
    holidays = read_holidays(spark, data_dir)
    category_totals = sum_by_attributes(
        sales, ["category", "sale_date"], aggregates, products
    )
    return cast_decimals_to_double(
        promotions.promotion_impact(category_totals, scored_days, holidays, "category")
    )


def _scored_days(sales: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    return anomalies.anomalous_days(
        anomalies.daily_features(sales), contamination=contamination
    )
