"""Year-end close for fiscal 2024: every date-dependent job, pinned to that year's dates.

The underlying plans default to the current date. These wrappers give reproducible results that
match the SQL statements alongside the plans.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans import (
    anomalies,
    clusters,
    customers,
    dashboard,
    forecasts,
    intake,
    marts,
    products,
    refresh,
    reports,
    segments,
    training,
    trends,
    updates,
)

YEAR = 2024
FIRST_DAY = f"{YEAR}-01-01"
MID_YEAR = f"{YEAR}-06-30"
THIRD_QUARTER_END = f"{YEAR}-09-30"
LAST_DAY = f"{YEAR}-12-31"
LOAD_CUTOFFS = (f"{YEAR}-10-01", f"{YEAR}-12-01")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data mart ETL as of year end."""
    return marts.build_marts(spark, data_dir, as_of=LAST_DAY)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer RFM mart as of year end."""
    return marts.rfm_segments(spark, data_dir, as_of=LAST_DAY)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validated warehouse load as of year end."""
    return intake.load_warehouse(spark, data_dir, as_of=LAST_DAY)


def restate_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the marts before and after corrections as of year end."""
    return updates.restate_marts(spark, data_dir, as_of=LAST_DAY)


def monthly_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly sales mart in three incremental loads."""
    return updates.monthly_sales_incremental(spark, data_dir, cutoffs=LOAD_CUTOFFS)


def rfm_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals and the changes from the December incremental load."""
    return updates.rfm_metrics_incremental(
        spark, data_dir, None, LOAD_CUTOFFS[1:], LAST_DAY
    )


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year's KPIs."""
    return reports.kpis(spark, data_dir, FIRST_DAY, LAST_DAY)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for each trading day of the year."""
    return reports.daily_sales(spark, data_dir, FIRST_DAY, LAST_DAY)


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue year over year."""
    return reports.revenue_summary(spark, data_dir, FIRST_DAY, LAST_DAY)


def daily_prior_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day of the year with the same day in the prior month and prior year."""
    return trends.daily_prior_periods(spark, data_dir, YEAR)


def revenue_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue per product at each month end of the year."""
    return trends.revenue_cumulative(spark, data_dir, YEAR)


def run_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's run rate as of year end."""
    return trends.run_rate_forecast(spark, data_dir, as_of=LAST_DAY)


def new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyers who signed up in December."""
    return customers.new_customers(spark, data_dir, as_of=LAST_DAY)


def retention_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention ratio as of year end."""
    return customers.retention_ratio(spark, data_dir, as_of=LAST_DAY)


def customer_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build campaign targeting profiles as of year end."""
    return customers.customer_targeting(spark, data_dir, as_of=LAST_DAY)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics per customer as of year end."""
    return segments.rfm_metrics(spark, data_dir, as_of=LAST_DAY)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate RFM scores as of year end."""
    return segments.approx_rfm_scores(spark, data_dir, as_of=LAST_DAY)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment sizes as of year end."""
    return segments.segment_distribution(spark, data_dir, as_of=LAST_DAY)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean metrics per segment as of year end."""
    return segments.segment_summary(spark, data_dir, as_of=LAST_DAY)


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transitions between RFM segments during the year."""
    return segments.rfm_segment_migration(spark, data_dir, YEAR)


def rfm_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end RFM segment snapshots for the year."""
    return segments.rfm_segment_history(spark, data_dir, YEAR)


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by segment and category as of year end."""
    return segments.segment_category_mix(spark, data_dir, as_of=LAST_DAY)


def abc_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year transitions between ABC classes."""
    return products.abc_class_migration(spark, data_dir, YEAR)


def forecast_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with models trained through September and on the full history."""
    return forecasts.forecast_from_saved_model(
        spark, data_dir, first_through=THIRD_QUARTER_END
    )


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM z-scores per customer as of year end."""
    return clusters.standardize_rfm(spark, data_dir, as_of=LAST_DAY)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clustering costs for the elbow curve as of year end."""
    return clusters.elbow_curve(spark, data_dir, as_of=LAST_DAY)


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers as of year end."""
    return clusters.cluster_customers(spark, data_dir, as_of=LAST_DAY)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster profiles as of year end."""
    return clusters.cluster_profiles(spark, data_dir, as_of=LAST_DAY)


def assign_saved_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign year-end customers to the clusters fitted at mid-year."""
    return clusters.assign_saved_clusters(spark, data_dir, None, MID_YEAR, LAST_DAY)


def screen_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous days in Q4 with a detector trained through Q3."""
    return anomalies.screen_new_days(spark, data_dir, trained_through=THIRD_QUARTER_END)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model training job as of year end."""
    return training.train_models(spark, data_dir, as_of=LAST_DAY)


def staged_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perform the full refresh in two runs as of year end."""
    return refresh.run_staged_refresh(spark, data_dir, as_of=LAST_DAY)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard as of year end."""
    return dashboard.dashboard_refresh(spark, data_dir, as_of=LAST_DAY)
