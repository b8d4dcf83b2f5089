"""Detect anomalous trading days and receipts from revenue, volume, ticket size and discount."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import date_parts, iso_date
from tillmark.functions.measures import count_lines_with_receipt, sum_columns
from tillmark.functions.numbers import mean, safe_divide
from tillmark.models.isolation_forest import (
    CONTAMINATION,
    detect_anomalies,
    fit_isolation_forest,
    flag_anomalies,
    score_anomalies,
)
from tillmark.operators.filters import filter_not_null
from tillmark.operators.joins import join_dimension
from tillmark.operators.lines import with_month_start
from tillmark.workspace import materialize

DAY_FEATURES = (
    "net_revenue",
    "quantity",
    "sale_count",
    "mean_discount_pct",
    "average_ticket",
)
RECEIPT_FEATURES = (
    "net_revenue",
    "quantity",
    "line_count",
    "mean_discount_pct",
    "average_line",
)


def day_features() -> list[Column]:
    """Return aggregate expressions for `DAY_FEATURES`, each defaulting to 0 when undefined."""
    return _feature_aggregates(count_lines_with_receipt(), "average_ticket")


def daily_features(sales: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute features per trading day, adding the weekday and day of month for reporting."""
    parts = date_parts("sale_date")
    days = (
        filter_not_null(sales, *group_cols, "sale_date")
        .groupBy(*group_cols, "sale_date")
        .agg(*day_features())
    )
    return days.withColumns({name: parts[name] for name in ("weekday", "day_of_month")})


def anomalous_days(
    days: DataFrame,
    group_cols: Sequence[str] = (),
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score the output of `daily_features` and flag anomalies separately within each group."""
    return detect_anomalies(
        days, DAY_FEATURES, "sale_date", group_cols, contamination, few_rows=True
    )


def fit_day_detector(
    days: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Fit an isolation forest on the output of `daily_features`.

    The result includes the score `threshold` below which the training days are flagged.
    """
    training_days = materialize(days)
    forest = materialize(fit_isolation_forest(training_days, DAY_FEATURES, "sale_date"))
    scored = materialize(score_anomalies(training_days, forest, DAY_FEATURES))
    inliers = flag_anomalies(scored, contamination, few_rows=True).filter(
        ~F.col("is_anomaly")
    )
    return forest.withColumn("threshold", inliers.agg(F.min("score")).scalar())


def screen_days(days: DataFrame, detector: DataFrame) -> DataFrame:
    """Score new days with a fitted detector, flagging by its threshold, not a fixed fraction."""
    is_below_threshold = F.col("score") < detector.agg(F.min("threshold")).scalar()
    scored = score_anomalies(days, detector, DAY_FEATURES)
    return scored.withColumn("is_anomaly", F.coalesce(is_below_threshold, F.lit(False)))


def anomalous_receipts(
    sales: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return the features, anomaly score and anomaly flag for every receipt."""
    features = _feature_aggregates(F.count("*").alias("line_count"), "average_line")
    receipts = filter_not_null(sales, "sale_id").groupBy("sale_id").agg(*features)
    return detect_anomalies(
        receipts, RECEIPT_FEATURES, "sale_id", contamination=contamination
    )


def top_anomalies(scored_days: DataFrame, limit: int | None = None) -> DataFrame:
    """Return flagged days ranked in `place`, most anomalous first, up to an optional `limit`."""
    rank = F.row_number().over(Window.orderBy("score", "sale_date"))
    anomalies = scored_days.filter("is_anomaly").select(rank.alias("place"), "*")
    return anomalies if limit is None else anomalies.filter(F.col("place") <= limit)


def flag_sales_on_anomalous_days(
    sales: DataFrame, scored_days: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Enrich each sale line with the `day_score` and `is_anomaly` flag for its sale date."""
    join_keys = [*group_cols, "sale_date"]
    day_scores = materialize(scored_days.select(*join_keys, "score", "is_anomaly"))
    return join_dimension(sales, day_scores, join_keys).select(
        *sales.columns,
        F.col("score").alias("day_score"),
        F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly"),
    )


def monthly_trend_with_anomalies(
    scored_days: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate revenue and trading days by month, with a count and list of anomalous dates."""
    anomalous_dates = F.collect_list(F.when(F.col("is_anomaly"), iso_date("sale_date")))
    return (
        with_month_start(scored_days)
        .groupBy(*group_cols, "month_start")
        .agg(
            *sum_columns("net_revenue"),
            F.count("*").cast("int").alias("trading_days"),
            F.size(anomalous_dates).alias("anomalous_days"),
            F.array_join(F.sort_array(anomalous_dates), ",").alias("anomalous_dates"),
        )
    )


def _feature_aggregates(count_expr: Column, avg_revenue_alias: str) -> list[Column]:
    return [
        *sum_columns("net_revenue", "quantity"),
        count_expr,
        mean("discount_pct", default=0.0).alias("mean_discount_pct"),
        safe_divide(F.sum("net_revenue"), count_expr).alias(avg_revenue_alias),
    ]
