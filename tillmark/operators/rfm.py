"""Customer recency, frequency and monetary value (RFM) measures, quintile scores and segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike, as_date, resolve_as_of_date, days_between
from tillmark.functions.labels import rfm_code, rfm_segment
from tillmark.functions.measures import sum_columns
from tillmark.functions.numbers import mean, safe_divide, total
from tillmark.operators.filters import filter_date_range, filter_not_null
from tillmark.operators.joins import with_group_values
from tillmark.operators.quantiles import percentile_cuts
from tillmark.workspace import materialize

MEASURES = ("recency", "frequency", "monetary")
QUINTILE_EDGES = (0.2, 0.4, 0.6, 0.8)
NEW_CUSTOMER_SEGMENT = "New"


def purchase_history_aggregates() -> list[Column]:
    """Return aggregate expressions for last sale date, lines with a receipt and net revenue."""
    return [
        F.max("sale_date").alias("last_sale_date"),
        F.count("sale_id").alias("frequency"),
        total("net_revenue").alias("monetary"),
    ]


def merged_history_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial `purchase_history_aggregates` results."""
    last_sale_date = F.max("last_sale_date").alias("last_sale_date")
    return [last_sale_date, *sum_columns("frequency", "monetary")]


def customer_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate purchase history per customer, excluding sales with a null `customer_id`."""
    return (
        filter_not_null(sales, "customer_id")
        .groupBy("customer_id", *by)
        .agg(*purchase_history_aggregates())
    )


def with_recency(totals: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Add `recency`, the days from the latest purchase to `as_of`, which defaults to today."""
    as_of_date = F.lit(resolve_as_of_date(as_of))
    return totals.withColumn("recency", days_between("last_sale_date", as_of_date))


def rfm_metrics(
    sales: DataFrame,
    as_of: DateLike | None = None,
    customer_col: str = "customer_id",
    date_col: str = "sale_date",
    amount_col: str = "net_revenue",
    sale_col: str = "sale_id",
) -> DataFrame:
    """Compute each customer's RFM measures from any transaction table."""
    transactions = sales.select(customer_col, date_col, amount_col, sale_col).toDF(
        "customer_id", "sale_date", "net_revenue", "sale_id"
    )
    return with_recency(customer_totals(transactions), as_of).select(
        "customer_id", *MEASURES
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Add `r_score`, `f_score` and `m_score` from 1 to 5 using exact quintiles, plus `rfm_code`.

    Unlike `ntile`, scoring uses value cut-offs, so equal values always get the same score.
    """
    materialized = materialize(metrics)
    monetary_cuts = percentile_cuts(materialized, ["monetary"], QUINTILE_EDGES)
    with_cuts = with_group_values(
        _with_histogram_quintiles(materialized), monetary_cuts, []
    )
    scored = with_cuts.select(*metrics.columns, *map(_score, MEASURES))
    return scored.withColumn(
        "rfm_code", rfm_code(scored.r_score, scored.f_score, scored.m_score)
    )


def approx_rfm_scores(metrics: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Add RFM scores using approximate quintiles, each within `rank_error` of its exact rank."""
    materialized = materialize(metrics)

    def approximate_cuts(measure: str) -> Column:
        value = F.col(measure).cast("double")
        accuracy = round(1 / rank_error)
        return F.percentile_approx(value, QUINTILE_EDGES, accuracy).alias(
            f"{measure}_cuts"
        )

    with_cuts = with_group_values(
        materialized, materialized.agg(*map(approximate_cuts, MEASURES)), []
    )
    return with_cuts.select(*metrics.columns, *map(_score, MEASURES))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add each customer's `segment` based on their recency and frequency scores."""
    return scores.withColumn("segment", rfm_segment(F.col("r_score"), F.col("f_score")))


def customer_mart(sales: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Build the customer mart with each customer's RFM measures, scores and segment."""
    return rfm_segments(rfm_scores(rfm_metrics(sales, as_of)))


def with_segment(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add only `segment`, using per-group quintiles. `metrics` is read twice.

    Segments do not depend on monetary value, the only measure whose quintiles require a sort.
    """
    segment = rfm_segment(_score("recency"), _score("frequency")).alias("segment")
    return _with_histogram_quintiles(metrics, by).select(*metrics.columns, segment)


def segments_as_of(sales: DataFrame, snapshot_dates: Sequence[DateLike]) -> DataFrame:
    """Return each customer's RFM measures and segment per snapshot date, ignoring later sales.

    Sales are scanned once and aggregated per interval between consecutive snapshot dates. Each
    customer's running totals are then forward-filled until their next interval with a purchase.
    """
    sorted_dates = sorted(set(map(as_date, snapshot_dates)))
    interval_cases = [
        F.when(F.col("sale_date") <= day, index)
        for index, day in enumerate(sorted_dates, 1)
    ]
    interval_index = F.coalesce(*interval_cases)
    sales_with_interval = filter_date_range(sales, end=sorted_dates[-1]).withColumn(
        "_stretch", interval_index
    )
    customer_window = Window.partitionBy("customer_id").orderBy("_stretch")
    running_totals = customer_totals(sales_with_interval, ["_stretch"]).withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window),
            "_until": F.lead("_stretch", default=len(sorted_dates) + 1).over(
                customer_window
            ),
        }
    )
    effective_dates = F.slice(
        F.lit(sorted_dates), F.col("_stretch"), F.col("_until") - F.col("_stretch")
    )
    metrics = (
        materialize(running_totals)
        .withColumn("as_of", F.explode(effective_dates))
        .withColumn("recency", days_between("last_sale_date", "as_of"))
    )
    return with_segment(metrics.select("as_of", "customer_id", *MEASURES), ["as_of"])


def segment_history(sales: DataFrame, snapshot_dates: Sequence[DateLike]) -> DataFrame:
    """Return the customer count and monetary value per segment and snapshot date."""
    return (
        segments_as_of(sales, snapshot_dates)
        .groupBy("as_of", "segment")
        .agg(F.count("*").alias("customers"), *sum_columns("monetary"))
    )


def segment_migration(
    sales: DataFrame, from_date: DateLike, to_date: DateLike
) -> DataFrame:
    """Count the customers in each segment-to-segment transition between two dates."""
    if as_date(from_date) >= as_date(to_date):
        raise ValueError(f"{from_date} is not before {to_date}")

    def get_segment_on(day: DateLike) -> Column:
        return F.max(F.when(F.col("as_of") == as_date(day), F.col("segment")))

    from_segment = F.coalesce(get_segment_on(from_date), F.lit(NEW_CUSTOMER_SEGMENT))
    from_segment_size = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        segments_as_of(sales, [from_date, to_date])
        .groupBy("customer_id")
        .agg(
            from_segment.alias("from_segment"),
            get_segment_on(to_date).alias("to_segment"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
        .withColumn("share", F.col("customers") / from_segment_size)
    )


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Count the customers in each segment of the customer mart, largest first."""
    counts = rfm.groupBy("segment").agg(F.count("*").alias("customers"))
    return counts.orderBy(F.desc("customers"), "segment")


def join_rfm_totals(rfm: DataFrame, totals: DataFrame) -> DataFrame:
    """Join current totals to the customer mart, replacing its frequency and monetary values."""
    return rfm.drop("frequency", "monetary").join(totals, "customer_id")


def segment_means(customers: DataFrame) -> DataFrame:
    """Compute size, mean revenue and mean frequency per segment from one row per customer."""
    return (
        filter_not_null(customers, "segment")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            mean("monetary").alias("mean_revenue"),
            mean("frequency").alias("mean_frequency"),
        )
    )


def segment_summary(rfm: DataFrame, sales: DataFrame) -> DataFrame:
    """Summarise the stored segments using current sales. Return no rows if the mart has none."""
    if "segment" not in rfm.columns:
        rfm = rfm.withColumn("segment", F.lit(None).cast("string"))
    return segment_means(join_rfm_totals(rfm, customer_totals(sales)))


def segment_mix(
    sales: DataFrame, column: str, as_of: DateLike | None = None
) -> DataFrame:
    """Return buyer count, revenue and share of segment revenue by segment and `column`."""
    totals = materialize(customer_totals(sales, [column]))
    metrics = with_recency(
        totals.groupBy("customer_id").agg(*merged_history_aggregates()), as_of
    )
    segment_revenue = F.sum("net_revenue").over(Window.partitionBy("segment"))
    return (
        totals.join(
            with_segment(metrics).select("customer_id", "segment"), "customer_id"
        )
        .groupBy("segment", column)
        .agg(F.count("*").alias("buyers"), total("monetary").alias("net_revenue"))
        .withColumn("revenue_share", safe_divide(F.col("net_revenue"), segment_revenue))
    )


def _with_histogram_quintiles(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add per-group quintile cut-offs for recency and frequency, computed from histograms.

    Both have low cardinality: recency has at most one distinct value per calendar day, and
    frequency at most sqrt(2 * line count) distinct values.
    """
    cuts = percentile_cuts(
        metrics, ["recency", "frequency"], QUINTILE_EDGES, by, few_values=True
    )
    return with_group_values(metrics, cuts, by)


def _score(measure: str) -> Column:
    """Score a measure from 1 to 5 by cut-offs exceeded. Recency is reversed, as lower is better."""
    cuts = F.col(f"{measure}_cuts")
    cuts_exceeded = sum(
        (F.col(measure) > cuts[i]).cast("int") for i in range(len(QUINTILE_EDGES))
    )
    return (5 - cuts_exceeded if measure == "recency" else 1 + cuts_exceeded).alias(
        f"{measure[0]}_score"
    )
