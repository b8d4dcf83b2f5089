"""ABC analysis: which products generate the first 80% of revenue, the next 15%, and the rest."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillmark.functions.labels import (
    ABC_CLASSES,
    ABC_LIMITS,
    abc_class,
    abc_curve_label,
)
from tillmark.functions.measures import gross_revenue, sum_columns
from tillmark.functions.numbers import rounded_ratio, safe_divide
from tillmark.operators.filters import filter_years
from tillmark.operators.lines import with_date_parts
from tillmark.operators.ordering import with_running_total, with_total_at_or_above
from tillmark.operators.products import best_selling_first, product_totals
from tillmark.workspace import materialize

UNSOLD_CLASS = "None"

# Histogram bins per factor of e in revenue. A 28-digit decimal spans fewer than 17,000 bins.
_BINS_PER_LOG_UNIT = 256
_SMALLEST_AMOUNT = Decimal("0.0001")


def with_abc_classes(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Classify per-product totals by their cumulative percentage of the group's net revenue.

    The percentage is rounded first, and tied products may be assigned different classes.
    """
    running_totals = with_running_total(totals, "net_revenue", best_selling_first(), by)
    percentage = rounded_ratio(F.col("running_total") * 100, F.col("group_total"))
    return running_totals.select(
        *totals.columns,
        F.col("running_total").alias("cumulative_revenue"),
        percentage.alias("cumulative_pct"),
    ).withColumn("abc_class", abc_class(F.col("cumulative_pct")))


def abc_products(sales: DataFrame) -> DataFrame:
    """Build the product mart: totals, cumulative share and ABC class for each product sold."""
    return with_abc_classes(product_totals(sales))


def abc_distribution(abc: DataFrame) -> DataFrame:
    """Count the products in each class of the product mart, sorted by count descending."""
    counts = abc.groupBy("abc_class").agg(F.count("*").alias("products"))
    return counts.orderBy(F.desc("products"), "abc_class")


def abc_curve(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Classify each product by the gross revenue share of all products earning at least as much.

    Unlike in the product mart, the share is not rounded and tied products get the same class.
    """
    totals = sales.groupBy(*by, "product_id").agg(gross_revenue())
    running_totals = with_total_at_or_above(totals, "gross_revenue", ["product_id"], by)
    cumulative = F.col("running_total")
    group_total = F.col("group_total")
    return running_totals.select(
        *totals.columns,
        safe_divide(cumulative, group_total).alias("cumulative_share"),
        abc_curve_label(cumulative, group_total).alias("abc_class"),
    )


def abc_class_migration(sales: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Return product counts and revenue for each ABC class transition between two years."""
    filtered_sales = with_date_parts(filter_years(sales, from_year, to_year))
    classified = with_abc_classes(
        product_totals(filtered_sales, ["sale_year"]), ["sale_year"]
    )
    aggregates = []
    for prefix, year in (("from", from_year), ("to", to_year)):
        in_year = F.col("sale_year") == year
        year_class = F.coalesce(
            F.max(F.when(in_year, F.col("abc_class"))), F.lit(UNSOLD_CLASS)
        )
        year_revenue = F.sum(F.when(in_year, F.col("net_revenue")))
        aggregates += [
            year_class.alias(f"{prefix}_class"),
            year_revenue.alias(f"{prefix}_revenue"),
        ]
    return (
        classified.groupBy("product_id")
        .agg(*aggregates)
        .groupBy("from_class", "to_class")
        .agg(F.count("*").alias("products"), *sum_columns("from_revenue", "to_revenue"))
    )


def approx_abc_classes(sales: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Classify products using two revenue cutoffs, avoiding a global sort.

    Shares are computed over products with positive revenue; all others are class C. Only a product
    whose cumulative share is within `tolerance` of a class boundary can get the adjacent class.
    """
    totals = materialize(product_totals(sales).select("product_id", "net_revenue"))
    revenue = F.col("net_revenue")
    bins = _revenue_histogram(totals.filter(revenue > 0), Decimal(0))
    total = sum(bucket.amount for bucket in bins)
    max_error = total * Decimal(str(tolerance))
    class_exprs = [
        F.when(
            revenue
            > F.lit(_find_revenue_cutoff(totals, bins, total * limit, max_error)),
            label,
        )
        for limit, label in zip(ABC_LIMITS, ABC_CLASSES)
    ]
    return totals.withColumn(
        "abc_class", F.coalesce(*class_exprs, F.lit(ABC_CLASSES[-1]))
    )


def _revenue_histogram(totals: DataFrame, min_revenue: Decimal) -> list[Row]:
    """Collect logarithmic revenue bins starting at `min_revenue`, in descending order."""
    revenue = F.col("net_revenue")
    offset = revenue - F.lit(min_revenue - _SMALLEST_AMOUNT)
    bins = totals.groupBy(F.floor(F.log(offset) * _BINS_PER_LOG_UNIT)).agg(
        F.min(revenue).alias("low"),
        F.max(revenue).alias("high"),
        F.sum(revenue).alias("amount"),
    )
    return sorted(bins.collect(), key=lambda bucket: bucket.high, reverse=True)


def _find_revenue_cutoff(
    totals: DataFrame, bins: list[Row], target: Decimal, max_error: Decimal
) -> Decimal:
    """Find the cutoff above which product revenues sum to `target`, or up to `max_error` less.

    If the bin that crosses the target exceeds `max_error` and can be split, rebin it recursively.
    """
    for bucket in bins:
        if bucket.amount <= target:
            target -= bucket.amount
        elif bucket.amount <= max_error or bucket.low == bucket.high:
            return bucket.high
        else:
            subset = totals.filter(
                F.col("net_revenue").between(F.lit(bucket.low), F.lit(bucket.high))
            )
            return _find_revenue_cutoff(
                totals, _revenue_histogram(subset, bucket.low), target, max_error
            )
    return Decimal(0)
