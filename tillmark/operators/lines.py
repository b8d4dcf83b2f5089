"""Derived columns for sale lines."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.dates import date_parts, month_start
from tillmark.functions.numbers import rounded_ratio, total

# The POS system records amounts to the cent, so a difference of up to one cent is not an error.
RECONCILIATION_TOLERANCE = Decimal("0.01")


def with_date_parts(sales: DataFrame) -> DataFrame:
    """Add `sale_year`, `sale_month` and `weekday` (Monday is 0)."""
    parts = date_parts("sale_date")
    return sales.withColumns(
        {name: parts[name] for name in ("sale_year", "sale_month", "weekday")}
    )


def with_month_start(sales: DataFrame) -> DataFrame:
    """Add `month_start`, the first day of the month of the sale."""
    return sales.withColumn("month_start", month_start("sale_date"))


def with_margin_pct(sales: DataFrame) -> DataFrame:
    """Add `margin_pct`, profit as a percentage of net revenue; null where revenue is 0."""
    margin = rounded_ratio(F.col("gross_profit") * 100, F.col("net_revenue"))
    return sales.withColumn("margin_pct", margin)


def enrich_sales(sales: DataFrame) -> DataFrame:
    """Add the date parts and the margin. This is idempotent."""
    return with_margin_pct(with_date_parts(sales))


def with_line_amounts(sales: DataFrame) -> DataFrame:
    """Add gross revenue, discount and cost, and fill in net revenue and profit where missing."""
    stored = {
        name: F.col(name) if name in sales.columns else F.lit(None)
        for name in ("net_revenue", "gross_profit")
    }
    net = F.coalesce(stored["net_revenue"], measures.line_net())
    return sales.withColumns(
        {
            "gross_revenue": measures.line_gross(),
            "discount_amount": measures.line_discount(),
            "net_revenue": net,
            "total_cost": measures.line_cost(),
            "gross_profit": F.coalesce(
                stored["gross_profit"], net - measures.line_cost()
            ),
        }
    )


def reconcile_amounts(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reconcile POS net revenue with computed net revenue, on lines where both are non-null."""
    stored = F.col("net_revenue")
    computed = F.col("_computed")
    is_comparable = stored.isNotNull() & computed.isNotNull()
    is_mismatch = F.abs(stored - computed) > F.lit(RECONCILIATION_TOLERANCE)
    return (
        sales.withColumn("_computed", measures.line_net())
        .groupBy(*by)
        .agg(
            measures.sales_count(),
            F.count_if(is_comparable).alias("compared_rows"),
            F.count_if(is_mismatch).alias("mismatched_rows"),
            total(F.when(is_comparable, stored)).alias("stored_net"),
            total(F.when(is_comparable, computed)).alias("computed_net"),
        )
        .withColumn("difference", F.col("stored_net") - F.col("computed_net"))
    )
