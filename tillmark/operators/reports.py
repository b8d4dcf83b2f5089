"""KPIs, rollups and breakdowns of the revenue and profit recorded at the point of sale."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike, as_date, iso_date, shift_date
from tillmark.functions.measures import (
    count_lines_with_receipt,
    sales_count,
    sum_columns,
)
from tillmark.functions.numbers import (
    growth_rate,
    round2,
    rounded_ratio,
    safe_divide,
    total,
)
from tillmark.operators.filters import (
    validate_limit,
    filter_date_range,
    filter_year,
    filter_not_null,
)
from tillmark.operators.lines import with_date_parts
from tillmark.operators.ordering import top_per_group

MONTH_KEYS = ("sale_year", "sale_month")
KPI_COMPONENTS = (
    "net_revenue",
    "gross_profit",
    "priced_rows",
    "sale_rows",
    "customers",
)


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate the additive measures for each month that has sales."""
    return (
        with_date_parts(filter_not_null(sales, "sale_date"))
        .groupBy(*MONTH_KEYS)
        .agg(
            *sum_columns("net_revenue", "gross_profit", "quantity"),
            count_lines_with_receipt()
        )
    )


def with_average_ticket(totals: DataFrame) -> DataFrame:
    """Add `average_ticket`, the net revenue divided by the sale count."""
    average_ticket = rounded_ratio(F.col("net_revenue"), F.col("sale_count"))
    return totals.withColumn("average_ticket", average_ticket)


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return revenue, profit, units, sale count and average ticket for each month with sales."""
    return with_average_ticket(monthly_totals(sales))


def month_desc_order() -> list[Column]:
    """Return sort expressions that order months from newest to oldest."""
    return [F.desc(key) for key in MONTH_KEYS]


def latest_months(
    monthly: DataFrame, year: int | None = None, limit: int = 12
) -> DataFrame:
    """Return the latest monthly mart rows, ranked in `place` and optionally filtered by year."""
    return top_per_group(
        filter_year(monthly, year), month_desc_order(), validate_limit(limit)
    )


def kpi_counts() -> list[Column]:
    """Return aggregate expressions that count lines with non-null revenue and all lines."""
    return [F.count("net_revenue").alias("priced_rows"), sales_count()]


def kpi_sums() -> list[Column]:
    """Return aggregate expressions for `KPI_COMPONENTS`, except the non-additive `customers`."""
    return [*sum_columns("net_revenue", "gross_profit"), *kpi_counts()]


def kpi_metrics() -> list[Column]:
    """Return expressions that derive the KPIs from the `KPI_COMPONENTS` columns."""
    revenue = F.col("net_revenue")
    profit = F.col("gross_profit")
    margin = F.when(revenue > 0, rounded_ratio(profit * 100, revenue)).otherwise(0.0)
    return [
        round2(revenue).alias("net_revenue"),
        round2(profit).alias("gross_profit"),
        margin.alias("margin_pct"),
        rounded_ratio(revenue, F.col("priced_rows")).alias("average_ticket"),
        F.col("sale_rows"),
        F.col("customers"),
    ]


def kpis(
    sales: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Summarise a period in one row: revenue, profit, margin, average ticket, lines and buyers."""
    customer_count = F.count_distinct("customer_id").alias("customers")
    return (
        filter_date_range(sales, start, end)
        .agg(*kpi_sums(), customer_count)
        .select(*kpi_metrics())
    )


def daily_sales(sales: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Return revenue, profit and sale count for each day with sales from `start` through `end`."""
    return (
        filter_date_range(sales, as_date(start), as_date(end))
        .groupBy("sale_date")
        .agg(*sum_columns("net_revenue", "gross_profit"), count_lines_with_receipt())
        .withColumn("sale_date", iso_date("sale_date"))
        .withColumnRenamed("sale_date", "sale_day")
        .orderBy("sale_day")
    )


def revenue_summary(sales: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Return one row with a period's revenue, average ticket and year-over-year growth."""
    bounds = [F.lit(as_date(day)) for day in (start, end)]
    is_current = F.col("sale_date").between(*bounds)
    is_previous = F.col("sale_date").between(
        *(shift_date(day, months=-12) for day in bounds)
    )
    revenue = F.col("net_revenue")
    previous_revenue = F.col("previous_net_revenue")
    return (
        sales.filter(is_current | is_previous)
        .agg(
            total(F.when(is_current, revenue)).alias("net_revenue"),
            F.count_if(is_current).alias("transactions"),
            total(F.when(is_previous, revenue)).alias("previous_net_revenue"),
        )
        .select(
            revenue,
            "transactions",
            rounded_ratio(revenue, F.col("transactions")).alias("average_ticket"),
            previous_revenue,
            growth_rate(revenue, previous_revenue).alias("growth_rate"),
        )
    )


def category_breakdown(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, revenue share, profit and margin by product category."""
    return _breakdown(sales, products, "product_id", "category")


def regional_breakdown(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return revenue, revenue share, profit and margin by store region."""
    return _breakdown(sales, stores, "store_id", "region_name")


def _breakdown(
    sales: DataFrame, dimension: DataFrame, join_key: str, attribute: str
) -> DataFrame:
    aggregates = sum_columns("net_revenue", "gross_profit")
    key_totals = (
        sales.groupBy(join_key)
        .agg(*aggregates)
        .join(dimension.select(join_key, attribute), join_key, "left")
    )
    attribute_totals = key_totals.groupBy(attribute).agg(*aggregates)
    revenue = F.col("net_revenue")
    profit = F.col("gross_profit")
    return attribute_totals.select(
        attribute,
        revenue,
        safe_divide(revenue, F.sum(revenue).over(Window.partitionBy())).alias(
            "revenue_share"
        ),
        profit,
        safe_divide(profit, revenue).alias("margin"),
    )
