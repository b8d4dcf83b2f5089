"""Customer profiles for retention campaigns."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.dates import DateLike
from tillmark.operators import rfm
from tillmark.operators.attributes import sum_by_attributes
from tillmark.operators.customers import (
    ACTIVE_STATUS,
    LIFETIME_MONTHS,
    REPURCHASE_RATE,
    has_status,
)
from tillmark.operators.filters import filter_not_null
from tillmark.operators.ordering import with_running_total
from tillmark.workspace import materialize


def customer_profiles(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Return each customer's status, segment, lifetime value, profit, top store and top category.

    `contact_order` ranks each segment's active customers from 1 by descending lifetime value.
    Customers with no purchases have a null segment and are excluded from the quintiles.
    """
    customer_sales = filter_not_null(sales, "customer_id")
    aggregates = measures.sum_columns("net_revenue")
    store_revenue = customer_sales.groupBy("customer_id", "store_id").agg(*aggregates)
    category_revenue = sum_by_attributes(
        customer_sales, ["customer_id", "category"], aggregates, products
    )
    is_active = F.bool_or(has_status(ACTIVE_STATUS)).alias("is_active")
    profiles = materialize(
        _segment_buyers(customer_sales, as_of)
        .join(
            _top_choice_by_revenue(store_revenue, "store_id", "home_store_id"),
            "customer_id",
            "left",
        )
        .join(
            _top_choice_by_revenue(category_revenue, "category", "favourite_category"),
            "customer_id",
            "left",
        )
        .join(customers.groupBy("customer_id").agg(is_active), "customer_id", "full")
        .fillna({"is_active": False, "gross_profit": 0})
    )
    is_target = F.col("is_active") & F.col("segment").isNotNull()
    order_by = [F.desc("lifetime_value"), F.asc("customer_id")]
    targets = profiles.filter(is_target).withColumn("_one", F.lit(1))
    ranked = with_running_total(targets, "_one", order_by, ["segment"])
    all_profiles = ranked.unionByName(
        profiles.filter(~is_target), allowMissingColumns=True
    )
    profile_columns = profiles.drop("customer_id", "is_active").columns
    contact_order = F.col("running_total").alias("contact_order")
    return all_profiles.select(
        "customer_id", "is_active", *profile_columns, contact_order
    )


def _segment_buyers(sales: DataFrame, as_of: DateLike | None) -> DataFrame:
    # The number of purchase days cancels out of the lifetime value formula, unless it is zero.
    multiplier = F.lit(Decimal(str(REPURCHASE_RATE)) * LIFETIME_MONTHS)
    projected_revenue = measures.net_revenue().cast("decimal(32,6)") * multiplier
    lifetime_value = (
        F.when(F.count("sale_date") > 0, projected_revenue)
        .otherwise(0)
        .alias("lifetime_value")
    )
    aggregates = (
        *rfm.purchase_history_aggregates(),
        lifetime_value,
        *measures.sum_columns("gross_profit"),
    )
    totals = materialize(
        rfm.with_recency(sales.groupBy("customer_id").agg(*aggregates), as_of)
    )
    return rfm.with_segment(totals).select(
        "customer_id", "segment", "lifetime_value", "last_sale_date", "gross_profit"
    )


def _top_choice_by_revenue(
    totals: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Return each customer's top non-null `value_col` by net revenue, using the lowest on ties."""
    top_value = F.min(F.struct((-F.col("net_revenue")).alias("loss"), value_col))[
        value_col
    ]
    return (
        filter_not_null(totals, value_col)
        .groupBy("customer_id")
        .agg(top_value.alias(output_col))
    )
