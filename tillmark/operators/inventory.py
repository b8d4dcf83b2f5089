"""Inventory turnover and replenishment metrics, computed from sales and stock snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.measures import sum_columns, total_cost
from tillmark.functions.numbers import mean, safe_divide, total
from tillmark.operators.abc_analysis import with_abc_classes
from tillmark.operators.filters import filter_not_null
from tillmark.operators.joins import null_safe_join, with_group_values
from tillmark.operators.lines import with_date_parts
from tillmark.sources.schemas import INVENTORY, require_columns

DAYS_PER_YEAR = 365


def join_inventory(
    totals: DataFrame, inventory: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add `average_stock`, the mean snapshot value over all time; null if there is none.

    The join keys are the `by` columns that also exist in `inventory`.
    """
    join_keys = [column for column in by if column in inventory.columns]
    average = F.try_divide(F.sum("stock_value"), F.count("stock_value")).alias(
        "average_stock"
    )
    stock = inventory.groupBy(*join_keys).agg(average)
    if join_keys:
        return null_safe_join(totals, stock, join_keys, "left")
    return with_group_values(totals, stock, join_keys)


def inventory_turnover(
    sales: DataFrame, inventory: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute turnover per group: cost of sales divided by average stock."""
    costs = join_inventory(sales.groupBy(*by).agg(total_cost()), inventory, by)
    return costs.withColumn(
        "turnover", safe_divide(F.col("total_cost"), F.col("average_stock"))
    )


def inventory_days(
    sales: DataFrame, inventory: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return `inventory_turnover` with days of inventory, assuming each group spans a year."""
    days = safe_divide(F.lit(DAYS_PER_YEAR), F.col("turnover"))
    return inventory_turnover(sales, inventory, by).withColumn("inventory_days", days)


def abc_inventory_review(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Summarize stock value and days of inventory by year and that year's ABC class."""
    totals = (
        with_date_parts(filter_not_null(sales, "product_id", "sale_date"))
        .groupBy("sale_year", "product_id")
        .agg(*sum_columns("net_revenue"), total_cost())
    )
    days = safe_divide(
        F.col("stock_value").cast("double") * DAYS_PER_YEAR, F.col("total_cost")
    )
    return (
        join_inventory(
            with_abc_classes(totals, ["sale_year"]), inventory, ["product_id"]
        )
        .groupBy("sale_year", "abc_class")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("average_stock").isNull()).alias("unstocked_products"),
            *sum_columns("total_cost"),
            total("average_stock").alias("stock_value"),
        )
        .withColumn("inventory_days", days)
    )


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Sum `stock_value` per product over each store's latest snapshot, with the oldest date used."""
    require_columns(inventory.columns, INVENTORY.columns, INVENTORY.name)
    return (
        filter_not_null(inventory, *INVENTORY.columns)
        .groupBy("product_id", "store_id", "snapshot_date")
        .agg((F.sum("stock_value") / F.count("*")).alias("value"))
        .groupBy("product_id", "store_id")
        .agg(
            F.max_by("value", "snapshot_date").alias("value"),
            F.max("snapshot_date").alias("day"),
        )
        .groupBy("product_id")
        .agg(F.sum("value").alias("stock_value"), F.min("day").alias("oldest_snapshot"))
    )


def latest_unit_cost(sales: DataFrame) -> DataFrame:
    """Return each product's mean `unit_cost` on its latest sale date with a non-null cost."""
    return (
        filter_not_null(sales, "product_id", "sale_date", "unit_cost")
        .groupBy("product_id", "sale_date")
        .agg(mean("unit_cost").alias("unit_cost"))
        .groupBy("product_id")
        .agg(F.max_by("unit_cost", "sale_date").alias("unit_cost"))
    )


def replenishment_plan(
    sales: DataFrame, inventory: DataFrame, demand: DataFrame, days: int
) -> DataFrame:
    """Compute the cost of `demand` over `days` and the shortfall per stocked or sold product.

    `demand` holds each product's forecast daily units in `yhat`. Negative stock increases the
    shortfall and gives zero days of cover. Demand cannot be valued without a known unit cost.
    """
    units = demand.groupBy("product_id").agg(F.sum("yhat").alias("forecast_units"))
    costed_demand = units.join(latest_unit_cost(sales), "product_id", "left")
    stock = F.coalesce(F.col("stock_value").cast("double"), F.lit(0.0))
    forecast_units = F.coalesce("forecast_units", F.lit(0.0))
    cost = F.when(forecast_units == 0, 0.0).otherwise(
        forecast_units * F.col("unit_cost")
    )
    shortfall = F.when(cost <= stock, 0.0).otherwise(cost - stock)
    return costed_demand.join(latest_stock(inventory), "product_id", "full").select(
        "product_id",
        stock.alias("stock_value"),
        "oldest_snapshot",
        "unit_cost",
        forecast_units.alias("forecast_units"),
        cost.alias("demand_cost"),
        shortfall.alias("shortfall_value"),
        F.when(cost > 0, days * F.greatest(stock, F.lit(0.0)) / cost).alias(
            "cover_days"
        ),
    )
