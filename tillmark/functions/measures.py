"""Report measures computed from each line item's quantity, price, cost and discount.

The aggregates take no arguments, so they can be combined in one `groupBy`, `rollup` or `cube`
under any filter. They ignore precomputed point-of-sale amounts; use `sum_columns` for those.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.functions.numbers import mean, safe_divide, total


def line_gross() -> Column:
    """Return a line item's revenue before discount."""
    return F.col("quantity") * F.col("unit_price")


def line_discount() -> Column:
    """Return a line item's discount amount, treating a null discount as 0."""
    return line_gross() * F.coalesce("discount", F.lit(0))


def line_net() -> Column:
    """Return a line item's revenue after discount."""
    return line_gross() * (1 - F.coalesce("discount", F.lit(0)))


def line_cost() -> Column:
    """Return a line item's cost of goods sold."""
    return F.col("quantity") * F.col("unit_cost")


def gross_revenue() -> Column:
    """Sum revenue before discounts."""
    return total(line_gross()).alias("gross_revenue")


def net_revenue() -> Column:
    """Sum revenue after discounts."""
    return total(line_net()).alias("net_revenue")


def total_cost() -> Column:
    """Sum the cost of goods sold."""
    return total(line_cost()).alias("total_cost")


def gross_profit() -> Column:
    """Return net revenue minus total cost."""
    return (net_revenue() - total_cost()).alias("gross_profit")


def gross_margin() -> Column:
    """Return gross profit as a fraction of net revenue."""
    return safe_divide(gross_profit(), net_revenue()).alias("gross_margin")


def average_order_value() -> Column:
    """Return gross revenue per distinct `sale_id`."""
    return safe_divide(gross_revenue(), F.count_distinct("sale_id")).alias(
        "average_order_value"
    )


def sales_count() -> Column:
    """Count all line items, including those with a null `sale_id`."""
    return F.count("*").alias("sale_rows")


def average_discount() -> Column:
    """Return the unweighted mean discount rate across line items."""
    return mean("discount").alias("average_discount")


def discount_loss() -> Column:
    """Sum the revenue lost to discounts."""
    return total(line_discount()).alias("discount_loss")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [total(column).alias(column) for column in columns]


def count_lines_with_receipt() -> Column:
    """Count line items with a non-null `sale_id`, which is how the marts count sales."""
    return F.count("sale_id").alias("sale_count")
