"""Best sellers, rankings and ABC analysis of the product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import resolve_report_year
from tillmark.operators import abc_analysis, inventory, products, requests
from tillmark.plans.common import cast_decimals_to_double, load_or_build_mart
from tillmark.sources.schemas import ABC_MART, INVENTORY, PRODUCTS, REQUESTS, SALES
from tillmark.sources.tables import read_table, read_tables


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product categories available in report filters."""
    return products.categories(read_table(spark, data_dir, PRODUCTS))


def top_products(
    spark: SparkSession, data_dir: str, limit: int = 10, category: str | None = None
) -> DataFrame:
    """Return the top catalogue products by net revenue, optionally filtered by category."""
    sales, products_df = read_tables(spark, data_dir, SALES, PRODUCTS)
    return cast_decimals_to_double(
        products.top_products(sales, products_df, limit, category)
    )


def top_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products for each saved request's category and limit."""
    tables = read_tables(spark, data_dir, REQUESTS, SALES, PRODUCTS)
    return cast_decimals_to_double(requests.top_product_requests(*tables))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product names by gross revenue."""
    return cast_decimals_to_double(
        products.product_rank(*read_tables(spark, data_dir, SALES, PRODUCTS))
    )


def top_n_or_other(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` product names, with the rest aggregated into one row."""
    return cast_decimals_to_double(
        products.top_n_or_other(*read_tables(spark, data_dir, SALES, PRODUCTS), n)
    )


def abc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative gross revenue within each store."""
    return cast_decimals_to_double(
        abc_analysis.abc_curve(read_table(spark, data_dir, SALES), ["store_id"])
    )


def abc_distribution(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Count products per ABC class in the product mart, largest class first."""
    mart = load_or_build_mart(
        spark, ABC_MART, marts_dir, data_dir, abc_analysis.abc_products
    )
    return abc_analysis.abc_distribution(mart)


def abc_class_migration(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Compute year-over-year product migration between ABC classes."""
    sales = read_table(spark, data_dir, SALES)
    year = resolve_report_year(year)
    return cast_decimals_to_double(
        abc_analysis.abc_class_migration(sales, year - 1, year)
    )


def abc_inventory_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inventory held and stock coverage by ABC class and year."""
    return cast_decimals_to_double(
        inventory.abc_inventory_review(*read_tables(spark, data_dir, SALES, INVENTORY))
    )


def approx_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ABC classes with two revenue thresholds to avoid sorting a large catalogue."""
    return cast_decimals_to_double(
        abc_analysis.approx_abc_classes(read_table(spark, data_dir, SALES))
    )
