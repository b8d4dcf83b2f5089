"""Product totals, best sellers and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.labels import OTHERS_LABEL
from tillmark.functions.measures import gross_revenue, sum_columns
from tillmark.operators.filters import validate_limit, filter_category, filter_not_null
from tillmark.operators.ordering import top_per_group, with_dense_rank
from tillmark.workspace import materialize


def categories(products: DataFrame) -> DataFrame:
    """Return the catalogue's distinct categories, sorted, including those with no sales."""
    return products.select("category").distinct().orderBy("category")


def product_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum net revenue and units per product, including products missing from the catalogue."""
    sums = sum_columns("net_revenue", "quantity")
    return filter_not_null(sales, "product_id").groupBy(*by, "product_id").agg(*sums)


def join_products(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add name and category to per-product totals, dropping products not in the catalogue."""
    return products.select("product_id", "product_name", "category").join(
        totals, "product_id"
    )


def best_selling_first() -> list[Column]:
    """Return the sort order by descending net revenue, breaking ties by ascending product ID."""
    return [F.desc("net_revenue"), F.asc("product_id")]


def top_products(
    sales: DataFrame, products: DataFrame, limit: int = 10, category: str | None = None
) -> DataFrame:
    """Return the catalogue's best sellers with their `place`, optionally filtered by category."""
    candidates = join_products(
        product_totals(sales), filter_category(products, category)
    )
    best_sellers = top_per_group(
        candidates, best_selling_first(), validate_limit(limit)
    )
    return best_sellers.select("place", *candidates.columns)


def name_totals(
    sales: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum gross revenue across products with the same name. Unmatched products get a null name."""
    return (
        sales.groupBy(*by, "product_id")
        .agg(gross_revenue())
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .groupBy(*by, "product_name")
        .agg(*sum_columns("gross_revenue"))
    )


def product_rank(
    sales: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each sold product name with `revenue_rank`, its dense rank by gross revenue."""
    totals = name_totals(sales, products, by)
    ranked = with_dense_rank(totals, "gross_revenue", ["product_name"], by)
    return ranked.withColumn("revenue_rank", F.col("dense_rank").cast("int")).drop(
        "dense_rank"
    )


def top_n_or_other(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the product names in the top `n` ranks, including ties, and one row for the rest.

    The `n` highest distinct revenues determine the ranks, which avoids a full sort.
    """
    totals = materialize(name_totals(sales, products))
    top_revenues = (
        totals.select("gross_revenue")
        .distinct()
        .orderBy(F.desc("gross_revenue"))
        .limit(validate_limit(n))
        .agg(F.sort_array(F.collect_list("gross_revenue"), asc=False))
    )
    position = F.array_position(top_revenues.scalar(), F.col("gross_revenue"))
    label = F.when(F.col("revenue_rank").isNull(), OTHERS_LABEL).otherwise(
        F.col("product_name")
    )
    return (
        totals.withColumn("_position", position.cast("int"))
        .withColumn("revenue_rank", F.nullif("_position", F.lit(0)))
        .groupBy(label.alias("label"), "revenue_rank")
        .agg(*sum_columns("gross_revenue"), F.count("*").alias("name_count"))
    )
