"""Join dimension attributes to sales. Sales with null or unmatched keys get null attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.measures import sum_columns
from tillmark.operators.joins import fits_broadcast, join_dimensions
from tillmark.operators.ordering import top_per_group

WIDE_ATTRIBUTES = (
    "product_name",
    "category",
    "region_name",
    "hire_date",
    "status",
    "signup_date",
)


def with_attributes(
    sales: DataFrame, products: DataFrame | None = None, stores: DataFrame | None = None
) -> DataFrame:
    """Add the product's `category` and the store's `region_name` from the dimensions provided."""
    return join_dimensions(sales, list(_attribute_tables(products, stores).values()))


def sum_by_attributes(
    sales: DataFrame,
    by: Sequence[str],
    aggregates: Sequence[Column],
    products: DataFrame | None = None,
    stores: DataFrame | None = None,
) -> DataFrame:
    """Compute additive aggregates grouped by sales columns and the attributes of `with_attributes`.

    Sale lines are never shuffled for a join. A dimension that is too large to broadcast is joined
    only after the lines have been pre-aggregated by its join key.
    """
    dims = _attribute_tables(products, stores)
    large_dims = {name: dim for name, dim in dims.items() if not fits_broadcast(dim[0])}
    enriched = join_dimensions(
        sales, [dim for name, dim in dims.items() if name not in large_dims]
    )
    grain = {*by, *(join_key for _, join_key in large_dims.values())} - set(large_dims)
    totals = enriched.groupBy(*sorted(grain)).agg(*aggregates)
    value_columns = totals.drop(*grain).columns
    if not large_dims:
        return totals.select(*by, *value_columns)
    for table, join_key in large_dims.values():
        totals = totals.join(table, join_key, "left")
    return totals.groupBy(*by).agg(*sum_columns(*value_columns))


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return the latest registration for each customer, breaking ties by ascending status."""
    sort_order = [F.desc_nulls_last("signup_date"), F.asc_nulls_last("status")]
    return top_per_group(customers, sort_order, 1, ["customer_id"]).drop("place")


def denormalize_sales(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Add product, store, seller and customer attributes, keeping exactly one row per sale line."""
    customer_dim = deduplicate_customers(customers).select(
        "customer_id", "status", "signup_date"
    )
    dimensions = [
        (customer_dim, "customer_id"),
        (sellers.select("seller_id", "hire_date"), "seller_id"),
        (stores.select("store_id", "region_name"), "store_id"),
        # Join products last to keep the long product names out of the other joins' shuffles.
        (products.select("product_id", "product_name", "category"), "product_id"),
    ]
    return join_dimensions(sales, dimensions).select(*sales.columns, *WIDE_ATTRIBUTES)


def _attribute_tables(
    products: DataFrame | None, stores: DataFrame | None
) -> dict[str, tuple[DataFrame, str]]:
    """Map each attribute to its two-column lookup table and join key, skipping omitted tables."""
    sources = {
        "region_name": (stores, "store_id"),
        "category": (products, "product_id"),
    }
    return {
        name: (table.select(join_key, name), join_key)
        for name, (table, join_key) in sources.items()
        if table is not None
    }
