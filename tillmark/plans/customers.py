"""Customer activity, retention, cohorts and lifetime value."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import DateLike
from tillmark.operators import cohorts, customers, targeting
from tillmark.operators.attributes import with_attributes
from tillmark.operators.lines import with_month_start
from tillmark.plans.common import resolve_output_folder, cast_decimals_to_double
from tillmark.sources.schemas import CALENDAR, CUSTOMERS, PRODUCTS, SALES, STORES
from tillmark.sources.tables import read_table, read_tables, table_path, write_parquet


def sales_of_customers(
    spark: SparkSession, data_dir: str, status: str = customers.ACTIVE_STATUS
) -> DataFrame:
    """Return sale lines for customers with the given status (active by default)."""
    sales, customers_df = read_tables(spark, data_dir, SALES, CUSTOMERS)
    return customers.sales_of_customers(
        sales, customers_df, customers.has_status(status)
    ).select(
        "sale_id", "sale_date", "customer_id", "product_id", "quantity", "net_revenue"
    )


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active buyer counts and revenue per active buyer by region and month."""
    sales, customers_df, stores = read_tables(spark, data_dir, SALES, CUSTOMERS, STORES)
    enriched_sales = with_month_start(with_attributes(sales, stores=stores))
    group_columns = ["region_name", "month_start"]
    return cast_decimals_to_double(
        customers.revenue_per_customer(enriched_sales, customers_df, group_columns)
    )


def new_customers(
    spark: SparkSession, data_dir: str, as_of: DateLike | None = None
) -> DataFrame:
    """Count each store's buyers and how many of them signed up in the `as_of` month."""
    sales, customers_df = read_tables(spark, data_dir, SALES, CUSTOMERS)
    return customers.new_customers(sales, customers_df, as_of, ["store_id"])


def retention_ratio(
    spark: SparkSession, data_dir: str, as_of: DateLike | None = None
) -> DataFrame:
    """Divide the buyer count of the month before `as_of` by each month's prior-month count."""
    return cohorts.retention_ratio(
        *read_tables(spark, data_dir, SALES, CALENDAR), as_of
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each store's buyers who bought there again the next month."""
    sales, stores, calendar = read_tables(spark, data_dir, SALES, STORES, CALENDAR)
    return cohorts.customer_retention(
        sales, calendar, ["store_id"], stores.select("store_id")
    )


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's first purchase date to each sale line to separate new and repeat sales."""
    return cohorts.with_first_purchase(read_table(spark, data_dir, SALES)).select(
        "sale_id",
        "customer_id",
        "product_id",
        "sale_date",
        "first_purchase_date",
        "is_first_day",
    )


def cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months, indexed from the month of their first purchase."""
    return cohorts.cohort_index(read_table(spark, data_dir, SALES))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each acquisition cohort."""
    return cast_decimals_to_double(
        cohorts.cohort_matrix(read_table(spark, data_dir, SALES))
    )


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    repurchase: float = customers.REPURCHASE_RATE,
    months: int = customers.LIFETIME_MONTHS,
) -> DataFrame:
    """Estimate each customer's lifetime value from their average ticket and purchase days."""
    sales = read_table(spark, data_dir, SALES)
    return cast_decimals_to_double(
        customers.customer_lifetime_value(sales, repurchase, months)
    )


def customer_targeting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Write each customer's profile and contact priority for retention campaigns."""
    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir), "customer_profiles"
    )
    tables = read_tables(spark, data_dir, SALES, CUSTOMERS, PRODUCTS)
    return cast_decimals_to_double(
        write_parquet(targeting.customer_profiles(*tables, as_of), path)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, year-to-date and all-time distinct buyers, per store and chain-wide."""
    return customers.approx_distinct_buyers(read_table(spark, data_dir, SALES))
