"""Readers and writers for the sales star schema and its derived marts, each as a set of tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillmark.session import run_concurrently
from tillmark.sources import schemas
from tillmark.sources.tables import read_tables, write_table


class StarSchema(NamedTuple):
    """The sales fact table and its five dimension tables."""

    sales: DataFrame
    calendar: DataFrame
    products: DataFrame
    stores: DataFrame
    customers: DataFrame
    sellers: DataFrame


class Marts(NamedTuple):
    """The enriched sales table and the monthly, customer and product marts."""

    enriched: DataFrame
    monthly: DataFrame
    rfm: DataFrame
    abc: DataFrame


STAR_TABLES = {
    "sales": schemas.SALES,
    "calendar": schemas.CALENDAR,
    "products": schemas.PRODUCTS,
    "stores": schemas.STORES,
    "customers": schemas.CUSTOMERS,
    "sellers": schemas.SELLERS,
}
MART_TABLES = {
    "enriched": schemas.ENRICHED_SALES,
    "monthly": schemas.MONTHLY_MART,
    "rfm": schemas.RFM_MART,
    "abc": schemas.ABC_MART,
}


def load_star(spark: SparkSession, folder: str, fmt: str | None = None) -> StarSchema:
    """Load the star schema tables, failing fast if a table or required column is missing."""
    return StarSchema(*read_tables(spark, folder, *STAR_TABLES.values(), fmt=fmt))


def write_star(star: StarSchema, folder: str, fmt: str) -> StarSchema:
    """Write the star schema tables to `folder` and read them back."""
    return StarSchema(*_write_tables(star, STAR_TABLES, folder, fmt))


def register_views(star: StarSchema) -> None:
    """Register each star schema table as a temporary view under its table name."""
    for key, df in star._asdict().items():
        df.createOrReplaceTempView(STAR_TABLES[key].name)


def load_marts(spark: SparkSession, folder: str, fmt: str | None = None) -> Marts:
    """Load the marts lazily, so only those used by a report are scanned."""
    return Marts(*read_tables(spark, folder, *MART_TABLES.values(), fmt=fmt))


def write_marts(marts: Marts, folder: str, fmt: str) -> Marts:
    """Write all marts to `folder` (e.g. to export them in another format) and read them back."""
    return Marts(*_write_tables(marts, MART_TABLES, folder, fmt))


def _write_tables(
    dfs: StarSchema | Marts, tables: dict[str, schemas.Table], folder: str, fmt: str
) -> list[DataFrame]:
    pairs = zip(dfs, tables.values())
    write_jobs = [partial(write_table, df, folder, table, fmt) for df, table in pairs]
    return run_concurrently(dfs[0].sparkSession, write_jobs)
