"""ETL for enriched sales, the monthly, customer and product marts, and the denormalized extract."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike, resolve_as_of_date
from tillmark.functions.labels import ABC_CLASSES, SEGMENTS
from tillmark.operators import abc_analysis, attributes, lines, reports, rfm
from tillmark.plans.common import resolve_output_folder, cast_decimals_to_double
from tillmark.session import run_concurrently
from tillmark.sources.schemas import (
    ABC_MART,
    CUSTOMERS,
    ENRICHED_SALES,
    MONTHLY_MART,
    PRODUCTS,
    RFM_MART,
    SALES,
    SELLERS,
    STORES,
)
from tillmark.sources.star import Marts, load_star
from tillmark.sources.tables import (
    read_table,
    read_tables,
    table_path,
    write_parquet,
    write_table,
)

_log = logging.getLogger(__name__)

_LINE_KEY_COLUMNS = ("sale_id", "sale_date", "customer_id", "product_id")


class StageFailed(RuntimeError):
    """Raised when an ETL stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def build_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str | None = None,
    output_format: str = "parquet",
    as_of: DateLike | None = None,
) -> DataFrame:
    """Run the full ETL and return row counts per mart, ABC class and RFM segment."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    marts = store_marts(spark, data_dir, folder, input_format, output_format, as_of)
    class_counts = _label_counts(marts.abc, "abc_class", ABC_CLASSES)
    segment_counts = _label_counts(marts.rfm, "segment", SEGMENTS)
    mart_counts = mart_row_counts(marts).select(F.lit("mart").alias("section"), "*")
    return mart_counts.unionByName(class_counts).unionByName(segment_counts)


def enriched_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add date parts and margin to each sale line and write the result partitioned by year."""
    enriched = lines.enrich_sales(read_table(spark, data_dir, SALES))
    output_df = write_table(
        enriched, resolve_output_folder(spark, data_dir, output_dir), ENRICHED_SALES
    )
    derived_columns = ["sale_year", "sale_month", "weekday", "margin_pct"]
    return output_df.select(
        *_LINE_KEY_COLUMNS, "net_revenue", "gross_profit", *derived_columns
    )


def monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly revenue, profit, units, sales count and average ticket to CSV."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    mart = reports.monthly_sales(read_table(spark, data_dir, SALES))
    return cast_decimals_to_double(write_table(mart, folder, MONTHLY_MART, "csv"))


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Store each customer's recency, frequency, monetary value, scores and segment as CSV."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    mart = rfm.customer_mart(read_table(spark, data_dir, SALES), as_of)
    return cast_decimals_to_double(write_table(mart, folder, RFM_MART, "csv"))


def abc_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's revenue, cumulative share and ABC class to CSV."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    mart = abc_analysis.abc_products(read_table(spark, data_dir, SALES))
    return cast_decimals_to_double(write_table(mart, folder, ABC_MART, "csv"))


def sales_star_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized sales table with dimension attributes, for tools that cannot join."""
    path = table_path(resolve_output_folder(spark, data_dir, output_dir), "sales_star")
    tables = read_tables(spark, data_dir, SALES, PRODUCTS, STORES, SELLERS, CUSTOMERS)
    output_df = write_parquet(attributes.denormalize_sales(*tables), path)
    return output_df.select(
        *_LINE_KEY_COLUMNS, "net_revenue", *attributes.WIDE_ATTRIBUTES
    )


def store_marts(
    spark: SparkSession,
    star_dir: str,
    marts_dir: str,
    input_format: str | None,
    output_format: str,
    as_of: DateLike | None,
) -> Marts:
    """Validate the star schema, then build and write the marts. Raises StageFailed on any error.

    With Parquet output, the aggregates read the written enriched sales, so CSV is parsed only once.
    """
    as_of_date = resolve_as_of_date(as_of)
    with _stage("extract"):
        sales = load_star(spark, star_dir, input_format).sales
    with _stage("enrich"):
        enriched = write_table(
            lines.enrich_sales(sales), marts_dir, ENRICHED_SALES, output_format
        )
    source = enriched if output_format == "parquet" else sales
    with _stage("aggregate"):
        return Marts(
            enriched, *store_aggregates(source, marts_dir, output_format, as_of_date)
        )


def store_aggregates(
    sales: DataFrame, folder: str, fmt: str, as_of: DateLike
) -> list[DataFrame]:
    """Build and write the monthly, customer and product marts concurrently."""
    write_tasks = [
        lambda: write_table(reports.monthly_sales(sales), folder, MONTHLY_MART, fmt),
        lambda: write_table(rfm.customer_mart(sales, as_of), folder, RFM_MART, fmt),
        lambda: write_table(abc_analysis.abc_products(sales), folder, ABC_MART, fmt),
    ]
    return run_concurrently(sales.sparkSession, write_tasks)


def mart_row_counts(marts: Marts) -> DataFrame:
    """Return the `row_count` of each mart, with the mart name in `label`."""
    counts = [
        df.agg(F.lit(name).alias("label"), F.count("*").alias("row_count"))
        for name, df in marts._asdict().items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _label_counts(mart: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Count rows per label, including labels with no rows."""
    counts = mart.agg(
        *(F.count_if(F.col(column) == label).alias(label) for label in labels)
    )
    unpivoted = counts.unpivot([], list(labels), "label", "row_count")
    return unpivoted.withColumn("section", F.lit(column))


@contextmanager
def _stage(name: str) -> Iterator[None]:
    _log.info("stage %s started", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(name, error) from error
