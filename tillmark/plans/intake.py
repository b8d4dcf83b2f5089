"""Data ingestion: CSV export and import, raw point-of-sale (POS) feeds and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import DateLike, resolve_as_of_date
from tillmark.operators import feed, loading, quality
from tillmark.plans.common import resolve_output_folder, cast_decimals_to_double
from tillmark.plans.marts import store_aggregates
from tillmark.session import run_concurrently
from tillmark.sources.schemas import (
    CORRECTIONS,
    CUSTOMERS,
    FEED,
    PRODUCTS,
    SALES,
    SELLERS,
    STORES,
)
from tillmark.sources.star import load_star, write_star
from tillmark.sources.tables import (
    require_table_path,
    read_table,
    read_tables,
    table_path,
    write_parquet,
    write_table,
)
from tillmark.workspace import materialize, new_scratch_path

_DIMENSIONS_BY_KEY = {
    "customer_id": CUSTOMERS,
    "product_id": PRODUCTS,
    "store_id": STORES,
    "seller_id": SELLERS,
}


def round_trip_star_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema as six CSV tables, read them back and profile every column."""
    star = load_star(spark, data_dir)
    export_star = star._replace(sales=star.sales.drop("loaded_at"))
    folder = resolve_output_folder(spark, data_dir, output_dir)
    return quality.profile_star(write_star(export_star, folder, "csv"))


def ingest_sales_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw POS exports into a typed sales table and quarantine malformed lines."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    parsed = materialize(feed.parse_feed(read_table(spark, data_dir, FEED)))
    accepted = write_parquet(
        feed.accepted_lines(parsed), table_path(folder, "feed_sales")
    )
    rejected = write_parquet(
        feed.rejected_lines(parsed), table_path(folder, "feed_quarantine")
    )
    return feed.union_line_outcomes(accepted, rejected)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Merge sales, POS exports and corrections into one validated table and build its marts.

    Rows that are not loaded are quarantined in `held_back` with a reason. The returned summary
    reconciles all input rows by source, outcome and month.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    as_of_date = resolve_as_of_date(as_of)
    tables = read_tables(
        spark, data_dir, SALES, FEED, CORRECTIONS, *_DIMENSIONS_BY_KEY.values()
    )
    is_csv = require_table_path(spark, data_dir, SALES).endswith(".csv")
    classified = loading.classify_rows(
        *tables[:3], dict(zip(_DIMENSIONS_BY_KEY, tables[3:])), read_once=is_csv
    )
    # Partition by `holds_back` so partition pruning lets the quarantine write skip all other rows.
    flagged = classified.withColumn("holds_back", loading.holds_back())
    staged = write_parquet(flagged, new_scratch_path(spark), ["holds_back"])
    quarantine_candidates = staged.filter("holds_back").drop("holds_back")
    write_tasks = [
        lambda: write_table(loading.loaded_rows(staged), folder, SALES),
        lambda: write_parquet(
            loading.quarantined_rows(quarantine_candidates),
            table_path(folder, "held_back"),
        ),
    ]
    valid_sales, quarantined = run_concurrently(spark, write_tasks)
    store_aggregates(valid_sales, folder, "parquet", as_of_date)
    return cast_decimals_to_double(loading.summarize_load(valid_sales, quarantined))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphan and duplicate keys and out-of-range values in the star schema."""
    return quality.data_quality_report(load_star(spark, data_dir))


def validate_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split sales into valid and quarantined rows, and return the latter with rejection reasons.

    Both are written in one pass, as the `verdict=valid` and `verdict=quarantined` partitions of
    `checked_sales`. They are committed together, so they always form one complete input snapshot.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    dimensions = {
        key: read_table(spark, data_dir, table)
        for key, table in _DIMENSIONS_BY_KEY.items()
    }
    checked_sales = quality.with_rejection_reasons(
        read_table(spark, data_dir, SALES), dimensions
    )
    validation_status = F.when(F.col("reasons").isNull(), "valid").otherwise(
        "quarantined"
    )
    path = table_path(folder, "checked_sales")
    output_df = write_parquet(
        checked_sales.withColumn("verdict", validation_status), path, ["verdict"]
    )
    return output_df.filter(F.col("verdict") == "quarantined").select(
        "sale_id", "sale_date", *_DIMENSIONS_BY_KEY, "quantity", "discount", "reasons"
    )


def quality_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving, incomplete, out-of-range and duplicate sale lines per load date."""
    return quality.quality_by_load_day(read_table(spark, data_dir, SALES))
