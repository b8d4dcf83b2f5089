"""Streaming ingestion of raw point-of-sale exports."""

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.batch_table import BatchTable
from tillmark.functions.measures import sum_columns
from tillmark.operators import feed
from tillmark.operators.incremental import merge_totals
from tillmark.plans.common import resolve_output_folder, cast_decimals_to_double
from tillmark.sources import files
from tillmark.sources.schemas import FEED, conform_to_schema
from tillmark.sources.tables import (
    require_table_path,
    create_local_dataframe,
    write_parquet,
)
from tillmark.streaming.runner import arriving_files, layout_options, run_stream
from tillmark.workspace import materialize

ACCEPTED_TABLE = "live_feed_sales"
QUARANTINE_TABLE = "live_feed_quarantine"
AUDIT_TABLE = "live_feed_audit"
UNREADABLE_FILE = "unreadable_file"

_AUDIT_PARTITIONS = 16


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
    prune: bool = False,
) -> DataFrame:
    """Append new point-of-sale exports to a typed or quarantine table, with an audit row per file.

    Each micro-batch writes a `batch_id` partition of both tables, which is overwritten on replay.
    Files that cannot be read as Parquet are recorded in the quarantine table by path.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    source = require_table_path(spark, data_dir, FEED, "parquet")
    audit_path = files.join(folder, AUDIT_TABLE)
    partition_expr = F.pmod(F.hash("file_name"), _AUDIT_PARTITIONS)
    audit_table = BatchTable(spark, audit_path, ["file_name"], partition_expr, prune)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df, bad_paths = _parse_files(
            spark, source, sorted(path for (path,) in batch_df.collect())
        )
        unreadable_rows = [(path, UNREADABLE_FILE) for path in bad_paths]
        unreadable_df = create_local_dataframe(
            spark, unreadable_rows, "file_name string, outcome string"
        )
        rejected_df = feed.rejected_lines(parsed_df).unionByName(
            unreadable_df, allowMissingColumns=True
        )
        partition = f"batch_id={batch_id}"
        write_parquet(
            feed.accepted_lines(parsed_df),
            files.join(folder, ACCEPTED_TABLE, partition),
        )
        write_parquet(rejected_df, files.join(folder, QUARANTINE_TABLE, partition))
        counts_df = feed.file_audit(parsed_df)
        merge_totals(
            audit_table,
            counts_df,
            batch_id,
            sum_columns(*counts_df.drop("file_name").columns),
        )

    run_stream(
        arriving_files(spark, source, files_per_batch),
        process_batch,
        audit_path,
        "append",
        trigger_interval,
    )
    return cast_decimals_to_double(audit_table.read())


def _parse_files(
    spark: SparkSession, source: str, paths: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return parsed rows and unreadable file paths, bisecting `paths` to isolate read failures."""
    if not paths:
        return feed.parse_feed(create_local_dataframe(spark, [], FEED.ddl)), []
    try:
        raw_df = conform_to_schema(
            spark.read.options(**layout_options(spark, source)).parquet(*paths), FEED
        )
        return materialize(feed.parse_feed(raw_df.select(*FEED.columns))), []
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    parse = partial(_parse_files, spark, source)
    mid = len(paths) // 2
    if not mid:
        return parse([])[0], paths
    (left_df, left_bad_paths), (right_df, right_bad_paths) = parse(paths[:mid]), parse(
        paths[mid:]
    )
    return left_df.union(right_df), left_bad_paths + right_bad_paths
