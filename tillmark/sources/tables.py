"""Readers and writers for tables stored as `<name>.parquet` or `<name>.csv` files or folders."""

import re
from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.session import default_setting, run_concurrently
from tillmark.sources import files
from tillmark.sources.csv_files import DIALECT, read_csv
from tillmark.sources.schemas import Table, conform_to_schema

FORMATS = ("parquet", "csv")
SUCCESS_MARKER = "_SUCCESS"

# Always overwrite all partitions and write a _SUCCESS marker, regardless of session config.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# By default, a task sorts all its rows by partition before writing. With concurrent writers, it
# keeps one file open per partition and only sorts the remaining rows once it reaches this limit.
_CONCURRENT_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "16")
# Matches the entries in a Spark output folder: part files, markers, checksums and partitions.
_SPARK_OUTPUT = re.compile(r"part-\d{5}-.*|_.*|\..*\.crc|\w+=.*")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Build the path to a table in `folder` from its name and format."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {fmt!r}")
    return files.join(folder, f"{name}.{fmt}")


def find_table(
    spark: SparkSession, folder: str, table: Table, fmt: str | None = None
) -> str | None:
    """Find a table's path by its name or export name, trying all formats unless `fmt` is given."""
    for name in filter(None, (table.name, table.export_name)):
        for candidate_fmt in (fmt,) if fmt else FORMATS:
            path = table_path(folder, name, candidate_fmt)
            if files.exists(spark, path):
                return path
    return None


def require_table_path(
    spark: SparkSession, folder: str, table: Table, fmt: str | None = None
) -> str:
    """Return the path from `find_table`, or raise FileNotFoundError if the table is missing."""
    path = find_table(spark, folder, table, fmt)
    if path is None:
        raise FileNotFoundError(f"table {table.name} is missing from {folder}")
    return path


def read_table(
    spark: SparkSession, folder: str, table: Table, fmt: str | None = None
) -> DataFrame:
    """Read a table with its declared types. Fails fast if it or a required column is missing."""
    path = require_table_path(spark, folder, table, fmt)
    if path.endswith(".csv"):
        return read_csv(spark, path, table)
    try:
        return conform_to_schema(spark.read.parquet(path), table)
    except AnalysisException as error:
        # An empty partitioned table has no data files to infer a schema from.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not is_complete(
            spark, path
        ):
            raise
        return spark.read.schema(table.ddl).parquet(path)


def read_tables(
    spark: SparkSession, folder: str, *tables: Table, fmt: str | None = None
) -> list[DataFrame]:
    """Read multiple tables from `folder` concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, folder, table, fmt) for table in tables]
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a _SUCCESS marker, indicating a completed write."""
    return files.exists(spark, files.join(path, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write a _SUCCESS marker to a multi-table folder, as Spark does for a single table."""
    files.write_line(spark, files.join(path, SUCCESS_MARKER), "")


def list_complete_partitions(
    spark: SparkSession, folder: str, partition_key: str
) -> list[int]:
    """Return the sorted values of n for which `<partition_key>=<n>` has a _SUCCESS marker."""
    markers = files.glob(
        spark, files.join(folder, f"{partition_key}=*", SUCCESS_MARKER)
    )
    return sorted(
        int(marker.split("/")[-2].removeprefix(f"{partition_key}="))
        for marker in markers
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet, overwriting any existing table at `path`, and read it back."""
    _validate_no_input_overlap(df, path)
    _validate_overwrite_target(df.sparkSession, path)
    with (
        default_setting(df.sparkSession, *_CONCURRENT_WRITERS_SETTING)
        if partition_by
        else nullcontext()
    ):
        df.write.partitionBy(*partition_by).options(**_OVERWRITE_OPTIONS).parquet(
            path, mode="overwrite"
        )
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV with headers, overwriting any existing table at `path`."""
    _validate_no_input_overlap(df, path)
    _validate_overwrite_target(df.sparkSession, path)
    df.write.options(**DIALECT, **_OVERWRITE_OPTIONS).csv(
        path, mode="overwrite", emptyValue=""
    )


def write_table(
    df: DataFrame, folder: str, table: Table, fmt: str = "parquet"
) -> DataFrame:
    """Write `df` with the table's declared schema and read it back. CSV is never partitioned."""
    path = table_path(folder, table.name, fmt)
    if fmt == "parquet":
        return write_parquet(conform_to_schema(df, table), path, table.partition_by)
    write_csv(conform_to_schema(df, table), path)
    return read_csv(df.sparkSession, path, table)


def _validate_no_input_overlap(df: DataFrame, path: str) -> None:
    # Checking one file per folder is enough, unless the target is itself one of the input files.
    target_name = str(path).rstrip("/").rpartition("/")[2]
    input_files = [unquote(uri) for uri in df.inputFiles()]
    sample_by_folder = {
        file_path.rpartition("/")[0]: file_path for file_path in input_files
    }
    same_name_files = [
        file_path for file_path in input_files if file_path.endswith(f"/{target_name}")
    ]
    files.validate_no_overlap(
        df.sparkSession, [path], [*sample_by_folder.values(), *same_name_files]
    )


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if `path` contains anything other than Spark output."""
    if not all(_SPARK_OUTPUT.fullmatch(name) for name in files.list_names(spark, path)):
        raise FileExistsError(
            f"refusing to replace {path}, which is not a table written by Spark"
        )
