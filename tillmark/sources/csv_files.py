"""Readers and shared options for UTF-8 CSV with a header row. Text round-trips losslessly."""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillmark.sources import files
from tillmark.sources.schemas import SchemaError, Table, conform_to_schema, quoted_col

# Quotes are escaped by doubling. Backslashes, NULs and leading/trailing whitespace are preserved.
DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_HEADER_READER_THREADS = 16
_CORRUPT_RECORD_COLUMN = "_broken_record"
# Part files from one Spark write share a header and a UUID; only their sequence numbers differ.
_PART_FILE = re.compile(r"part-\d+-([0-9a-f-]{36})[-.]c\d+")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files.

    If `table` is given, columns are matched by header name in each file and cast to the declared
    types. Otherwise the schema is inferred, which costs an extra pass over the data. A record
    with more or fewer fields than its header fails the read, whichever columns are selected.

    `multiline` allows line breaks in fields, but each file must then be read by a single task. By
    default it is enabled only for tables that declare a string column, which excludes sales.
    """
    if multiline is None:
        multiline = table is not None and "string" in table.columns.values()
    # Disable column pruning so the parser reads the whole record and detects a wrong field count.
    options = {**DIALECT, "multiLine": multiline, "columnPruning": False}
    if table is None:
        reader = spark.read.options(**options, mode="FAILFAST", enforceSchema=False)
        return reader.csv(path, inferSchema=True)
    paths_by_header = _group_files_by_header(spark, path)
    if not paths_by_header:
        raise SchemaError(f"table {table.name} has no header in {path}")
    dfs = [
        conform_to_schema(
            _read_files_with_header(
                spark, paths if len(paths_by_header) > 1 else [path], header, options
            ),
            table,
        )
        for header, paths in paths_by_header.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_csv_dates(
    spark: SparkSession,
    path: str,
    date_columns: Sequence[str],
    table: Table | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV data with `read_csv` and cast `date_columns` to dates."""
    date_casts = {column: F.col(column).cast("date") for column in date_columns}
    return read_csv(spark, path, table, multiline).withColumns(date_casts)


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group files by header, because Spark maps columns by position within a single read."""
    file_uris = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    paths_by_write = defaultdict(list)
    for file_path in sorted(map(unquote, file_uris)):
        paths_by_write[_PART_FILE.sub(r"\1", file_path)].append(file_path)

    def read_header_line(paths: list[str]) -> str | None:
        return next(
            filter(None, map(partial(files.read_first_line, spark), paths)), None
        )

    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        for paths, line in zip(
            paths_by_write.values(), pool.map(read_header_line, paths_by_write.values())
        ):
            if line is not None:
                paths_by_header[
                    tuple(next(csv.reader([line.removeprefix(_BYTE_ORDER_MARK)])))
                ] += paths
    return paths_by_header


def _read_files_with_header(
    spark: SparkSession, paths: list[str], header: Sequence[str], options: dict
) -> DataFrame:
    names = [name or f"_c{position}" for position, name in enumerate(header)]
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, _CORRUPT_RECORD_COLUMN)]
    )
    reader = spark.read.options(**options, recursiveFileLookup=True).schema(schema)
    records = reader.csv(paths, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    # Wrap every column in the corrupt-record check so a filter cannot silently drop malformed rows.
    error_expr = F.raise_error(
        F.concat(
            F.lit(f"CSV record without {len(names)} fields: "), _CORRUPT_RECORD_COLUMN
        )
    )
    is_valid = F.isnull(_CORRUPT_RECORD_COLUMN)
    return records.select(
        *(
            F.when(is_valid, quoted_col(name)).otherwise(error_expr).alias(name)
            for name in names
        )
    )
