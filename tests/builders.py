"""Build small test tables from dictionaries. Missing columns default to null."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillmark.sources import schemas
from tillmark.sources.schemas import Table

TABLES = {
    value.name: value for value in vars(schemas).values() if isinstance(value, Table)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def consecutive_dates(start_date: str, num_days: int) -> list[date]:
    return [
        date.fromisoformat(start_date) + timedelta(days=offset)
        for offset in range(num_days)
    ]


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    columns = {
        name: pa.array(
            [_coerce_value(row.get(name), dtype) for row in rows], _arrow_type(dtype)
        )
        for name, dtype in table.columns.items()
    }
    return pa.table(columns)


def make_df(spark: SparkSession, table: Table, columns: str, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, make_records(columns, *rows)), table.ddl
    )


def sales(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    return make_df(spark, schemas.SALES, columns, *rows)


def calendar(spark: SparkSession, start_date: str, num_days: int) -> DataFrame:
    return make_df(
        spark,
        schemas.CALENDAR,
        "cal_date",
        *zip(consecutive_dates(start_date, num_days)),
    )


def add_parquet_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table, so that streams never read a partial file."""
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(path.iterdir()))
    pq.write_table(make_arrow_table(TABLES[table_name], rows), path / "_arriving")
    (path / "_arriving").rename(path / f"part-{part_number}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the tables with at most 500 rows per file, so that larger ones span several files."""
    for table_name, rows in tables.items():
        for start in range(0, max(len(rows), 1), 500):
            add_parquet_file(data_dir, table_name, rows[start : start + 500])
    return str(data_dir)


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, optionally sorted by the `order_by` columns."""
    return [row[name] for row in (df.orderBy(*order_by) if order_by else df).collect()]


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and partition coalescing so small tables get large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def _arrow_type(dtype: str) -> pa.DataType:
    if dtype.startswith("decimal"):
        return pa.decimal128(
            *map(int, dtype.removeprefix("decimal(").rstrip(")").split(","))
        )
    return _ARROW_TYPES[dtype]


def _coerce_value(value: object, dtype: str) -> object:
    if value is not None and dtype.startswith("decimal"):
        return round(Decimal(str(value)), _arrow_type(dtype).scale)
    if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
        return (date if dtype == "date" else datetime).fromisoformat(value)
    return value
