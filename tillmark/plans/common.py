"""Shared defaults and helpers for all plans."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.sources import files
from tillmark.sources.schemas import SALES, Table
from tillmark.sources.tables import FORMATS, read_table, write_table
from tillmark.workspace import new_unique_dir, new_scratch_path


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for reporting."""
    decimal_columns = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Return a plan's output directory. Raises ValueError if it overlaps an input path."""
    if output_dir is None:
        return new_unique_dir(spark, "output")
    input_paths = files.glob(
        spark, files.join(data_dir, "*.{" + ",".join(FORMATS) + "}")
    )
    files.validate_no_overlap(spark, [output_dir], input_paths)
    return str(output_dir)


def load_or_build_mart(
    spark: SparkSession,
    mart: Table,
    marts_dir: str | None,
    data_dir: str,
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read a mart from `marts_dir` if given; otherwise build it and write it to a scratch path."""
    if marts_dir is not None:
        return read_table(spark, marts_dir, mart)
    return write_table(
        build(read_table(spark, data_dir, SALES)), new_scratch_path(spark), mart
    )
