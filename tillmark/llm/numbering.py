"""Consecutive global row numbers without shuffling the table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.columns import unique_column_name
from tillmark.workspace import materialize

# monotonically_increasing_id() uses this many low bits for the row and the rest for the partition.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add zero-based row numbers, ascending by `order_by` with nulls first.

    Rows are materialized in sorted range partitions, each offset by the row count of the preceding
    ones. Ties get consecutive numbers in arbitrary order, and large groups of ties can span
    multiple partitions.
    """
    key_col, id_col, partition_col, offset_col = (
        unique_column_name(df, base_name)
        for base_name in ("key", "place", "part", "before")
    )
    keyed = df.withColumn(key_col, F.struct(*order_by, F.spark_partition_id()))
    ordered = keyed.repartitionByRange(key_col).sortWithinPartitions(key_col)
    with_ids = materialize(
        ordered.withColumn(id_col, F.monotonically_increasing_id()).drop(key_col)
    )
    with_partition = with_ids.withColumn(partition_col, F.shiftright(id_col, _ROW_BITS))

    # This global window sees only one row per shuffle partition, regardless of table size.
    running_count = F.sum("count").over(Window.orderBy(partition_col))
    offsets = (
        with_partition.groupBy(partition_col)
        .count()
        .select(partition_col, (running_count - F.col("count")).alias(offset_col))
    )
    row_number = F.col(offset_col) + F.col(id_col).bitwiseAND((1 << _ROW_BITS) - 1)
    numbered = with_partition.join(F.broadcast(offsets), partition_col).withColumn(
        output_col, row_number
    )
    return numbered.drop(id_col, partition_col, offset_col)
