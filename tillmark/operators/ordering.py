"""Running totals and ranks over groups that are too large for one task.

A window partitioned by group processes each group in a single task. Here the rows are
range-partitioned instead, with the partition ID in `_slice`. Each partition runs a local window
and then adds an offset from the other partitions. The windows that compute the offsets process
only one row per group and partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.operators.joins import null_safe_join
from tillmark.session import get_shuffle_partitions
from tillmark.workspace import materialize


def with_running_total(
    df: DataFrame, value: str, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add the `running_total` of `value` up to and including each row, and its `group_total`.

    `order` must not have ties within a group.
    """
    partitioned = _range_partition(df, [*by, *order])
    sums = partitioned.groupBy(*by, "_slice").agg(F.sum(value).alias("_sum"))
    window = Window.partitionBy(*by, "_slice")
    local_sum = F.sum(value).over(
        window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return _with_partition_offsets(
        partitioned, sums.withColumns(_partition_prefix_sums(by)), by
    ).select(
        *df.columns,
        (F.coalesce("_before", F.lit(0)) + local_sum).alias("running_total"),
        F.coalesce("_overall", F.sum(value).over(window)).alias("group_total"),
    )


def with_total_at_or_above(
    df: DataFrame, value: str, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the `running_total` of all values at least as high as the row's, and the `group_total`.

    `key` uniquely identifies a row within its group, so a long run of ties is partitioned too.
    Rows with a partition's lowest value then also include their ties in later partitions.
    """
    partitioned = _range_partition(df, [*by, F.desc(value), *key])
    value_sums = partitioned.groupBy(*by, "_slice", value).agg(
        F.sum(value).alias("_amount")
    )
    partition_stats = value_sums.groupBy(*by, "_slice").agg(
        F.sum("_amount").alias("_sum"),
        F.max_by("_amount", value).alias("_top"),
        *_min_max_aggregates(value),
    )
    tie_window = Window.partitionBy(*by, "_highest").orderBy(F.desc("_slice"))
    later_tie_sum = F.lead("_top_onward").over(
        Window.partitionBy(*by).orderBy("_slice")
    )
    offsets = partition_stats.withColumn(
        "_top_onward", F.sum("_top").over(tie_window)
    ).withColumns(
        {
            **_partition_prefix_sums(by),
            "_tied_later": F.when(_tie_spans_partitions(by), later_tie_sum),
        }
    )
    window = Window.partitionBy(*by, "_slice")
    local_sum = F.sum(value).over(window.orderBy(F.desc(value)))
    tie_offset = F.coalesce(
        F.when(F.col(value) == F.col("_lowest"), F.col("_tied_later")), F.lit(0)
    )
    return _with_partition_offsets(partitioned, offsets, by).select(
        *df.columns,
        (F.coalesce("_before", F.lit(0)) + local_sum + tie_offset).alias(
            "running_total"
        ),
        F.coalesce("_overall", F.sum(value).over(window)).alias("group_total"),
    )


def with_dense_rank(
    df: DataFrame, value: str, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `dense_rank`: 1 plus the number of distinct higher values in the group.

    `key` uniquely identifies a row within its group, so a long run of ties is partitioned too.
    A value that spans partitions is counted in the last one that contains it.
    """
    partitioned = _range_partition(df, [*by, F.desc(value), *key])
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(F.count_distinct(value).alias("_values"), *_min_max_aggregates(value))
        .withColumn("_sum", F.col("_values") - _tie_spans_partitions(by).cast("int"))
        .withColumns(_partition_prefix_sums(by))
    )
    local_rank = F.dense_rank().over(
        Window.partitionBy(*by, "_slice").orderBy(F.desc(value))
    )
    rank = F.coalesce("_before", F.lit(0)) + local_rank
    return _with_partition_offsets(partitioned, offsets, by).select(
        *df.columns, rank.alias("dense_rank")
    )


def top_per_group(
    df: DataFrame, order: Sequence[Column], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit to each input partition before the shuffle, so large groups are safe.
    """
    candidates = df if by else df.orderBy(*order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("place", row_number).filter(F.col("place") <= limit)


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are non-deterministic, so materialize before two branches read the result.
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def _min_max_aggregates(value: str) -> list[Column]:
    return [F.max(value).alias("_highest"), F.min(value).alias("_lowest")]


def _tie_spans_partitions(by: Sequence[str]) -> Column:
    """Return whether a partition's minimum equals the maximum of the group's next partition."""
    next_highest = F.lead("_highest").over(Window.partitionBy(*by).orderBy("_slice"))
    return next_highest.eqNullSafe(F.col("_lowest"))


def _partition_prefix_sums(by: Sequence[str]) -> dict[str, Column]:
    group_window = Window.partitionBy(*by)
    preceding = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        "_before": F.sum("_sum").over(preceding),
        "_overall": F.sum("_sum").over(group_window),
    }


def _with_partition_offsets(
    df: DataFrame, offsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join the offsets to groups that span multiple partitions; all other rows get nulls.

    Only the first and last group of a partition can extend into another. That bounds the broadcast
    at twice the number of partitions, regardless of the number of groups.
    """
    num_partitions = F.count("*").over(Window.partitionBy(*by))
    spanning = offsets.withColumn("_slices", num_partitions).filter(
        F.col("_slices") > 1
    )
    # Use one task per range partition. Hashing would give some tasks several and others none.
    repartitioned = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    return null_safe_join(repartitioned, F.broadcast(spanning), [*by, "_slice"], "left")
