"""Deterministic shuffling into balanced shards using a Feistel permutation of the row numbers.

Uses only built-in functions. A row's shard and slot are derived from its row number, the row count
and the seed, so reordering for another epoch does not require a new sort.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.columns import let, integer_divide, row_hash
from tillmark.llm.numbering import with_row_numbers

_FEISTEL_STEPS = 8
# Cycle walking only visits out-of-range values, of which there are fewer than sqrt(size). The limit
# is unreachable for up to 4,096 rows; beyond that, each extra step has a probability below 1/64.
_MAX_CYCLE_WALK_STEPS = 64


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Add `row_number` (ordered by doc_id), the shuffled `position`, `shard` and `slot`.

    Positions are assigned to shards round-robin, so shard row counts differ by at most one and
    slots are contiguous from 0. The result does not depend on how the input is partitioned.

    Every row gets its own slot, even if its text is null, empty or very long. Rows with a null
    doc_id are numbered first. Ties on doc_id are broken by the other columns, and exact duplicate
    rows are interchangeable.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    numbered_df = with_row_numbers(
        docs, [F.col("doc_id"), row_hash(docs)], "row_number"
    )
    shuffled_df = numbered_df.withColumn(
        "position", permute(F.col("row_number"), numbered_df.count(), seed)
    )
    position = F.col("position")
    shard_columns = {
        "shard": (position % shards).cast("int"),
        "slot": integer_divide(position, shards),
    }
    return shuffled_df.withColumns(shard_columns)


def permute(index: Column, size: int, seed: int = 0) -> Column:
    """Apply a pseudo-random permutation of [0, size) to `index` (Black and Rogaway, 2002).

    The Feistel network permutes a near-square grid of at least `size` cells. An out-of-range result
    is re-encrypted until it is back in range (cycle walking).
    """
    n_cols = math.isqrt(max(size - 1, 0)) + 1
    n_rows = max(-(-size // n_cols), 1)

    def apply_feistel_round(value: Column, round_number: Column) -> Column:
        left = integer_divide(value, n_cols)
        right = value % n_cols
        return (
            right * n_rows
            + (left + F.pmod(F.xxhash64(F.lit(seed), round_number, right), n_rows))
            % n_rows
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_STEPS)), value, apply_feistel_round
        )

    def keep_if_in_range(value: Column, fallback: Column) -> Column:
        return F.when(value < size, value).otherwise(fallback)

    def cycle_walk(start: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)),
            start,
            lambda value, _: keep_if_in_range(value, encrypt(value)),
            lambda value: keep_if_in_range(
                value, F.raise_error("the cycle walk did not end")
            ),
        )

    return let(
        encrypt(index.cast("long")),
        lambda value: keep_if_in_range(value, cycle_walk(value)),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name yields slot order.

    Shards are range-partitioned by slot so that multiple tasks can write each one. `path` must not
    already exist.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
