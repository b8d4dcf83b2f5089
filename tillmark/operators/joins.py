"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.session import get_shuffle_partitions
from tillmark.workspace import materialize

JoinKey = str | Sequence[str]

# Fraction of rows sampled to detect hot keys. It affects only partitioning, not the join result.
_SKEW_SAMPLE_FRACTION = 0.02
# Splits are hash-partitioned, so they must be much smaller than a partition to balance the load.
_SPLITS_PER_PARTITION = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: JoinKey,
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a table with few rows per key. `how` is left, inner, left_semi or left_anti."""
    return join_dimensions(facts, [(dimension, on)], how, origin)


def join_dimensions(
    facts: DataFrame,
    dimensions: Sequence[tuple[DataFrame, JoinKey]],
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join facts to several dimensions, each on its own join key, mitigating key skew.

    A dimension within the broadcast threshold is broadcast. Larger ones use a shuffle join, in
    which each hot key, including null, is salted in proportion to its share of the rows.
    AQE skew handling is not enough here: it skips joins whose other side is an aggregate.

    Detecting hot keys requires a scan of the facts. If they are expensive to compute, pass their
    materialized source as `origin` to scan that instead.
    """
    origin = facts if origin is None else origin
    joined = facts
    for dimension, on in dimensions:
        keys = [on] if isinstance(on, str) else list(on)
        if fits_broadcast(dimension):
            joined = joined.join(F.broadcast(dimension), keys, how)
        else:
            joined = _salted_join(
                joined, dimension, keys, _find_hot_keys(origin, keys), how
            )
    return joined


def null_safe_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    """Join on `by` with null-safe equality. `how` is inner, left, left_semi or left_anti."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in by})
    conditions = [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in by]
    return left.join(renamed, conditions, how).drop(*(f"_right_{key}" for key in by))


def with_group_values(
    df: DataFrame, per_group: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of `per_group` to each row of the matching group.

    Without `by`, `per_group` must have at most one row, which is read as a scalar subquery.
    """
    if not by:
        values = per_group.select(F.struct("*")).scalar()
        return df.withColumn("_values", values).select("*", "_values.*").drop("_values")
    # Struct equality is null-safe for each field, so null group keys match too.
    group_key = F.struct(*by)
    lookup = materialize(per_group).withColumn("_group", group_key).drop(*by)
    return join_dimension(df.withColumn("_group", group_key), lookup, "_group").drop(
        "_group"
    )


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hash and the number of salt buckets of each hot key.

    Fewer than `num_splits` keys can each hold more than 1 / `num_splits` of the rows, so the
    result size is bounded by the shuffle partition count rather than the data volume.
    """
    num_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    sample = facts.select(F.xxhash64(*keys).alias("_key_hash")).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    counts = sample.groupBy("_key_hash").count()
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    salt_counts = counts.select(
        "_key_hash", F.ceil(share * num_splits).cast("int").alias("_salts")
    )
    return materialize(salt_counts.filter(F.col("_salts") > 1))


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    hot_keys: DataFrame,
    how: str,
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_key_hash"), "left"
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    # Salt by input partition ID. Unlike a random salt it is stable across task retries,
    # and unlike a row hash it also spreads out duplicate rows.
    salted = with_salt_count(facts).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), num_salts)
    )
    replicated = with_salt_count(dimension).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    temp_cols = hot_keys.columns
    return (
        salted.drop(*temp_cols)
        .join(replicated.drop(*temp_cols), [*keys, "_salt"], how)
        .drop("_salt")
    )
