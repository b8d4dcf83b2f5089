"""Isolation forests on Spark, with one forest per group and distributed scoring."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.models.isolation_trees import (
    ROWS_PER_TREE,
    Forest,
    anomaly_scores,
    build_forest,
)
from tillmark.operators.joins import null_safe_join, with_group_values
from tillmark.operators.quantiles import percentile_cuts
from tillmark.session import get_shuffle_partitions
from tillmark.workspace import materialize

TREES = 100
SEED = 42
CONTAMINATION = 0.05

_TREE_SCHEMA = """
    tree bigint, split_feature array<bigint>, split_value array<double>, leaf_path array<double>
"""
_ROWS_PER_BLOCK = 200_000
# Expected candidate rows per tree. Oversampling cuts the probability of too few to 1 in 10**22.
_CANDIDATE_ROWS = 448
# Number of trees built together in one vectorized batch.
_TREES_PER_BATCH = 10


def fit_isolation_forest(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    by: Sequence[str] = (),
    trees: int = TREES,
    seed: int = SEED,
) -> DataFrame:
    """Fit a forest to each group with at least two rows, returning one row per tree.

    `key` must be unique within a group. Each tree samples up to 256 rows from the whole group by
    hashing the key, so a forest does not depend on row order or on other groups.
    """

    def build_tree_batch(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([("tree", "ascending"), ("_draw", "ascending")])
        tree_ids, offsets, counts = np.unique(
            candidates["tree"], return_index=True, return_counts=True
        )
        sample_indices = offsets[:, None] + np.arange(min(ROWS_PER_TREE, counts.min()))
        rng = np.random.default_rng([seed, tree_ids[0]])
        forest = build_forest(
            _to_feature_matrix(candidates, features)[sample_indices], rng
        )
        group_keys = {column: candidates[column].take(offsets) for column in by}
        arrays = {name: list(values) for name, values in forest._asdict().items()}
        return pa.table({**group_keys, "tree": tree_ids, **arrays})

    def hash_to_uniform(*salt: Column | str) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, *salt), 11) + 1
        ) / 2.0**53

    # The index of the first tree to sample a row is geometrically distributed. Drawing it directly
    # filters out most rows of a large group with one hash instead of one per tree.
    fraction = _CANDIDATE_ROWS / F.col("_rows")
    first_tree = F.when(
        fraction < 1, F.floor(F.log(hash_to_uniform()) / F.log1p(-fraction))
    ).otherwise(0)
    candidates = (
        with_group_values(df, df.groupBy(*by).agg(F.count("*").alias("_rows")), by)
        .withColumn("_first", first_tree)
        .filter((F.col("_rows") >= 2) & (F.col("_first") < trees))
        .withColumn("tree", F.explode(F.sequence("_first", F.lit(trees - 1))))
        .filter(
            (F.col("tree") == F.col("_first")) | (hash_to_uniform("tree") <= fraction)
        )
        .select(
            *by,
            "tree",
            F.floor(F.col("tree") / _TREES_PER_BATCH).alias("_grove"),
            hash_to_uniform("tree", F.lit("order")).alias("_draw"),
            *(F.col(feature).cast("double") for feature in features),
        )
    )
    # Fitting is CPU-heavy for its input size, so repartition explicitly to prevent AQE coalescing.
    partitioned = candidates.repartition(
        get_shuffle_partitions(df.sparkSession), *by, "_grove"
    )
    return partitioned.groupBy(*by, "_grove").applyInArrow(
        build_tree_batch, _extend_schema(df.select(*by), _TREE_SCHEMA)
    )


def score_anomalies(
    df: DataFrame, forest: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a `score` from -1 (anomalous) to 0, or null if the row's group has no forest.

    A single forest takes only 6 KB per tree, so it is broadcast to avoid a shuffle. With `by`, each
    group is instead salted into blocks of bounded size and its forest is replicated to each block.
    """
    schema = _extend_schema(df, "score double")
    if not by:
        broadcast_forest = df.sparkSession.sparkContext.broadcast(
            _to_forest_arrays(forest.toArrow())
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _with_scores(batch, broadcast_forest.value, features)
                for batch in batches
            )

        return df.mapInArrow(score_batches, schema)

    def score_block(rows: pa.Table, trees: pa.Table) -> pa.Table:
        return _with_scores(
            rows.drop_columns("_block"), _to_forest_arrays(trees), features
        )

    block_counts = df.groupBy(*by).agg(
        F.ceil(F.count("*") / _ROWS_PER_BLOCK).alias("_blocks")
    )
    block_id = F.pmod(F.xxhash64(*df.columns), F.col("_blocks"))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    salted = with_group_values(df, block_counts, by).select(
        *df.columns, block_id.alias("_block")
    )
    replicas = null_safe_join(forest, block_counts, by, "inner").withColumn(
        "_block", all_block_ids
    )
    cogrouped = salted.groupBy(*by, "_block").cogroup(replicas.groupBy(*by, "_block"))
    return cogrouped.applyInArrow(score_block, schema)


def flag_anomalies(
    scored: DataFrame,
    contamination: float = CONTAMINATION,
    by: Sequence[str] = (),
    few_rows: bool = False,
) -> DataFrame:
    """Add `is_anomaly`: whether the score is below its group's `contamination` percentile.

    `scored` is scanned twice. Set `few_rows` when groups are known to be small, as with daily data.
    """
    if not 0 <= contamination <= 1:
        raise ValueError(f"contamination must be from 0 to 1, got {contamination}")
    thresholds = percentile_cuts(
        scored, ["score"], [contamination], by, "upper", few_rows
    )
    is_anomaly = F.coalesce(F.col("score") < F.col("score_cuts")[0], F.lit(False))
    with_thresholds = with_group_values(scored, thresholds, by)
    return with_thresholds.select(*scored.columns, is_anomaly.alias("is_anomaly"))


def detect_anomalies(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    by: Sequence[str] = (),
    contamination: float = CONTAMINATION,
    few_rows: bool = False,
) -> DataFrame:
    """Fit a forest to each group and add `score` and `is_anomaly` to every row."""
    input_df = materialize(df)
    scored = score_anomalies(
        input_df, fit_isolation_forest(input_df, features, key, by), features, by
    )
    return flag_anomalies(materialize(scored), contamination, by, few_rows)


def _extend_schema(df: DataFrame, ddl: str) -> StructType:
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(ddl)])


def _to_feature_matrix(
    rows: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    columns = [
        rows.column(feature).cast(pa.float64(), safe=False) for feature in features
    ]
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def _to_forest_arrays(trees: pa.Table) -> list[np.ndarray]:
    """Convert a table of trees to `Forest` arrays, or an empty list if there are no trees."""
    if trees.num_rows == 0:
        return []
    sorted_trees = trees.sort_by("tree")
    return [np.stack(sorted_trees[name].to_numpy()) for name in Forest._fields]


def _with_scores(
    rows: pa.Table | pa.RecordBatch, forest: list[np.ndarray], features: Sequence[str]
) -> pa.Table | pa.RecordBatch:
    if not forest:
        return rows.append_column("score", pa.nulls(rows.num_rows, pa.float64()))
    scores = anomaly_scores(Forest(*forest), _to_feature_matrix(rows, features))
    return rows.append_column("score", pa.array(scores))
