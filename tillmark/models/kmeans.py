"""K-means with multiple restarts and values of k that share their passes over the data.

MLlib fits one initialization at a time, with a Spark job per iteration, so ten restarts for nine
values of k scan the points thousands of times. Here all trials share one k-means|| initialization
(Bahmani et al., 2012): two passes sample candidates from all points, favouring those far from
earlier candidates, and a third computes their weights. Each trial clusters the weighted candidates
to get its initial centres. Lloyd's iterations on the full dataset then refine all trials together.
The same algorithm is used regardless of dataset size.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.models.centres import (
    CLUSTER_STATS_SCHEMA,
    ClusterStats,
    run_lloyd_iterations,
    means,
    nearest_centres,
    init_kmeans_plus_plus,
)
from tillmark.session import get_shuffle_partitions
from tillmark.workspace import materialize

_SEEDING_PASSES = 2
_CANDIDATES_PER_PASS = 1024
# A trial has converged once updating its centres would lower its cost by less than this fraction.
_TOLERANCE = 2e-4
# Squared distances below this are treated as floating-point error between identical points.
_SAME_POINT_TOLERANCE = 1e-17


class Clustering(NamedTuple):
    """A k-means result: the centre, size and mean of each cluster, and the total inertia."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float


def fit_kmeans(
    points_df: DataFrame,
    k_values: Iterable[int],
    num_starts: int,
    max_iterations: int,
    seed: int,
) -> dict[int, Clustering]:
    """Fit k-means `num_starts` times per k and return the lowest-inertia clustering for each k.

    The columns of `points_df` must be z-scores, and it is scanned once per pass. Clusters stay
    empty only if there are fewer than k distinct points. Empty input returns an empty dict.
    """
    if num_starts < 1 or max_iterations < 1:
        raise ValueError("starts and max_iterations must be at least 1")
    trials = [(k, start) for k in k_values for start in range(num_starts)]
    active_centres = (
        _init_trial_centres(
            _sample_weighted_candidates(points_df, seed), trials, max_iterations, seed
        )
        if trials
        else {}
    )
    fits = {}
    for _ in range(max_iterations):
        if not active_centres:
            break
        for trial, clusters in _compute_cluster_stats(
            points_df, active_centres
        ).groupby("trial"):
            fits[trial], next_centres = _lloyd_step(active_centres.pop(trial), clusters)
            if next_centres is not None:
                active_centres[trial] = next_centres
    best_by_k = {}
    for fit in sorted(fits.values(), key=lambda fit: fit.inertia):
        best_by_k.setdefault(len(fit.centres), fit)
    return best_by_k


def _sample_weighted_candidates(points_df: DataFrame, seed: int) -> DataFrame:
    """Sample candidates and return the count (`weight`) and mean of the points nearest to each."""
    feature_cols = points_df.columns
    distinct_df = materialize(
        points_df.groupBy(*feature_cols).agg(F.count("*").alias("weight"))
    )
    weight = F.col("weight")
    candidates = np.empty((0, len(feature_cols)))
    for pass_index in range(_SEEDING_PASSES):
        # Taking the smallest keys samples points in proportion to weight times squared distance.
        row_hash = F.xxhash64(
            F.lit(seed), F.lit(pass_index), *(F.round(c, 6) for c in feature_cols)
        )
        sample_key = -F.log((F.shiftrightunsigned(row_hash, 11) + 1) / 2.0**53) / (
            weight * F.col("gap")
        )
        eligible_df = _with_nearest(distinct_df, candidates).where(
            F.col("gap") > _SAME_POINT_TOLERANCE
        )
        sampled_rows = (
            eligible_df.orderBy(sample_key, *feature_cols)
            .limit(_CANDIDATES_PER_PASS)
            .select(*feature_cols)
            .collect()
        )
        candidates = np.vstack([candidates, *sampled_rows])
    mean_exprs = [
        (F.sum(weight * F.col(c)) / F.sum(weight)).alias(c) for c in feature_cols
    ]
    by_candidate = _with_nearest(distinct_df, candidates).groupBy("nearest")
    return by_candidate.agg(F.sum(weight).alias("weight"), *mean_exprs).drop("nearest")


def _with_nearest(points_df: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Add the nearest candidate's index as `nearest` and the squared distance to it as `gap`."""
    if not len(candidates):
        return points_df.withColumns({"nearest": F.lit(0), "gap": F.lit(1.0)})

    @F.pandas_udf("nearest bigint, gap double")
    def find_nearest(features_pdf: pd.DataFrame) -> pd.DataFrame:
        nearest, squared_distances = nearest_centres(
            features_pdf.to_numpy(), candidates
        )
        return pd.DataFrame({"nearest": nearest, "gap": squared_distances})

    return points_df.select(
        "*",
        F.inline(F.array(find_nearest(F.struct(*points_df.drop("weight").columns)))),
    )


def _init_trial_centres(
    candidates_df: DataFrame,
    trials: Sequence[tuple[int, int]],
    max_iterations: int,
    seed: int,
) -> dict[int, np.ndarray]:
    """Cluster the candidates for each (k, start) trial and return the centres by trial index."""
    feature_cols = candidates_df.drop("weight").columns

    def run_trial(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
        trial = candidates_pdf["trial"].iloc[0]
        k, start = trials[trial]
        # Round for reproducibility: the last digits depend on the order in which rows were summed.
        candidates_pdf = candidates_pdf.round(9).sort_values(feature_cols)
        features = candidates_pdf[feature_cols].to_numpy()
        weights = candidates_pdf["weight"].to_numpy(float)
        centres = init_kmeans_plus_plus(
            features, weights, k, np.random.default_rng([seed, k, start])
        )
        centres = run_lloyd_iterations(features, weights, centres, max_iterations)
        return pd.DataFrame({"trial": [trial], "centres": [centres.ravel()]})

    centres_df = (
        candidates_df.withColumn(
            "trial", F.explode(F.sequence(F.lit(0), F.lit(len(trials) - 1)))
        )
        .repartitionById(
            min(len(trials), get_shuffle_partitions(candidates_df.sparkSession)),
            "trial",
        )
        .groupBy("trial")
        .applyInPandas(run_trial, "trial int, centres array<double>")
    )
    return {
        row.trial: np.reshape(row.centres, (-1, len(feature_cols)))
        for row in centres_df.collect()
    }


def _compute_cluster_stats(
    points_df: DataFrame, active_centres: Mapping[int, np.ndarray]
) -> pd.DataFrame:
    """Compute one row of statistics per trial and cluster in a single pass over the points."""

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stats_by_trial = {
            trial: ClusterStats(centres) for trial, centres in active_centres.items()
        }
        for batch in batches:
            for stats in stats_by_trial.values():
                stats.add(batch.to_numpy())
        yield pd.DataFrame(
            (trial, *row)
            for trial, stats in stats_by_trial.items()
            for row in stats.rows()
        )

    sum_exprs = [F.sum(F.col("sums")[i]) for i in range(len(points_df.columns))]
    stats_df = (
        points_df.mapInPandas(aggregate_partition, f"trial int, {CLUSTER_STATS_SCHEMA}")
        .groupBy("trial", "cluster")
        .agg(
            F.sum("size").alias("size"),
            F.sum("cost").alias("cost"),
            F.array(*sum_exprs).alias("sums"),
            F.max("reach").alias("reach"),
            F.max_by("farthest", "reach").alias("farthest"),
        )
    )
    return pd.DataFrame(sorted(stats_df.collect()), columns=stats_df.columns)


def _lloyd_step(
    centres: np.ndarray, clusters: pd.DataFrame
) -> tuple[Clustering, np.ndarray | None]:
    """Return the current clustering and the updated centres (None if the trial has converged)."""
    sizes = clusters["size"].to_numpy()
    cluster_means = means(np.stack(clusters["sums"]), sizes, centres)
    fit = Clustering(centres, sizes, cluster_means, float(clusters["cost"].sum()))

    next_centres = cluster_means.copy()
    splittable_clusters = clusters[
        clusters["reach"] > _SAME_POINT_TOLERANCE
    ].sort_values("reach", ascending=False)
    relocations = list(zip(np.flatnonzero(sizes == 0), splittable_clusters["farthest"]))
    for empty_cluster, point in relocations:
        next_centres[empty_cluster] = point
    squared_shifts = ((cluster_means - centres) ** 2).sum(axis=1)
    cost_reduction = sizes @ np.where(
        squared_shifts > _SAME_POINT_TOLERANCE, squared_shifts, 0
    )
    return fit, (
        next_centres
        if relocations or cost_reduction > _TOLERANCE * fit.inertia
        else None
    )
