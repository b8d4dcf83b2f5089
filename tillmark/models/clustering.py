"""K-means customer clustering on standardised recency, frequency and monetary (RFM) features."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.functions.numbers import rounded_ratio
from tillmark.models.kmeans import fit_kmeans
from tillmark.operators.filters import filter_not_null
from tillmark.operators.ordering import top_per_group
from tillmark.operators.rfm import MEASURES
from tillmark.sources.tables import create_local_dataframe, write_parquet
from tillmark.workspace import materialize

DEFAULT_NUM_CLUSTERS = 5
DEFAULT_NUM_STARTS = 10
MAX_ITERATIONS = 300
SEED = 42
Z_SCORE_COLUMNS = tuple(f"{measure}_z" for measure in MEASURES)
CENTRE_COLUMNS = tuple(f"centre_{measure}" for measure in MEASURES)

_MODEL_SCHEMA = """
    means array<double>, deviations array<double>, centres array<array<double>>,
    customers bigint, inertia double
"""


class Scaling(NamedTuple):
    """Mean and population standard deviation (0 if constant) of each RFM measure."""

    means: list[float]
    deviations: list[float]


class ClusterModel(NamedTuple):
    """Fitted cluster centres with their scaling parameters and training inertia.

    Centres are z-scores, sorted by descending monetary value. `centres` is empty if the training
    data had fewer distinct points than clusters.
    """

    scaling: Scaling
    centres: list[list[float]]
    customers: int
    inertia: float


def customer_points(metrics: DataFrame) -> DataFrame:
    """Return customers with no null RFM measures, materialized for multi-pass fitting."""
    return materialize(
        filter_not_null(metrics, *MEASURES).select("customer_id", *MEASURES)
    )


def fit_scaling(points: DataFrame) -> Scaling:
    """Compute the mean and population standard deviation of each measure.

    MLlib's scaler is not used because it divides by the sample standard deviation.
    """
    columns = [F.col(measure).cast("double") for measure in MEASURES]
    means = [F.coalesce(F.avg(c), F.lit(0.0)) for c in columns]
    stddevs = [
        F.when(F.min(c) < F.max(c), F.stddev_pop(c)).otherwise(0.0) for c in columns
    ]
    return Scaling(*points.agg(F.array(*means), F.array(*stddevs)).first())


def standardize_rfm(points: DataFrame, scaling: Scaling | None = None) -> DataFrame:
    """Add `Z_SCORE_COLUMNS`, fitting `scaling` on `points` if omitted. Constant measures get 0."""
    means, stddevs = scaling or fit_scaling(points)
    z_scores = {
        name: (F.col(measure).cast("double") - mean) / stddev if stddev else F.lit(0.0)
        for name, measure, mean, stddev in zip(
            Z_SCORE_COLUMNS, MEASURES, means, stddevs
        )
    }
    return points.withColumns(z_scores)


def fit_clusters(
    points: DataFrame,
    k: int = DEFAULT_NUM_CLUSTERS,
    num_starts: int = DEFAULT_NUM_STARTS,
    seed: int = SEED,
) -> ClusterModel:
    """Standardise the `customer_points` output and return the best of `num_starts` k-means fits."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    scaling = fit_scaling(points)
    z_scores = standardize_rfm(points, scaling).select(*Z_SCORE_COLUMNS)
    fit = fit_kmeans(z_scores, [k], num_starts, MAX_ITERATIONS, seed).get(k)
    if fit is None or not fit.sizes.all():
        return ClusterModel(scaling, [], 0, 0.0)
    monetary_desc_order = np.lexsort(-fit.means.T)
    centres = fit.centres[monetary_desc_order].tolist()
    return ClusterModel(scaling, centres, int(fit.sizes.sum()), fit.inertia)


def assign_clusters(points: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the z-scores, the nearest `cluster`, its `CENTRE_COLUMNS` and the `distance` to it.

    Ties go to the lower cluster ID. The result is empty if the model has no centres.
    """
    candidates = []
    for cluster_id, centre in enumerate(model.centres or [[0.0] * len(MEASURES)]):
        diffs = [F.col(name) - coord for name, coord in zip(Z_SCORE_COLUMNS, centre)]
        squared_distance = sum(diff * diff for diff in diffs).alias("squared")
        coords = [
            F.lit(coord).alias(name) for name, coord in zip(CENTRE_COLUMNS, centre)
        ]
        candidates.append(
            F.struct(squared_distance, F.lit(cluster_id).alias("cluster"), *coords)
        )
    scaled = standardize_rfm(points, model.scaling).filter(F.lit(bool(model.centres)))
    return scaled.withColumn("_nearest", F.array_min(F.array(*candidates))).select(
        *scaled.columns,
        *(f"_nearest.{name}" for name in ("cluster", *CENTRE_COLUMNS)),
        F.sqrt("_nearest.squared").alias("distance"),
    )


def cluster_customers(
    points: DataFrame, model: ClusterModel | None = None
) -> DataFrame:
    """Return each customer's unscaled measures and `cluster`, fitting a model if none is given."""
    assignments = assign_clusters(points, model or fit_clusters(points))
    return assignments.select("customer_id", *MEASURES, "cluster")


def name_clusters(customers: DataFrame, model: ClusterModel) -> DataFrame:
    """Add `cluster` and `cluster_name`, the most frequent `segment` in that cluster.

    Ties are broken alphabetically. Both columns are null for customers with a null measure, and
    for all customers if the model has no centres.
    """
    has_all_measures = F.size(F.array_compact(F.array(*MEASURES))) == len(MEASURES)
    scored = assign_clusters(customers.filter(has_all_measures), model)
    assignments = scored.select(*customers.columns, "cluster")
    counts = (
        filter_not_null(assignments, "segment").groupBy("cluster", "segment").count()
    )
    top_segments = top_per_group(
        counts, [F.desc("count"), F.asc("segment")], 1, ["cluster"]
    )
    cluster_names = top_segments.select(
        "cluster", F.col("segment").alias("cluster_name")
    )
    unassigned = customers.filter(~has_all_measures) if model.centres else customers
    labelled = assignments.join(F.broadcast(cluster_names), "cluster", "left")
    return unassigned.unionByName(labelled, allowMissingColumns=True)


def elbow_curve(
    points: DataFrame,
    max_k: int = 10,
    num_starts: int = DEFAULT_NUM_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Return the best `inertia` for each k from 2 to `max_k`, capping k at the customer count."""
    z_scores = standardize_rfm(points).select(*Z_SCORE_COLUMNS)
    fits = fit_kmeans(z_scores, range(2, max_k + 1), num_starts, MAX_ITERATIONS, seed)
    rows = [(k, int(fits[k].sizes.sum()), fits[k].inertia) for k in sorted(fits)]
    curve = create_local_dataframe(
        points.sparkSession, rows, "k int, customers bigint, inertia double"
    )
    return curve.filter(F.col("k") <= F.col("customers"))


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Return each cluster's customer count and percentage of all customers."""
    return cluster_profiles(assignments).select("cluster", "customers", "share_pct")


def cluster_profiles(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size, share of customers and mean unscaled measures."""
    cluster_size = F.col("customers")
    return (
        assignments.groupBy("cluster")
        .agg(
            F.count("*").alias("customers"),
            *(F.sum(name).alias(name) for name in MEASURES),
        )
        .select(
            "cluster",
            cluster_size,
            (cluster_size * 100 / F.sum(cluster_size).over(Window.partitionBy())).alias(
                "share_pct"
            ),
            *(
                rounded_ratio(F.col(name), cluster_size).alias(f"mean_{name}")
                for name in MEASURES
            ),
        )
    )


def save_cluster_model(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Write the model as one Parquet row, so centres and scaling are always replaced together."""
    row = (*model.scaling, model.centres, model.customers, model.inertia)
    write_parquet(create_local_dataframe(spark, [row], _MODEL_SCHEMA), path)


def load_cluster_model(spark: SparkSession, path: str) -> ClusterModel:
    """Load a model written by `save_cluster_model`."""
    row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    return ClusterModel(
        Scaling(row.means, row.deviations), row.centres, row.customers, row.inertia
    )
