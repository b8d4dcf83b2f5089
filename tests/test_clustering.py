import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests.builders import column
from tillmark.models import clustering, kmeans
from tillmark.operators.rfm import MEASURES
from tillmark.plans import clusters, marts
from tillmark.sources.schemas import SchemaError
from tillmark.sources.tables import create_local_dataframe

DAYS = "2024-06-30", "2024-12-31"


def make_points_df(spark, values):
    rows = [(key, *map(float, point)) for key, point in enumerate(values)]
    schema = "customer_id bigint, recency double, frequency double, monetary double"
    return create_local_dataframe(spark, rows, schema)


def z_scores(customers):
    values = customers[list(MEASURES)].to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def squared_distances(points, centres):
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def reference_kmeans_cost(points, k):
    """Return the lowest inertia from ten standard k-means++ runs on all points."""
    costs = []
    for rng in map(np.random.default_rng, range(10)):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            sq_dists = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, rng.choice(points, p=sq_dists / sq_dists.sum())]
            )
        for _ in range(60):
            labels = squared_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def test_synthetic_clusters_are_recovered_and_ordered_by_monetary_value(
    spark, as_at_scale
):
    centres = np.array(
        [[0, 0, 4000], [90, 0, 300], [0, 90, 200], [90, 90, 100], [45, 200, 0]]
    )
    labels = np.repeat(range(5), [3, 12_000, 4000, 3000, 1000])
    values = centres[labels] + np.random.default_rng(0).normal(0, 2, (len(labels), 3))
    assigned = clustering.cluster_customers(
        clustering.customer_points(make_points_df(spark, values))
    )
    assert column(assigned, "cluster", "customer_id") == list(labels)


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_inertia_is_comparable_to_reference_kmeans(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    customers = clusters.cluster_customers(spark, data_dir, tmp_path).toPandas()
    points = z_scores(customers)
    labels = customers.cluster.to_numpy()
    means = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (np.diff(means[:, 2]) < 0).all()
    assert (squared_distances(points, means).argmin(axis=1) == labels).mean() > 0.99
    assert ((points - means[labels]) ** 2).sum() < 1.01 * reference_kmeans_cost(
        points, 5
    )
    model = clustering.load_cluster_model(spark, f"{tmp_path}/cluster_model.parquet")
    assert (
        squared_distances(points, np.array(model.centres)).argmin(axis=1) == labels
    ).all()


def test_inertia_is_comparable_to_mllib(spark):
    points = make_points_df(spark, np.random.default_rng(1).lognormal(0, 1, (2000, 3)))
    assembler = VectorAssembler(
        inputCols=clustering.Z_SCORE_COLUMNS, outputCol="features"
    )
    features = assembler.transform(clustering.standardize_rfm(points))
    cost = KMeans(k=5, seed=1).fit(features).summary.trainingCost
    assert 0.7 * cost < clustering.fit_clusters(points).inertia < 1.001 * cost


def test_elbow_curve_matches_reference_kmeans(spark, medium_dir):
    points = z_scores(clusters.standardize_rfm(spark, medium_dir).toPandas())
    curve = clusters.elbow_curve(spark, medium_dir).orderBy("k").collect()
    assert [row[:2] for row in curve] == [(k, len(points)) for k in range(2, 11)]
    assert (np.diff([row.inertia for row in curve]) < 0).all()
    for k, _, inertia in curve:
        assert 0.9 < inertia / reference_kmeans_cost(points, k) < 1.03


def test_clustering_is_independent_of_row_order(spark):
    points = make_points_df(
        spark, np.random.default_rng(2).normal(0, 1, (300, 3)).round(1)
    )
    shuffled = points.orderBy(F.rand(3)).repartition(5)
    first, second = (
        clustering.cluster_customers(df).collect() for df in (points, shuffled)
    )
    assert sorted(first) == sorted(second)


@pytest.mark.parametrize("distinct, sizes", [(0, []), (1, []), (4, []), (5, [7] * 5)])
def test_five_clusters_require_five_distinct_points(spark, distinct, sizes):
    points = make_points_df(
        spark, [(0.1, 0.3 * value, 0.7 * value) for value in range(distinct)] * 7
    )
    assigned = clustering.cluster_customers(points)
    assert column(clustering.cluster_sizes(assigned), "customers") == sizes


def test_no_empty_clusters_with_too_few_initial_candidates(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_CANDIDATES_PER_PASS", 1)
    points = make_points_df(spark, [(1, 1, value) for value in [*range(40), 10**6]])
    sizes = clustering.cluster_sizes(clustering.cluster_customers(points))
    assert sorted(column(sizes, "cluster")) == [0, 1, 2, 3, 4]


def test_elbow_curve_caps_k_at_customer_count(spark):
    curve = clustering.elbow_curve(
        make_points_df(spark, [(1, 1, 1), (1, 1, 1), (2, 1, 1), (9, 1, 1)])
    )
    assert column(curve, "k", "k") == [2, 3, 4]
    assert column(curve, "inertia", "k")[1:] == pytest.approx([0, 0])


def test_cluster_profiles_report_size_share_and_means(spark):
    points = make_points_df(spark, [(1, 2, 10), (2, 2, 11), (2, 5, 12), (9, 1, 1)])
    labelled = points.withColumn("cluster", (F.col("recency") > 5).cast("int"))
    profiles = clustering.cluster_profiles(labelled).orderBy("cluster").collect()
    assert profiles == [(0, 3, 75, 1.67, 3, 11), (1, 1, 25, 9, 1, 1)]


def test_saved_model_scales_and_assigns_without_refitting(spark, tmp_path):
    scaling = clustering.Scaling([10.0, 5.0, 0.0], [2.0, 0.0, 1.0])
    model = clustering.ClusterModel(
        scaling, [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0]], 2, 0.0
    )
    clustering.save_cluster_model(spark, model, str(tmp_path))
    assert clustering.load_cluster_model(spark, str(tmp_path)) == model
    assigned = clustering.assign_clusters(
        make_points_df(spark, [(10, 99, 0), (2, 0, 4)]), model
    )
    assert assigned.select("recency_z", "cluster", "distance").collect() == [
        (0, 0, 1),
        (-4, 1, 5),
    ]


def test_assigns_current_customers_to_saved_clusters(
    spark, small_dir, tmp_path, monkeypatch
):
    current = clusters.assign_saved_clusters(
        spark, small_dir, tmp_path, *DAYS
    ).toPandas()
    centres = current.groupby("cluster")[list(clustering.CENTRE_COLUMNS)].first()
    sq_dists = squared_distances(
        current[list(clustering.Z_SCORE_COLUMNS)].to_numpy(), centres.to_numpy()
    )
    assert (centres.index[sq_dists.argmin(axis=1)] == current.cluster).all()
    assert centres.centre_monetary.is_monotonic_decreasing
    assert abs(current.recency_z.mean()) > 0.01
    monkeypatch.delattr(clustering, "fit_clusters")
    assert clusters.assign_saved_clusters(
        spark, small_dir, tmp_path, *DAYS
    ).count() == len(current)


def test_saved_mart_is_clustered_and_profiled_without_sales_table(
    spark, awkward_dir, tmp_path
):
    marts_dir = tmp_path / "marts"
    mart = marts.rfm_segments(spark, awkward_dir, marts_dir)
    result = clusters.cluster_rfm_mart(spark, marts_dir, tmp_path / "out").toPandas()
    assert (
        len(result) == mart.count()
        and (tmp_path / "out" / "named_clusters.csv").is_dir()
    )
    assert (
        result.recency.isna().any()
        and (result.cluster.isna() == result.recency.isna()).all()
    )
    for _, members in result.groupby("cluster"):
        assert set(members.cluster_name) == {members.segment.mode().min()}

    profiles = clusters.cluster_profiles(
        spark, marts_dir, marts_dir=marts_dir
    ).toPandas()
    profiles = profiles.sort_values("cluster")
    members = result.groupby("cluster")
    assert list(profiles.customers) == list(members.size()) and len(profiles) == 5
    assert profiles.mean_monetary.is_monotonic_decreasing
    assert profiles.share_pct.sum() == pytest.approx(100)
    for measure in MEASURES:
        unrounded = members[measure].mean()
        np.testing.assert_allclose(profiles[f"mean_{measure}"], unrounded, atol=0.0051)


def test_cluster_rfm_mart_handles_missing_invalid_and_small_marts(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rfm_segments"):
        clusters.cluster_rfm_mart(spark, tmp_path)
    header = "customer_id,recency,frequency,monetary"
    (tmp_path / "rfm_segments.csv").write_text(f"{header}\n")
    with pytest.raises(SchemaError, match="segment$"):
        clusters.cluster_rfm_mart(spark, tmp_path)
    (tmp_path / "rfm_segments.csv").write_text(f"{header},segment\n1,2,3,4,Leais\n")
    unclustered = clusters.cluster_rfm_mart(spark, tmp_path)
    assert unclustered.collect() == [(1, 2, 3, 4, "Leais", None, None)]
