import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import column, consecutive_dates, make_records, write_tables
from tests.comparison import assert_same_rows, run_sql
from tillmark.models import isolation_forest
from tillmark.models.anomalies import DAY_FEATURES, RECEIPT_FEATURES
from tillmark.models.isolation_forest import detect_anomalies, flag_anomalies
from tillmark.plans import anomalies
from tillmark.sources.tables import create_local_dataframe


def average_path_length(size):
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def reference_scores(rows, n_trees=600):
    """Compute anomaly scores with a simple recursive isolation forest."""
    rng = random.Random(0)
    sample_size = min(256, len(rows))
    path_lengths = np.zeros(len(rows))

    def grow_tree(sample, indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        sample_is_left = sample[:, feature] <= split
        row_is_left = rows[indices, feature] <= split
        grow_tree(sample[sample_is_left], indices[row_is_left], depth + 1)
        grow_tree(sample[~sample_is_left], indices[~row_is_left], depth + 1)

    for _ in range(n_trees):
        grow_tree(
            rows[rng.sample(range(len(rows)), sample_size)], np.arange(len(rows)), 0
        )
    return -(2 ** (-path_lengths / n_trees / average_path_length(sample_size)))


def assert_matches_reference_scores(scored, features):
    expected = reference_scores(scored[list(features)].to_numpy(float))
    assert np.quantile(np.abs(scored.score - expected), 0.99) < 0.06
    assert (scored.is_anomaly == (scored.score < np.percentile(scored.score, 5))).all()


def make_features_df(spark, groups):
    rows = [
        (group, key, float(x), float(y))
        for group, points in groups.items()
        for key, (x, y) in enumerate(points)
    ]
    return create_local_dataframe(spark, rows, "g bigint, key int, x double, y double")


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_daily_scores_match_reference(spark, request, folder):
    days = anomalies.daily_anomalies(spark, request.getfixturevalue(folder)).toPandas()
    assert_matches_reference_scores(days, DAY_FEATURES)


def test_receipt_scores_match_reference_when_subsampled(spark, large_dir, as_at_scale):
    receipts = anomalies.receipt_anomalies(spark, large_dir).toArrow().to_pandas()
    counts_sql = "SELECT count(DISTINCT sale_id), count(sale_id) FROM fact_sales"
    _, counts = run_sql(large_dir, counts_sql)
    assert [(len(receipts), receipts.line_count.sum())] == counts
    assert receipts.groupby(list(RECEIPT_FEATURES)).score.nunique().max() == 1
    assert_matches_reference_scores(receipts, RECEIPT_FEATURES)


def test_each_tree_samples_independently_from_all_rows(spark):
    # One row in 400 has x = 1. A tree can split only if it samples one, which about 47% do.
    df = spark.range(400_000).select(
        "id", (F.col("id") % 400 == 0).cast("int").alias("x")
    )
    small_forest, forest = (
        sorted(
            isolation_forest.fit_isolation_forest(
                df, ["x"], "id", trees=n_trees
            ).collect()
        )
        for n_trees in (10, 200)
    )
    assert small_forest == forest[:10] and [tree.tree for tree in forest] == list(
        range(200)
    )
    assert 70 < sum(math.isfinite(tree.split_value[0]) for tree in forest) < 120


def test_each_store_is_scored_independently(spark, awkward_dir):
    stores = (
        anomalies.store_day_anomalies(spark, awkward_dir).toPandas().groupby("store_id")
    )
    assert len(stores) == 5
    for _, days in stores:
        assert_matches_reference_scores(days, DAY_FEATURES)


def test_injected_outliers_rank_as_most_anomalous(spark):
    points = np.random.default_rng(0).normal(100, 10, (200, 2))
    points[[17, 80, 150]] *= [[4, 4], [5, 0.1], [0, 0]]
    flagged = detect_anomalies(
        make_features_df(spark, {1: points}), ["x", "y"], "key"
    ).where("is_anomaly")
    keys = column(flagged, "key", "score")
    assert len(keys) == 10 and set(keys[:3]) == {17, 80, 150}


def test_scores_ignore_row_order_other_groups_and_block_size(
    spark, as_at_scale, monkeypatch
):
    points = np.random.default_rng(1).normal(0, 1, (400, 2))
    baseline_df = detect_anomalies(
        make_features_df(spark, {None: points}), ["x", "y"], "key"
    )
    monkeypatch.setattr(isolation_forest, "_ROWS_PER_BLOCK", 70)
    groups = {None: points, 2**60 + 1: points * 9, 2: [(1, 1)], 3: [(1, 1)] * 3}
    shuffled = make_features_df(spark, groups).orderBy(F.rand(5))
    grouped_rows = detect_anomalies(shuffled, ["x", "y"], "key", ["g"]).collect()
    assert_same_rows(
        [row for row in grouped_rows if row.g is None], baseline_df.collect()
    )
    assert sum(row.is_anomaly for row in grouped_rows if row.g == 2**60 + 1) == 20
    assert [row[-2:] for row in grouped_rows if row.g == 2] == [(None, False)]
    assert [row[-2:] for row in grouped_rows if row.g == 3] == [(-0.5, False)] * 3


@pytest.mark.parametrize(
    "scores, share, flagged",
    [(range(21), 0.05, 1), (range(22), 0.05, 2), ([0] * 9 + [1], 0.5, 0)],
)
def test_only_scores_strictly_below_the_percentile_are_flagged(
    spark, scores, share, flagged
):
    scored = create_local_dataframe(
        spark, [(float(score),) for score in scores], "score double"
    )
    assert sum(column(flag_anomalies(scored, share), "is_anomaly")) == flagged


def test_anomaly_reports_are_consistent_with_daily_flags(spark, awkward_dir):
    days = anomalies.daily_anomalies(spark, awkward_dir).collect()
    flagged = sorted((day.score, day.sale_date) for day in days if day.is_anomaly)
    top_df = anomalies.top_anomalies(spark, awkward_dir, limit=5).orderBy("place")
    assert top_df.select("score", "sale_date").collect() == flagged[:5]

    months = sorted(
        anomalies.monthly_trend_with_anomalies(spark, awkward_dir).collect()
    )
    reported_dates = ",".join(
        month.anomalous_dates for month in months if month.anomalous_days
    )
    assert reported_dates.split(",") == sorted(str(day) for _, day in flagged)
    assert sum(month.trading_days for month in months) == len(days)

    by_date = {None: (None, False)} | {
        day.sale_date: (day.score, day.is_anomaly) for day in days
    }
    line_items_sql = (
        "SELECT sale_id, sale_date, product_id, net_revenue FROM fact_sales"
    )
    _, line_items = run_sql(awkward_dir, line_items_sql)
    actual = anomalies.flag_sales_on_anomalous_days(spark, awkward_dir).collect()
    assert_same_rows(actual, [(*item, *by_date[item[1]]) for item in line_items])


def test_saved_model_detects_new_spikes_without_training_data(spark, tmp_path):
    rng = random.Random(0)
    columns = "sale_id sale_date net_revenue quantity"
    days = consecutive_dates("2024-01-01", 366)
    rows = [(1, day, rng.gauss(1000, 50), rng.randint(90, 110)) for day in days]
    rows[-5] = (1, days[-5], 5000, 400)
    full_dir = write_tables(tmp_path / "whole", fact_sales=make_records(columns, *rows))
    recent_dir = write_tables(
        tmp_path / "recent", fact_sales=make_records(columns, *rows[-92:])
    )
    first_run, second_run = (
        anomalies.screen_new_days(spark, data_dir, tmp_path / "out", "2024-09-30")
        for data_dir in (full_dir, recent_dir)
    )
    flagged = column(first_run.where("is_anomaly"), "sale_date", "score")
    assert first_run.count() == 92 and flagged[0] == days[-5] and len(flagged) < 12
    assert_same_rows(second_run.collect(), first_run.collect())


def test_single_day_has_null_score(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, fact_sales=make_records("sale_date", ("2024-01-01",))
    )
    (day,) = anomalies.daily_anomalies(spark, data_dir).collect()
    assert [day[feature] for feature in DAY_FEATURES] == [0] * 5
    assert (day.score, day.is_anomaly) == (None, False)


@pytest.mark.parametrize(
    "plan",
    [
        anomalies.store_day_anomalies,
        anomalies.receipt_anomalies,
        anomalies.screen_new_days,
        anomalies.promotion_impact,
    ],
)
def test_empty_sales_table_returns_no_rows(spark, unsold_dir, plan):
    assert plan(spark, unsold_dir).collect() == []


def test_promotion_impact_measures_only_incremental_lift(spark, tmp_path):
    """Three Saturday promotions lift one category; a dip and a spike have normal discounts."""
    rng, rows = random.Random(0), []
    for i, day in enumerate(consecutive_dates("2024-01-01", 300)):
        baseline = (
            (1000 + i)
            * (1.5 if day.weekday() == 5 else 1)
            * {50: 0.8, 60: 1.4}.get(i, 1)
        )
        is_promotion = i in (75, 145, 215)
        discount = 30 if is_promotion else rng.uniform(3, 6)
        for product, lift in ((1, 800 * is_promotion), (2, 0)):
            revenue = baseline * rng.gauss(1, 0.01)
            rows.append(
                (i, day, product, discount, revenue + lift, 0.3 * revenue - lift / 8)
            )
    data_dir = write_tables(
        tmp_path,
        fact_sales=make_records(
            "sale_id sale_date product_id discount_pct net_revenue gross_profit", *rows
        ),
        dim_product=make_records("product_id category", (1, "lifted"), (2, None)),
    )
    control, treated = (
        anomalies.promotion_impact(spark, data_dir).orderBy("category").collect()
    )
    assert treated.promotion_days == control.promotion_days == 3
    assert treated.added_revenue == pytest.approx(2400, abs=100)
    assert treated.added_profit == pytest.approx(-300, abs=30)
    assert abs(control.added_revenue) < 3 * control.revenue_noise < 200
