"""Compare range-partitioned running totals, ranks and percentiles with plain windows and NumPy."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tillmark.operators import ordering
from tillmark.operators.quantiles import percentile_cuts
from tillmark.sources.tables import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_at_scale")

parametrize_grouping = pytest.mark.parametrize("by", [[], ["g"]])


@pytest.fixture(params=["varied", "half tied", "all tied"])
def rows(request, spark):
    """Return skewed data with most rows in one group and ties spanning multiple range partitions."""
    rng = random.Random(1)
    tie_fraction = {"varied": 0, "half tied": 0.5, "all tied": 1}[request.param]
    groups = [*[3] * 12, None, None, None, 1, 2, 4]
    records = [
        (
            rng.choice(groups),
            key,
            7 if rng.random() < tie_fraction else rng.randint(-30, 60),
        )
        for key in range(400)
    ]
    return create_local_dataframe(
        spark, [*records, (9, 400, 5)], "g int, key int, v bigint"
    )


@parametrize_grouping
def test_running_total(rows, by):
    order = [F.desc("v"), F.col("key")]
    window = Window.partitionBy(*by)
    expected = rows.select(
        "*", F.sum("v").over(window.orderBy(*order)), F.sum("v").over(window)
    )
    actual = ordering.with_running_total(rows, "v", order, by)
    assert_same_rows(actual.collect(), expected.collect())


@parametrize_grouping
def test_total_at_or_above(rows, by):
    window = Window.partitionBy(*by)
    expected = rows.select(
        "*", F.sum("v").over(window.orderBy(F.desc("v"))), F.sum("v").over(window)
    )
    actual = ordering.with_total_at_or_above(rows, "v", ["key"], by)
    assert_same_rows(actual.collect(), expected.collect())


@parametrize_grouping
def test_dense_rank(rows, by):
    expected = rows.select(
        "*", F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc("v")))
    )
    assert_same_rows(
        ordering.with_dense_rank(rows, "v", ["key"], by).collect(), expected.collect()
    )


@pytest.mark.parametrize(
    "neighbour, method, few_values",
    [("lower", "lower", False), ("upper", "higher", True)],
)
def test_percentile_cuts(rows, neighbour, method, few_values):
    fractions = [0, 0.25, 0.5, 0.875, 1]
    groups = rows.groupBy("g").agg(F.collect_list("v")).collect()
    expected = {
        g: np.quantile(values, fractions, method=method).tolist()
        for g, values in groups
    }
    percentiles_df = percentile_cuts(
        rows, ["v"], fractions, ["g"], neighbour, few_values
    )
    assert dict(percentiles_df.collect()) == expected


def test_dense_rank_spreads_ties_across_partitions(spark):
    df = spark.range(8000).withColumn("v", F.lit(1))
    ranked_df = ordering.with_dense_rank(df, "v", ["id"]).filter("dense_rank = 1")
    sizes = [
        row["count"]
        for row in ranked_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 8000 and max(sizes) < 1500
