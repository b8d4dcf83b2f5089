import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, physical_plan
from tillmark.operators.joins import join_dimension, with_group_values
from tillmark.sources.tables import create_local_dataframe


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have join key 1 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(0, 24_000, numPartitions=48).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    keys_df = spark.range(900).toDF("key")
    return keys_df.groupBy("key").agg(F.max(-F.col("key")).alias("value"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_at_scale, facts, dimension, how):
    expected = facts.join(dimension, "key", how)
    assert_same_rows(
        join_dimension(facts, dimension, "key", how).collect(), expected.collect()
    )


def test_skewed_and_null_keys_are_spread_across_partitions(
    as_at_scale, facts, dimension
):
    def get_max_partition_share(df):
        sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    predicate = F.col("value").isNull() | (F.col("value") <= 0)
    assert (
        get_max_partition_share(facts.join(dimension, "key", "left").filter(predicate))
        > 1 / 3
    )
    assert (
        get_max_partition_share(
            join_dimension(facts, dimension, "key").filter(predicate)
        )
        < 1 / 5
    )


def test_small_dimension_is_broadcast_without_salting(facts, dimension):
    plan = physical_plan(join_dimension(facts, dimension, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_with_group_values_uses_null_safe_join(spark, as_at_scale):
    df = create_local_dataframe(spark, [(None,), (1,), (2,)], "g int")
    values_df = create_local_dataframe(
        spark, [(None, "none"), (1, "one")], "g int, name string"
    )
    expected = [(None, "none"), (1, "one"), (2, None)]
    assert_same_rows(with_group_values(df, values_df, ["g"]).collect(), expected)
