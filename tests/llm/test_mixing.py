import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import physical_plan
from tests.llm.corpora import documents, outcome
from tillmark.llm import queries
from tillmark.llm.mixing import cyclic_weights, mix_sources, replicate_rows

WEIGHTS_SCHEMA = "source string, weight double"
COLUMNS = "doc_id", "source", "size", "source_size", "target", "copies"


def brute_force_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        scale = remaining / sum(weights[source] for source in sizes.keys() - capped)
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(3 * sizes[source], scale * weights[source])
                for source in sizes
            }
        capped |= over_cap


def test_each_source_is_within_one_document_of_its_target(spark, as_at_scale):
    rng = random.Random(0)
    counts = {"": 5, "Web": 400, "books": 30, "é": 70, "😀": 40, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "w\t" * rng.randint(1, 60), source) for n, source in enumerate(sources)]
    rows += (
        [(None, "x y", "books")] * 50
        + [rows[9]] * 20
        + [(-1, None, "Web"), (-2, "", "mute")]
    )
    weights = {"": 5, "Web": 2, "books": 1, "mute": 5, "é": 2, "😀": 1, None: 5}
    docs = documents(spark, rows).withColumn("size", F.lit("replaced"))
    weights_df = cyclic_weights(docs, (5, 2, 1))
    assert dict(weights_df.collect()) == weights

    mixed = outcome(mix_sources(docs, weights_df, fan_in=8), *COLUMNS)
    sizes = dict.fromkeys(weights, 0)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    assert mixed.total() == len(rows)
    for source, target in brute_force_targets(sizes, weights).items():
        source_rows = np.array(
            [row[2:] for row in mixed.elements() if row[1] == source]
        )
        size, source_size, actual_target, copies = source_rows.T
        assert set(source_size) == {sizes[source]} and actual_target == pytest.approx(
            target
        )
        assert abs(size @ copies - target) < max(size.max(), 1)
        assert all(abs(copies[size > 0] - target / max(sizes[source], 1)) < 1)
        assert not copies[size == 0].any()
    reordered_mix = mix_sources(documents(spark, rows[::-1], 2), weights_df, fan_in=8)
    assert outcome(reordered_mix, *COLUMNS) == mixed


def test_rounding_is_not_biased_by_document_length(spark):
    rows = [(n, "w " * (3, 200)[n % 2], "web") for n in range(4000)]
    rows += [(-1, "w " * 100_000, "unweighted")]
    weights_df = spark.createDataFrame([("web", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA)
    mixed = replicate_rows(mix_sources(documents(spark, rows), weights_df))
    counts = outcome(mixed, "size")
    rate = (2000 * 203 + 100_000) / (2000 * 203)
    assert set(counts) == {(3,), (200,)}
    assert [count / 2000 for count in counts.values()] == pytest.approx(
        [rate, rate], abs=0.03
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert outcome(mix_sources(docs, cyclic_weights(docs, (1,))), "copies") == Counter()


def test_document_text_is_shuffled_once(spark, small_dir, as_at_scale):
    docs = queries.read(spark, small_dir, "documents")
    plan = physical_plan(
        mix_sources(docs, docs.select("source", F.lit(1).alias("weight")))
    )
    assert (
        sum(") Exchange" in node and "text#" in node for node in plan.split("\n\n"))
        == 1
    )


def test_skewed_duplicate_rows_are_spread_across_partitions(spark, as_at_scale):
    rows = [(None, "one two three", "hot")] * 900 + [
        (n, "four five", "cold") for n in range(300)
    ]
    docs = documents(spark, rows, partitions=8)
    mixed = mix_sources(docs, cyclic_weights(docs, [1, 2]))
    actual = mixed.withColumn("task", F.spark_partition_id()).collect()
    hot_rows = [row for row in actual if row.source == "hot"]
    assert len(hot_rows) == 900 and {row.copies for row in hot_rows} == {0, 1}
    assert abs(3 * sum(row.copies for row in hot_rows) - 2200) < 3
    assert max(Counter(row.task for row in hot_rows).values()) < 600
