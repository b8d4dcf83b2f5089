from collections import Counter
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import documents, outcome, generate_overlapping_rows
from tillmark.llm.sharding import assign_shards, permute, write_shards


def test_permutation_is_bijective_across_sizes(spark):
    sizes = [1, 2, 3, 5, 17, 64, 101, 4097, 10_001]
    dfs = [
        spark.range(size, numPartitions=1).select(
            F.lit(size), "id", permute(F.col("id"), size)
        )
        for size in sizes
    ]
    rows = sorted(reduce(DataFrame.union, dfs).collect())
    for size in sizes:
        permuted = [
            position for domain_size, _, position in rows if domain_size == size
        ]
        assert sorted(permuted) == list(range(size))
    assert abs(np.corrcoef(permuted, range(size))[0, 1]) < 0.04
    assert abs(np.corrcoef(permuted[1:], permuted[:-1])[0, 1]) < 0.04


def test_permutation_supports_a_trillion_rows(spark):
    size = 10**12 + 1
    permuted_cols = [permute(F.col("id"), size, seed) for seed in (0, 1)]
    permuted = np.array(spark.range(size - 500, size).select(*permuted_cols).collect())
    assert (
        len(np.unique(permuted)) == 1000
        and 0 <= permuted.min()
        and permuted.max() < size
    )


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, as_at_scale
):
    rows = generate_overlapping_rows() + [(7, "one row many times")] * 90
    columns = "doc_id", "text", "row_number", "shard", "slot"
    extra_cols = {"slot": F.lit("replaced"), "tags": F.create_map(F.lit("a"), F.lit(1))}
    first, second = (
        outcome(
            assign_shards(documents(spark, data, n_parts).withColumns(extra_cols), 7),
            *columns,
        )
        for data, n_parts in ((rows, 5), (rows[::-1], 2))
    )
    assert first == second
    assert Counter(row[:2] for row in first.elements()) == Counter(rows)
    positions = [slot * 7 + shard for *_, shard, slot in first.elements()]
    assert sorted(positions) == list(range(len(rows)))
    ids = [doc_id for doc_id, *_ in sorted(first, key=lambda row: row[2])]
    assert ids == [None, None, *sorted(ids[2:])]


def test_empty_input_returns_no_shards(spark):
    assert not outcome(assign_shards(documents(spark, [])), "shard", "slot")


def test_written_shards_are_sorted_by_slot(spark, as_at_scale, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        paths = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in paths
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert len(paths) > 1 and slots == list(range(100))
