"""Compare query results on the sample corpus with SQL or brute-force reference implementations."""

import zlib
from hashlib import sha256
from importlib.resources import files

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.test_quality_rules import brute_force_counts
from tests.llm.test_repeat_removal import brute_force_repeats
from tillmark import llm
from tillmark.llm import queries


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return sorted(
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )


def test_quality_rule_counts_match_brute_force(spark, small_dir, rows):
    actual = sorted(queries.quality_rules(spark, small_dir).collect())
    assert [row[:6] for row in actual] == [
        (n, *brute_force_counts(text)) for n, text in rows
    ]
    assert set(row[6:8] for row in actual) == {
        (False, True),
        (False, False),
        (True, False),
    }


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.contamination, queries.repeated_windows]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    reference_sql = (files(llm) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )
    assert_matches_sql(query(spark, medium_dir), medium_dir, reference_sql)


def test_shards_report_sizes_checksums_and_contiguous_positions(spark, small_dir, rows):
    actual = sorted(queries.shards(spark, small_dir).collect())
    data = [(doc_id, text.encode()) for doc_id, text in rows]
    assert [row[:4] for row in actual] == [
        (n, len(b) + 1, zlib.crc32(b), "rows") for n, b in data
    ]
    assert sorted(8 * row.slot + row.shard for row in actual) == list(range(len(rows)))


def test_repeated_bytes_match_brute_force(spark, small_dir, rows):
    assert sorted(queries.repeated_bytes(spark, small_dir).collect()) == [
        (doc_id, size, n_removed, len(spans), sha256(bytes(retained)).hexdigest())
        for doc_id, _, size, n_removed, spans, retained in brute_force_repeats(
            rows, bytes, 50
        )
    ]
