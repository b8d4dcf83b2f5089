import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    outcome,
    generate_overlapping_rows,
    random_text,
    positions_to_spans,
)
from tillmark.llm.anchors import split_into_segments, max_strings_per_segment
from tillmark.llm.parcels import PACKED_BATCH_SCHEMA, RecordPacker, apply_per_bucket
from tillmark.llm.substring_dedup import remove_repeated_windows
from tillmark.llm.suffix_dedup import remove_repeated_bytes
from tillmark.llm.suffix_sort import sort_suffixes
from tillmark.llm.texts import rolling_hashes, split_words, to_text_block, word_windows


def brute_force_repeats(rows, tokenize, width):
    """Yield each row's expected result after removing windows also found under a lower doc_id."""
    sequences = [
        (doc_id, text, tokenize((text or "").encode())) for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, _, sequence in sequences:
        for i in range(len(sequence) - width + 1 if doc_id is not None else 0):
            window = sequence[i : i + width]
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text, sequence in sequences:
        starts = range(len(sequence) - width + 1 if doc_id is not None else 0)
        duplicate_starts = [
            i for i in starts if min_doc_ids[sequence[i : i + width]] < doc_id
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(width)}
        retained = [token for i, token in enumerate(sequence) if i not in removed]
        yield doc_id, text, len(sequence), len(removed), positions_to_spans(
            removed
        ), retained


@pytest.mark.parametrize("width, layout", [(13, {}), (2, {"bucket_bytes": 10_000})])
def test_repeated_word_windows_match_brute_force(spark, width, layout):
    rows = generate_overlapping_rows()
    docs = documents(spark, rows).withColumn("N_REMOVED", F.lit("replaced"))
    result = remove_repeated_windows(docs, width, **layout)
    expected = brute_force_repeats(rows, lambda data: tuple(data.split()), width)
    assert outcome(
        result, "doc_id", "text", "n_words", "n_removed", "removed_spans", "kept_text"
    ) == Counter(
        (*fields, b" ".join(retained).decode()) for *fields, retained in expected
    )


@pytest.mark.parametrize(
    "length, layout",
    [(50, {}), (50, {"bucket_bytes": 10_000, "hot_anchor": 9}), (11, {})],
)
def test_repeated_bytes_match_brute_force(spark, length, layout):
    rows = generate_overlapping_rows()
    docs = documents(spark, rows).withColumn("removed_spans", F.lit("replaced"))
    result = remove_repeated_bytes(docs, length, **layout)
    assert outcome(
        result,
        "doc_id",
        "text",
        "n_bytes",
        "n_removed",
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ) == Counter(
        (*fields, bytes(retained), bytes(retained).decode(errors="ignore"))
        for *fields, retained in brute_force_repeats(rows, bytes, length)
    )


def test_long_periodic_repeats_are_removed_as_single_spans(spark):
    rows = [
        (1, "ab" * 60),
        (2, "x" * 400_000 + "ab" * 300_000),
        (3, "-" + "x" * 200_000),
    ]
    result = remove_repeated_bytes(documents(spark, rows))
    assert set(outcome(result, "doc_id", "removed_spans")) == {
        (1, ()),
        (2, ((400_000, 1_000_000),)),
        (3, ((1, 200_001),)),
    }


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, random_text(random.Random(0), 30))]]
)
def test_removes_nothing_when_input_has_no_repeats(spark, remove, rows):
    assert outcome(remove(documents(spark, rows)), "n_removed") == Counter(
        [(0,)] * len(rows)
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"a" * 40]), max_size=40
    ),
    st.integers(8, 60),
    st.sampled_from([8, 16, 32]),
)
def test_deep_shallow_sorting_orders_suffixes(fragments, depth, shallow_depth):
    data = b"".join(fragments) + b"a" * depth
    prefixes = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    starts = np.arange(len(prefixes))
    expected = sorted(prefixes)
    order, ranks = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, depth, shallow_depth
    )
    assert [prefixes[i] for i in order] == expected
    assert ranks.tolist() == [expected.index(prefix) for prefix in expected]


def test_equal_substrings_share_an_anchor_and_segments_cover_each_offset_once():
    block = to_text_block(pa.array([text for _, text in generate_overlapping_rows()]))
    data = block.data.tobytes()
    anchors = {}
    covered_offsets = []
    for _, start, n_strings, anchor in zip(*split_into_segments(block, 50)):
        assert 0 < n_strings <= max_strings_per_segment(50)
        for i in range(start, start + n_strings):
            assert anchors.setdefault(data[i : i + 50], anchor) == anchor
            covered_offsets.append(i)
    bounds = zip(block.offsets, block.offsets[1:])
    assert covered_offsets == [
        i for begin, end in bounds for i in range(begin, end - 49)
    ]


@settings(max_examples=100)
@given(st.lists(st.none() | st.text("ab \n ", max_size=30), min_size=1, max_size=6))
def test_rolling_hashes_are_equal_iff_windows_are_equal(texts):
    words = split_words(to_text_block(pa.array(["skipped", *texts], pa.string())[1:]))
    tokenized = [(text or "").encode().split() for text in texts]
    windows = [
        tuple(tokens[i : i + 3]) for tokens in tokenized for i in range(len(tokens) - 2)
    ]
    for hashes in rolling_hashes(words, word_windows(words, 3)):
        assert (
            len(set(zip(hashes, windows, strict=True)))
            == len(set(hashes))
            == len(set(windows))
        )


def test_multi_stage_shuffle_routes_records_to_their_buckets(spark):
    packer = RecordPacker(
        np.dtype([("bucket", "u4"), ("value", "i8")]), buckets=20, fan_out=3
    )
    records = np.array([(value % 20, value) for value in range(500)], packer.record)
    packed = pa.concat_tables(
        packer.pack(batch) for batch in np.array_split(records, 5)
    )
    assert packer.range_sizes() == [9, 3, 1] and len(packed) == 15
    groups = apply_per_bucket(
        spark.createDataFrame(packed, PACKED_BATCH_SCHEMA),
        packer,
        lambda group: pa.table({"values": [sorted(group["value"])]}),
        "values array<bigint>",
    )
    assert sorted(row["values"] for row in groups.collect()) == [
        list(range(bucket, 500, 20)) for bucket in range(20)
    ]
