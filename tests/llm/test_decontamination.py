import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import physical_plan
from tests.llm.corpora import (
    documents,
    outcome,
    generate_overlapping_rows,
    positions_to_spans,
)
from tillmark.llm import queries
from tillmark.llm.decontamination import decontaminate
from tillmark.llm.fm_index import NO_WORD, UNKNOWN_WORD, FMIndex, suffix_array

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_decontaminate(rows, items):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = WORD_PATTERN.findall((text or "").encode().lower())
        for pos in range(max(len(words) - 9, 1) if words else 0):
            ids_by_ngram[tuple(words[pos : pos + 10])].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        text_bytes = (text or "").encode()
        matches = list(WORD_PATTERN.finditer(text_bytes.lower()))
        words = tuple(match[0] for match in matches)
        hit_positions = set()
        item_ids = set()
        for ngram_size in {len(ngram) for ngram in ids_by_ngram}:
            for pos in range(len(words) - ngram_size + 1):
                if words[pos : pos + ngram_size] in ids_by_ngram:
                    hit_positions.update(range(pos, pos + ngram_size))
                    item_ids |= ids_by_ngram[words[pos : pos + ngram_size]]
        for start, end in reversed(positions_to_spans(hit_positions)):
            text_bytes = (
                text_bytes[: matches[start].start()]
                + text_bytes[matches[end - 1].end() :]
            )
        yield doc_id, len(words), len(hit_positions), tuple(sorted(item_ids)), bool(
            hit_positions
        ), text_bytes.decode()


def run_decontamination(spark, rows, items, **layout):
    docs = documents(spark, rows).withColumn("item_ids", F.lit("replaced"))
    result = decontaminate(
        docs, spark.createDataFrame(items, BENCHMARK_SCHEMA), **layout
    )
    return outcome(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "kept_text"
    )


@pytest.mark.parametrize("layout", [{}, {"shard_bytes": 3_000, "benchmark_bytes": 700}])
def test_decontamination_matches_brute_force(spark, layout):
    rows = generate_overlapping_rows()
    tokenized_docs = [
        text.split(" ") for _, text in rows if text and text.count(" ") > 40
    ][:12]
    items = [
        (n, ", ".join(words[n : 2 * n + 8]).title())
        for n, words in enumerate(tokenized_docs)
    ]
    items += [
        (2, "ha " * 12),
        (20, "ONE!"),
        (21, None),
        (22, "?!"),
        (None, "b c"),
        items[5],
    ]
    expected = Counter(brute_force_decontaminate(rows, items))
    assert 10 < sum(contaminated for *_, contaminated, _ in expected) < len(rows) - 10
    assert run_decontamination(spark, rows, items, **layout) == expected


@pytest.mark.parametrize(
    "rows, items",
    [
        ([], [(1, "a b")]),
        ([(1, "a b"), (2, None)], []),
        ([(1, None), (2, "")], [(1, "a b")]),
        ([(n, "b a") for n in range(9)], [(1, "a b")]),
    ],
)
def test_no_matches_in_empty_inputs_or_across_document_boundaries(spark, rows, items):
    assert run_decontamination(spark, rows, items) == Counter(
        brute_force_decontaminate(rows, items)
    )


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([1, 2, 5]), max_size=150),
    st.lists(
        st.lists(st.sampled_from([1, 2, 5]), min_size=1, max_size=4),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 20),
)
def test_fm_index_finds_all_occurrences(symbols, phrases, sample_every):
    text = [*symbols, 0]
    assert list(suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )
    encoded = [
        [word if word in text else UNKNOWN_WORD for word in phrase]
        for phrase in phrases
    ]
    padded = np.array([phrase + [NO_WORD] * (4 - len(phrase)) for phrase in encoded])
    assert sorted(zip(*FMIndex(np.array(text), sample_every).find(padded))) == [
        (phrase_index, pos)
        for phrase_index, phrase in enumerate(phrases)
        for pos in range(len(text))
        if text[pos : pos + len(phrase)] == phrase
    ]


def test_corpus_is_not_shuffled(spark, small_dir):
    assert "Exchange" not in physical_plan(queries.contamination(spark, small_dir))
