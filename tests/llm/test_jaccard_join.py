import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import physical_plan
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    outcome,
    generate_overlapping_rows,
    random_text,
)
from tillmark.llm.components import connected_components
from tillmark.llm.jaccard_join import (
    JoinLayout,
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from tillmark.llm.prefix_filter import MAX_LEVEL, choose_levels


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[i : i + width]) for i in starts}


def brute_force_groups(rows, width=5, threshold=Fraction(4, 5)):
    sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in sets}
    for (left, a), (right, b) in combinations(
        [s for s in sets if s[0] is not None and s[1]], 2
    ):
        if (overlap := len(a & b)) >= threshold * (len(a) + len(b) - overlap):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingle_set), labels[doc_id]) for doc_id, shingle_set in sets
    )


def run_near_duplicate_grouping(docs, *args, **layout):
    result = group_near_duplicates(docs, *args, layout=JoinLayout(**layout))
    return outcome(result, "doc_id", "n_shingles", "component_id")


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = generate_overlapping_rows()
    # Jaccard threshold boundary: 12/15 shared shingles is exactly 0.8, and 11/14 is just below.
    for first_id, prefix, sizes in ((1000, "p", (16, 19)), (1002, "q", (15, 18))):
        texts = [" ".join(f"{prefix}{n}" for n in range(size)) for size in sizes]
        rows += enumerate(texts, first_id)
    docs = documents(spark, rows).withColumn("component_id", F.lit("replaced"))
    actual = run_near_duplicate_grouping(docs, bucket_bytes=10_000)
    assert actual == brute_force_groups(rows)
    assert (1001, 15, 1000) in actual and (1003, 14, 1003) in actual


def test_tiling_large_candidate_groups_preserves_all_matches(spark, as_at_scale):
    rng = random.Random(1)
    original = random_text(rng, 100)
    # The variants are too dissimilar to match each other, but each has one near-duplicate.
    variants = [apply_random_edits(rng, original, rng.randint(2, 4)) for _ in range(80)]
    texts = variants + [f"{variant} {random_text(rng, 18)}" for variant in variants]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    actual = run_near_duplicate_grouping(
        documents(spark, rows), short_list=1, tile_tokens=900
    )
    assert actual == brute_force_groups(rows)


@pytest.mark.parametrize(
    "layout", [JoinLayout(short_list=200), JoinLayout(short_list=8, tile_tokens=120)]
)
def test_finds_all_similar_pairs_when_all_tokens_are_frequent(spark, layout):
    rng = random.Random(2)
    sets = [set(rng.sample("abcdefghijklmnop", rng.randint(1, 12))) for _ in range(200)]
    canonical_ids = [n for n, s in enumerate(sets) if sets.index(s) == n]
    expected = [
        (n, sets.index(s), 1.0) for n, s in enumerate(sets) if n not in canonical_ids
    ] + [
        (b, a, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(canonical_ids, 2)
        if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])
    ]
    docs = documents(spark, list(enumerate(map(" ".join, sets))))
    assert len(expected) > 50 and len(canonical_ids) < 200
    assert sorted(similar_pairs(docs, 1, 0.7, layout).collect()) == sorted(expected)


def test_repeated_rows_are_deduplicated_before_shuffle(spark, as_at_scale):
    text, other = (random_text(random.Random(seed), 60) for seed in (4, 5))
    rows = [(1, text)] * 300 + [(2, text), (3, other), (None, text), (None, text)]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert "row_number(), 1, Partial" in physical_plan(deduped_df)
    assert outcome(deduped_df, "doc_id", "text") == {
        (1, text): 1,
        (3, other): 1,
        (None, text): 2,
    }


def test_empty_input_returns_no_groups(spark):
    assert not run_near_duplicate_grouping(documents(spark, []))


def test_prefix_is_extended_only_while_it_prunes_candidates():
    def choose_level(frequencies):
        ones = np.ones(1, int)
        return choose_levels(np.array(frequencies), 100 * ones, 80 * ones, 100 * ones)[
            0
        ]

    assert choose_level([2] * 21 + [100_000] * 79) == 1
    assert choose_level([5] * 23 + [100_000] * 77) == 3
    assert choose_level([5] * 100) == MAX_LEVEL


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 30)),
        (7, 7),
        (50, 10),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long")
    )
    expected = dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(11, 30), 50], 10
    )
    assert sorted(actual.collect()) == sorted(expected.items())
