"""Near-duplicate grouping by an exact Jaccard join on word shingles with adaptive prefix filtering.

1. Count shingle frequencies across the corpus to order them and choose each document's prefix.
2. Deduplicate identical shingle sets, keeping one representative document for each.
3. Build a posting list per prefix token. Expand short lists into pairs and keep those with enough
   matching tokens. Long lists are kept intact and never expanded into pairs.
4. Group candidates by hub, the smallest doc_id in their posting list, so each set is shuffled once
   per hub instead of once per pair. Split large hubs into tiles, each verified by one task.
5. Compare only the documents still outside their hub's main component against its other tiles.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.arrays import find_runs
from tillmark.llm.columns import (
    row_hash,
    unique_column_name,
    text_or_empty,
    join_lookup,
)
from tillmark.llm.components import connected_components
from tillmark.llm.parcels import materialize_and_free_shuffle
from tillmark.llm.prefix_filter import (
    LINKS_SCHEMA,
    PAIRS_SCHEMA,
    SETS_SCHEMA,
    link_sets,
    pair_sets,
    prefixed_sets,
)
from tillmark.llm.recurrence import (
    BUCKET_BYTES,
    Fingerprints,
    plan_corpus_buckets,
    report_recurring,
)
from tillmark.llm.texts import (
    TextBlock,
    rolling_hashes,
    split_words,
    iter_text_blocks,
    word_windows,
)
from tillmark.operators.joins import join_dimension
from tillmark.workspace import materialize

# Approximate cap on documents per tile, regardless of how short they are.
_TILE_DOCS = 512


class JoinLayout(NamedTuple):
    """Partitioning settings for the join. They do not affect the result.

    Posting lists of up to `short_list` documents are expanded into pairs. Each tile holds about
    `tile_tokens` shingles, and each counting bucket covers about `bucket_bytes` of text.
    """

    short_list: int = 32
    tile_tokens: int = 1 << 19
    bucket_bytes: int = BUCKET_BYTES


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest doc_id in each connected component.

    Each document is represented by its distinct `width`-word shingles, compared by 64-bit hash.
    Text is split on ASCII whitespace and only A-Z is lowercased. Two documents match if their
    Jaccard similarity is at least `threshold` (inclusive), and matches are grouped transitively.

    Texts shorter than `width` words produce one shingle, and long texts are never truncated. Null
    or empty texts have no shingles and match nothing. Rows with the same doc_id have separate
    shingle sets but share a component. Rows with a null doc_id match nothing and get a null
    component_id.
    """
    components = near_duplicate_components(docs, width, threshold, layout)

    @F.arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        counts = [
            np.bincount(
                _shingle_fingerprints(block, width).text, minlength=len(block.sizes)
            )
            for _, block in iter_text_blocks(texts)
        ]
        return pa.array(np.concatenate(counts))

    doc_id = F.col("doc_id").cast("long")
    with_counts = docs.withColumn("n_shingles", count_shingles(text_or_empty()))
    with_components = join_lookup(with_counts, components, doc_id=doc_id)
    return with_components.withColumn(
        "component_id", F.coalesce("component_id", doc_id)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest doc_id from each `group_near_duplicates` group.

    The columns are unchanged, and all rows with a null doc_id are kept.
    """
    doc_id = F.col("doc_id")
    row_num_col = unique_column_name(docs, "turn")
    component_col = unique_column_name(docs, "original")
    duplicates = near_duplicate_components(docs, width, threshold).toDF(
        "doc_id", component_col
    )
    numbered = docs.filter(doc_id.isNotNull()).withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(doc_id).orderBy(row_hash(docs))),
    )
    # Each task keeps one row per id before the shuffle. Avoid an anti-join: Spark would push it
    # below that limit, sending all rows of a skewed id to one task.
    joined = numbered.filter(F.col(row_num_col) == 1).join(duplicates, "doc_id", "left")
    deduplicated = joined.filter(F.col(component_col).isNull()).drop(
        row_num_col, component_col
    )
    return docs.filter(doc_id.isNull()).unionByName(deduplicated)


def near_duplicate_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Return (doc_id, component_id) for each document connected to a smaller doc_id."""
    join = _prepare_join(docs, width, threshold, layout)
    edges = join.verify(_assign_initial_tiles(join.members), link_sets, LINKS_SCHEMA)
    components = connected_components(edges.union(join.copies))

    multi_tile_members = join.members.filter(F.col("tiles") > 1)
    if not multi_tile_members.isEmpty():
        edges = join.verify(
            _assign_unmatched_tiles(multi_tile_members, components, layout.tile_tokens),
            link_sets,
            LINKS_SCHEMA,
        )
        if not edges.isEmpty():
            return connected_components(edges.union(components))
    return components


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Return near-duplicate pairs as (doc_id, other_id, similarity), with other_id < doc_id.

    Documents with identical shingle sets are represented by the smallest doc_id, and the others
    are paired only with it. Pairs can far outnumber documents, so prefer `group_near_duplicates`
    when groups are sufficient.
    """
    join = _prepare_join(docs, width, threshold, layout)
    pairs = join.verify(_assign_tile_pairs(join.members), pair_sets, PAIRS_SCHEMA)
    all_pairs = pairs.union(join.copies.withColumn("similarity", F.lit(1.0)))
    return all_pairs.filter(F.col("doc_id") != F.col("other_id")).distinct()


class _PreparedJoin(NamedTuple):
    """Edges from identical sets to their representative, and hub members with their sets."""

    threshold: Fraction
    copies: DataFrame
    members: DataFrame

    def verify(
        self, tiled_members: DataFrame, kernel: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply `kernel` to each (hub, tile) group and materialize the result."""
        threshold = self.threshold
        tiles = tiled_members.groupBy("hub", "tile")
        return materialize_and_free_shuffle(
            tiles.applyInArrow(lambda tile: kernel(tile, threshold), schema)
        )


def _prepare_join(
    docs: DataFrame, width: int, threshold: float, layout: JoinLayout
) -> _PreparedJoin:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    sets = report_recurring(
        plan_corpus_buckets(docs, layout.bucket_bytes),
        partial(_shingle_fingerprints, width=width),
        partial(prefixed_sets, threshold=exact_threshold),
        SETS_SCHEMA,
        signed=True,
    )
    duplicate_edges, representatives = _deduplicate_sets(sets)
    members = _hub_members(
        _build_postings(representatives, exact_threshold),
        layout.short_list,
        layout.tile_tokens,
    )
    return _PreparedJoin(
        exact_threshold,
        duplicate_edges,
        materialize_and_free_shuffle(members.join(sets, "doc_id")),
    )


def _shingle_fingerprints(block: TextBlock, width: int) -> Fingerprints:
    """Fingerprint each text's distinct shingles, storing its shingle count in `note`."""
    words = split_words(block, lower=True)
    windows = word_windows(words, width, keep_short=True)
    keys, routing_hashes = rolling_hashes(words, windows)
    order = np.argsort(keys + windows.text.astype(np.uint64))
    unique_idx = np.sort(order[find_runs(keys[order], windows.text[order])[0]])
    text_idx = windows.text[unique_idx]
    return Fingerprints(
        text_idx,
        keys[unique_idx],
        routing_hashes[unique_idx],
        note=np.bincount(text_idx)[text_idx],
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges to the smallest doc_id with the same set, and each representative's prefix."""
    # A set containing a token unique to it cannot equal any other set.
    salt = F.when(F.col("shared") < F.col("size"), F.col("doc_id"))
    token_group_cols = "signatures", "ends"
    digest = F.struct(
        *(
            F.xxhash64(F.lit(field), *token_group_cols, salt).alias(field)
            for field in "ab"
        )
    )
    with_digest = sets.withColumn("digest", digest)
    digests = materialize(with_digest.select("doc_id", "digest"))
    min_ids = materialize(
        digests.groupBy("digest").agg(F.min("doc_id").alias("other_id"))
    )
    duplicate_edges = join_dimension(digests, min_ids, "digest", "inner").select(
        "doc_id", "other_id"
    )
    n_prefix_groups = F.size(F.filter("ends", lambda end: end < F.col("prefix"))) + 1
    prefixes = with_digest.withColumns(
        {name: F.slice(name, 1, n_prefix_groups) for name in token_group_cols}
    )
    representatives = prefixes.join(
        min_ids.toDF("digest", "doc_id"), ["doc_id", "digest"], "left_semi"
    )
    return duplicate_edges, materialize(representatives.drop("digest"))


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return prefix postings that can yield a match, with each posting list's `length` and `hub`."""
    group_idx = F.col("place")
    prefix = F.col("prefix")
    position = F.coalesce(F.get("ends", group_idx - 1), F.lit(0)).cast("long")
    exploded = sets.select("*", F.posexplode("signatures").alias("place", "signature"))
    prefix_groups = exploded.filter(position < prefix)
    # Upper bound on a pair's overlap if this token is among its first `level` matches.
    max_overlap = (F.col("shared") - position + F.col("level") - 1).alias("reach")
    n_tokens = (F.least(F.get("ends", group_idx), prefix) - position).alias("tokens")
    postings = prefix_groups.select(
        "signature", "doc_id", "size", "level", n_tokens, max_overlap
    )
    list_stats = postings.groupBy("signature").agg(
        F.count("*").alias("length"),
        F.min("doc_id").alias("hub"),
        F.min("size").cast("long").alias("smallest"),
    )
    with_stats = join_dimension(
        postings,
        materialize(list_stats.filter(F.col("length") > 1)),
        "signature",
        "inner",
    )
    numerator, denominator = threshold.as_integer_ratio()
    scaled_min_overlap = (F.col("size") + F.col("smallest")) * numerator
    return materialize_and_free_shuffle(
        with_stats.filter(
            F.col("reach") * (numerator + denominator) >= scaled_min_overlap
        )
    )


def _hub_members(
    postings: DataFrame, short_list_limit: int, tile_tokens: int
) -> DataFrame:
    """Return each hub's candidate documents with their `weight` and the hub's number of `tiles`."""
    is_short = F.col("length") <= short_list_limit
    pair_members = _candidate_pairs(postings.filter(is_short)).select(
        "hub", F.inline(F.array("a", "b"))
    )
    columns = (
        "hub",
        "doc_id",
        F.greatest("size", F.lit(tile_tokens // _TILE_DOCS)).alias("weight"),
    )
    candidates = pair_members.select(*columns).union(
        postings.filter(~is_short).select(*columns)
    )
    members = materialize(candidates.distinct())
    hubs = members.groupBy("hub").agg(_tile_count(tile_tokens).alias("tiles"))
    with_tile_counts = join_dimension(
        members, materialize(hubs.filter(F.col("tiles") > 1)), "hub"
    )
    return with_tile_counts.fillna(1, "tiles")


def _candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return pairs (a, b) that share at least min(a.level, b.level) tokens in `postings`."""
    posting = F.struct(F.struct("doc_id", "size", "level").alias("doc"), "tokens")
    hub = F.col("holders")[0]["doc"]["doc_id"]
    later_postings = F.slice("holders", F.col("place") + 2, F.size("holders"))
    return (
        postings.groupBy("signature")
        .agg(F.sort_array(F.collect_list(posting)).alias("holders"))
        .select("holders", F.posexplode("holders").alias("place", "first"))
        .select("first", hub.alias("hub"), F.explode(later_postings).alias("second"))
        .groupBy(F.col("first.doc").alias("a"), F.col("second.doc").alias("b"))
        .agg(
            F.sum(F.least("first.tokens", "second.tokens")).alias("matches"),
            F.min("hub").alias("hub"),
        )
        .filter(F.col("matches") >= F.least("a.level", "b.level"))
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to up to two tiles of its hub, so components can connect across tiles."""
    tile = F.explode(
        F.array_distinct(F.array(_hash_to_tile("tiles", 0), _hash_to_tile("tiles", 1)))
    )
    return members.select("*", tile.alias("tile"), F.col("doc_id").alias("label"))


def _assign_unmatched_tiles(
    members: DataFrame, components: DataFrame, tile_tokens: int
) -> DataFrame:
    """Build a tile grid pairing members outside a hub's main component with all its members."""
    label = F.coalesce("component_id", "doc_id")
    labelled = materialize(
        members.join(components, "doc_id", "left").withColumn("label", label)
    )
    component_weights = labelled.groupBy("hub", "label").agg(
        F.sum("weight").alias("weight")
    )
    hubs = component_weights.groupBy("hub").agg(
        F.max_by("label", F.struct("weight", "label")).alias("main"),
        _tile_count(tile_tokens, without=F.max("weight")).alias("stray_tiles"),
    )
    candidates = join_dimension(
        labelled, materialize(hubs.filter(F.col("stray_tiles") > 0)), "hub", "inner"
    )

    grid_width = F.col("tiles")
    row_start = _hash_to_tile("stray_tiles", 2) * grid_width
    column_tiles = F.sequence(
        _hash_to_tile("tiles", 3), F.col("stray_tiles") * grid_width - 1, grid_width
    )
    row_tiles = F.sequence(row_start, row_start + grid_width - 1)
    tiles = F.when(
        F.col("label") != F.col("main"), F.array_union(column_tiles, row_tiles)
    )
    return candidates.withColumn("tile", F.explode(tiles.otherwise(column_tiles)))


def _assign_tile_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile pair in its hub that includes its own tile."""
    tile = _hash_to_tile("tiles", 0)
    n_tiles = F.col("tiles")
    pair_ids = F.transform(
        F.sequence(F.lit(0), n_tiles - 1),
        lambda other_tile: F.least(tile, other_tile) * n_tiles
        + F.greatest(tile, other_tile),
    )
    return members.withColumn("tile", F.explode(pair_ids))


def _tile_count(tile_tokens: int, without: Column | int = 0) -> Column:
    return F.ceil((F.sum("weight") - without) / tile_tokens)


def _hash_to_tile(tile_count_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("hub", "doc_id", F.lit(seed)), F.col(tile_count_col))
