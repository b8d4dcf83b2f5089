"""Extract the main text of web pages by removing each site's template.

The first pass hashes every element subtree, and Spark counts the hashes per host. The second pass
removes subtrees that recur on many pages of their host. Only hashes are shuffled for the count, and
each host's template is broadcast to its pages. Templates too large to broadcast are matched per
page, and the pages are shuffled once if those matches cannot be broadcast either.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.columns import unique_column_name, text_or_empty, with_struct_fields
from tillmark.llm.html_tree import Page, core_text, main_text, parse_page
from tillmark.llm.texts import iter_strings
from tillmark.operators.joins import fits_broadcast, join_dimension
from tillmark.workspace import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_PAGE_HASHES_SCHEMA = "content bigint, subtrees array<bigint>"
# A host's hash list is joined to each of its pages, so cap it at a typical page size (40 kB).
_MAX_HOST_LIST_SIZE = 5_000


class _TemplateThresholds(NamedTuple):
    min_pages: int = 3
    min_share: float = 0.5
    article_min_pages: int = 8
    article_min_share: float = 0.9
    many_pages: int = 50


_DEFAULT_THRESHOLDS = _TemplateThresholds()


def extract_main_text(
    pages_df: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's main `text` and its number of matched template subtrees, `n_template`.

    `templates` is the output of `detect_site_templates` and is computed from `pages_df` by default.
    Boilerplate that varies per page, such as adverts and reader comments, is detected from its
    markup instead, as is boilerplate on hosts with few pages. Character references are decoded, and
    the remaining blocks are concatenated in document order, with one space between words.

    Null or empty html yields empty text, and there is no limit on page length or depth. A page
    whose url is null or has no host has no template. Rows are processed independently, so null and
    duplicate page ids have no effect.
    """
    get_page_hashes = cache(lambda: _compute_page_hashes(pages_df))
    templates = (
        _find_template_subtrees(get_page_hashes(), _DEFAULT_THRESHOLDS)
        if templates is None
        else templates
    )
    if _can_broadcast_templates(templates):
        join_keys, matched_df = ["host"], templates
    else:
        join_keys = ["host", "digest"]
        subtrees_df = get_page_hashes().select(
            *join_keys, F.explode("subtrees").alias("hash")
        )
        matched_df = join_dimension(
            subtrees_df, templates, ["host", "hash"], "left_semi"
        )
    sorted_hashes = F.sort_array(F.collect_set("hash")).alias("subtrees")
    lookup_df = materialize(matched_df.groupBy(*join_keys).agg(sorted_hashes))
    keyed_df = pages_df.select(*_page_key(), F.struct("*").alias("page"))
    template_col = unique_column_name(pages_df, "template")
    joined_df = join_dimension(keyed_df, lookup_df, join_keys).select(
        "page.*", F.col("subtrees").alias(template_col)
    )
    extract_udf = F.arrow_udf(_extract_text_batch, "text string, n_template int")
    return with_struct_fields(
        joined_df, extract_udf(text_or_empty("html"), template_col)
    ).drop(template_col)


def detect_site_templates(
    pages_df: DataFrame,
    min_pages: int = _DEFAULT_THRESHOLDS.min_pages,
    min_share: float = _DEFAULT_THRESHOLDS.min_share,
    article_min_pages: int = _DEFAULT_THRESHOLDS.article_min_pages,
    article_min_share: float = _DEFAULT_THRESHOLDS.article_min_share,
    many_pages: int = _DEFAULT_THRESHOLDS.many_pages,
) -> DataFrame:
    """Return the `host` and `hash` of each subtree that belongs to its host's template.

    Outside articles, a subtree must appear on at least `min_pages` of the host's distinct pages,
    and on either `min_share` of them or `many_pages` (which catches section menus on large sites).
    Articles can quote one another, so subtrees inside them must meet the stricter `article_*`
    thresholds. Occurrences inside and outside articles are counted and removed separately. Pages
    are deduplicated by core text so that copies of an article are not mistaken for a template.
    """
    thresholds = _TemplateThresholds(
        min_pages, min_share, article_min_pages, article_min_share, many_pages
    )
    return _find_template_subtrees(_compute_page_hashes(pages_df), thresholds)


def extract_host(url: Column) -> Column:
    """Return the lower-cased host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _page_key() -> list[Column]:
    return [
        extract_host(F.col("url")).alias("host"),
        F.xxhash64(text_or_empty("html")).alias("digest"),
    ]


def _compute_page_hashes(pages_df: DataFrame) -> DataFrame:
    page_hashes = F.arrow_udf(_hash_html_batch, _PAGE_HASHES_SCHEMA)(
        text_or_empty("html")
    )
    keyed_df = pages_df.select(*_page_key(), "html").dropna(subset="host")
    return materialize(with_struct_fields(keyed_df, page_hashes).drop("html"))


def _find_template_subtrees(
    page_hashes_df: DataFrame, thresholds: _TemplateThresholds
) -> DataFrame:
    by_content = page_hashes_df.groupBy("host", "content")
    page_counts_df = materialize(
        by_content.count().groupBy("host").agg(F.count("*").alias("pages"))
    )
    deduped_df = by_content.agg(F.min("subtrees").alias("subtrees"))
    subtrees_df = deduped_df.select("host", F.explode("subtrees").alias("hash"))

    count = F.col("count")
    in_article = F.col("hash") < 0
    min_pages = F.when(in_article, thresholds.article_min_pages).otherwise(
        thresholds.min_pages
    )
    candidates_df = materialize(
        subtrees_df.groupBy("host", "hash").count().filter(count >= min_pages)
    )
    min_share = F.when(in_article, thresholds.article_min_share).otherwise(
        thresholds.min_share
    )
    is_template = (count / F.col("pages") >= min_share) | (
        ~in_article & (count >= thresholds.many_pages)
    )
    templates_df = join_dimension(candidates_df, page_counts_df, "host").filter(
        is_template
    )
    return materialize(templates_df.select("host", "hash"))


def _can_broadcast_templates(templates: DataFrame) -> bool:
    """Return whether the templates can be broadcast as one short hash list per host."""
    oversized_hosts_df = (
        templates.groupBy("host").count().filter(F.col("count") > _MAX_HOST_LIST_SIZE)
    )
    return fits_broadcast(templates) and oversized_hosts_df.isEmpty()


def _hash_html_batch(html: pa.Array) -> pa.Array:
    results = []
    for page in map(parse_page, iter_strings(html)):
        subtree_hashes = dict.fromkeys(element.hash for element in page.elements)
        content_hash = xxhash.xxh3_64_intdigest(core_text(page).encode()) >> 1
        results.append((content_hash, list(subtree_hashes)))
    return pa.array(
        results, pa.struct({"content": pa.int64(), "subtrees": pa.list_(pa.int64())})
    )


def _extract_text_batch(html: pa.Array, templates: pa.Array) -> pa.Array:
    results = []
    for page, hashes in zip(map(parse_page, iter_strings(html)), templates):
        matched_hashes = (
            _match_template_hashes(page, hashes.values.to_numpy())
            if hashes.is_valid
            else set()
        )
        n_template = sum(element.hash in matched_hashes for element in page.elements)
        results.append((main_text(page, matched_hashes), n_template))
    return pa.array(results, pa.struct({"text": pa.string(), "n_template": pa.int32()}))


def _match_template_hashes(page: Page, sorted_hashes: np.ndarray) -> set[int]:
    """Return the page's hashes found by binary search in the possibly far longer `sorted_hashes`."""
    page_hashes = np.array([element.hash for element in page.elements], np.int64)
    return set(
        page_hashes[
            sorted_hashes.searchsorted(page_hashes, "left")
            < sorted_hashes.searchsorted(page_hashes, "right")
        ].tolist()
    )
