"""Lenient HTML parsing into text fragments and hashed element subtrees."""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import xxhash

# Tag categories from the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe content and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
            | ({_RAW_TEXT_TAGS})(?=[\s/>]) .*? (?:</\1\b[^>]*>?|\Z)
            | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python refuses to parse very long integers. Like &#0, these are invalid character references.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{99,}")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|style")
_MENU_LINK_DENSITY = 0.8
_MAIN_CONTENT_SHARE = 0.6
_LABEL = re.compile(r"\s*\w{1,20}\s*")


class Element:
    """An HTML element spanning the text fragments in [`start`, `end`), with its subtree hash.

    Hashes are negative inside an article, so those subtrees never match ones outside an article.
    """

    def __init__(self, tag: str, start: int, in_article: bool):
        self.tag = tag
        self.start = start
        self.parts = [tag]
        self.end = self.hash = self.chars = self.link_chars = 0
        self.has_headline = False
        self.blocks: list[Element] = []
        self.is_main = self.holds_story = tag == "main"
        self.in_article = in_article or tag == "article"
        self.is_furniture = tag in _BOILERPLATE_TAGS


class Page(NamedTuple):
    """A parsed page's text fragments and its block and boilerplate elements.

    Fragments are in document order, with a space at each block boundary.
    """

    pieces: list[str]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones."""
    builder = _TreeBuilder()
    tokens = _MARKUP.split(html)
    builder.add_text(tokens[0])
    for closing, tag, attributes, text in zip(
        *(tokens[group::5] for group in (2, 3, 4, 5))
    ):
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def main_text(page: Page, template_hashes: Collection[int] = ()) -> str:
    """Extract the article text after removing template subtrees and boilerplate.

    If the page has no article, fall back to the main element (plus the headline block when the
    headline is outside it), and then to all remaining text.
    """
    fragments = _strip_boilerplate(page, template_hashes)
    return _first_nonempty_text(
        _main_root_candidates(page.elements, fragments), fragments, page
    )


def core_text(page: Page) -> str:
    """Extract the text used to detect duplicate articles, ignoring surrounding unmarked blocks."""
    fragments = _strip_boilerplate(page, ())
    return _first_nonempty_text(
        _core_root_candidates(page.elements, fragments), fragments, page
    )


def _strip_boilerplate(page: Page, template_hashes: Collection[int]) -> list[str]:
    drop_mask = _coverage_mask(
        [e for e in page.elements if e.hash in template_hashes or e.is_furniture], page
    )
    return ["" if drop else fragment for fragment, drop in zip(page.pieces, drop_mask)]


def _first_nonempty_text(
    candidates: Iterator[list[Element]], fragments: list[str], page: Page
) -> str:
    for roots in filter(None, candidates):
        selected = [
            fragment if inside else " "
            for fragment, inside in zip(fragments, _coverage_mask(roots, page))
        ]
        if words := "".join(selected).split():
            return " ".join(words)
    return " ".join("".join(fragments).split())


def _main_root_candidates(
    elements: list[Element], fragments: list[str]
) -> Iterator[list[Element]]:
    yield [e for e in elements if e.tag == "article"]
    offsets = _cumulative_char_counts(fragments)
    if main_elements := [
        e for e in elements if e.is_main and offsets[e.end] > offsets[e.start]
    ]:
        headline_blocks = (
            []
            if any(e.has_headline for e in main_elements)
            else _find_headline_block(elements, offsets)
        )
        yield [e for e in elements if e.is_main or e in headline_blocks]


def _core_root_candidates(
    elements: list[Element], fragments: list[str]
) -> Iterator[list[Element]]:
    yield [e for e in elements if e.tag == "article"]
    yield _find_headline_block(elements, _cumulative_char_counts(fragments))
    yield [e for e in elements if e.is_main]


def _find_headline_block(elements: list[Element], offsets: list[int]) -> list[Element]:
    """Return the smallest block containing a headline and most of the text, if any."""
    min_chars = _MAIN_CONTENT_SHARE * offsets[-1]
    return [
        e
        for e in elements
        if e.has_headline and offsets[e.end] - offsets[e.start] > min_chars
    ][:1]


def _cumulative_char_counts(fragments: list[str]) -> list[int]:
    return [0, *accumulate(len(fragment.strip()) for fragment in fragments)]


def _coverage_mask(elements: list[Element], page: Page) -> list[bool]:
    """Return a mask of the fragments covered by `elements`, which must be in end-tag order."""
    mask = [False] * len(page.pieces)
    min_start = len(page.pieces)
    for element in reversed(elements):
        if element.start < min_start:
            mask[element.start : element.end] = [True] * (element.end - element.start)
            min_start = element.start
    return mask


class _TreeBuilder:
    def __init__(self):
        self._pieces, self._elements = [], []
        self._open = [Element("", 0, False)]
        self._open_blocks = [self._open[0]]
        self._open_tags = Counter()

    def add_text(self, raw_text: str) -> None:
        text = (
            unescape(_OVERLONG_CHAR_REF.sub("&#0", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(text)
        if trimmed := text.strip():
            self._open[-1].parts.append(trimmed)
            self._open[-1].chars += len(trimmed)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                enclosing_tag := self._open_blocks[-1].tag
            ) == "p" or enclosing_tag in tags_to_close:
                self.close(enclosing_tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        element = Element(tag, len(self._pieces), self._open[-1].in_article)
        if tag == "article":
            self._pieces.append(" ")
        if attributes and _RELEVANT_ATTRIBUTE.search(attributes := attributes.lower()):
            _read_attributes(element, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            # An inline end tag never closes a block element.
            while (
                tag in _BLOCK_TAGS or self._open[-1].tag not in _BLOCK_TAGS
            ) and self._pop() != tag:
                pass
        if tag in _BLOCK_TAGS or tag == "br":
            self._pieces.append(" ")

    def finish(self) -> Page:
        while len(self._open) > 1:
            self._pop()
        # Some sites wrap the whole page in a form, or in a layout named after its sidebar.
        min_chars = _MAIN_CONTENT_SHARE * self._open[0].chars
        for element in self._elements:
            is_wrapper = element.tag in ("div", "form") and element.has_headline
            if element.holds_story or (is_wrapper and element.chars > min_chars):
                if element.is_furniture and not (
                    element.holds_story or element.in_article
                ):
                    self._mark_labels(element.blocks, min_chars)
                element.is_furniture = False
        return Page(self._pieces, self._elements)

    def _mark_labels(self, blocks: list[Element], min_chars: float) -> None:
        """Mark one-word labels (e.g. "Search") next to a wrapper's main content as boilerplate."""
        if any(block.has_headline and block.chars > min_chars for block in blocks):
            for block in blocks:
                if block.tag == "div" and not block.blocks:
                    text = "".join(self._pieces[block.start : block.end])
                    block.is_furniture |= bool(_LABEL.fullmatch(text))

    def _pop(self) -> str:
        element = self._open.pop()
        tag, parent = element.tag, self._open[-1]
        self._open_tags[tag] -= 1
        if is_block := tag in _BLOCK_TAGS:
            self._open_blocks.pop()
        if not element.chars:
            return tag
        element.end = len(self._pieces)
        digest = xxhash.xxh3_64_intdigest("\0".join(element.parts).encode()) >> 1
        element.hash = ~digest if element.in_article else digest
        parent.has_headline |= element.has_headline or tag == "h1"
        parent.holds_story |= element.holds_story or (
            tag == "h1" and parent.tag == "article"
        )
        if is_block and not element.in_article and tag not in ("html", "body"):
            element.is_furniture |= (
                element.link_chars >= _MENU_LINK_DENSITY * element.chars
            )
        parent.parts.append(str(digest))
        parent.chars += element.chars
        if not element.is_furniture and tag != "article":
            parent.link_chars += element.chars if tag == "a" else element.link_chars
        if is_block:
            self._open_blocks[-1].blocks.append(element)
        if is_block or element.is_furniture:
            self._elements.append(element)
        return tag


def _read_attributes(element: Element, attributes: str) -> None:
    values = {
        name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')}".replace(
        "_", "-"
    ).split()
    has_boilerplate_name = any(
        words[0] not in _MODIFIER_WORDS and not _BOILERPLATE_WORDS.isdisjoint(words)
        for words in (name.split("-") for name in names)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if values.get("role") == "main":
        element.is_main = element.holds_story = True
    if element.tag not in ("html", "body"):
        element.is_furniture |= (
            has_boilerplate_name
            or is_hidden
            or values.get("role") in _BOILERPLATE_ROLES
        )
