import html
import random
import re
from collections import Counter
from contextlib import nullcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import large_table_paths
from tests.comparison import physical_plan
from tests.llm.corpora import documents, outcome, random_text
from tillmark.llm import queries
from tillmark.llm.html_extraction import extract_main_text, detect_site_templates
from tillmark.llm.html_tree import main_text, parse_page
from tillmark.workspace import materialize


def pages(spark, rows):
    column_mapping = {"doc_id": "page_id", "text": "html", "source": "url"}
    return (
        documents(spark, rows)
        .withColumnsRenamed(column_mapping)
        .withColumn("text", F.lit("replaced"))
    )


@pytest.mark.parametrize(
    "source, text",
    [
        ("", ""),
        ("plain < text & more", "plain < text & more"),
        ("<p>a<b>b</b>\n\t c<p>d<br>e</p>f", "ab c d e f"),
        (
            "<P TITLE='a > b'>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;</P>",
            "<p> &amp; ééé",
        ),
        (
            "<script>t='</p><p>x'</script><style>p{}</style><!-- <p>x -->a<title>x</title>",
            "a",
        ),
        (
            "<nav>x</nav><header>x</header><p>a</p><aside>x</aside><form>x</form><footer>x",
            "a",
        ),
        ("<div>x</div><article><h1>a</h1><p><b>b<p>c</article><div>x</div>", "a b c"),
        (
            "<article>a<div class='top ad-slot'>x</div><p id=comments>x</p><p class=read>b",
            "a b",
        ),
        ("<article>a</article>x<article>b</article>", "a b"),
        (
            "<form><div>x</div><div><h1>a</h1><p>b c d e f</p></div><div>x</div>",
            "a b c d e f",
        ),
        ("<main>a<section class=comments><article>x</article></section></main>x", "a"),
        (
            "<form><div>x</div><div class=sidebar-layout><main>a</main></div></form>",
            "a",
        ),
        (
            "<div><a href=/>x</a> <a href=/x>x</a></div><p>a <a href=/>b</a> c</p>",
            "a b c",
        ),
        ("<p hidden>x<p style='display: none'>x<p>a <span role=alert>x</span>b", "a b"),
        (
            "<ul><li class=ad>x<li>a</ul><table><tr><td>b<td>c<tr><td>d</table>",
            "a b c d",
        ),
        pytest.param(
            "&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}", id="endless number"
        ),
        pytest.param("<div>" * 20_000 + "a" + "</i>" * 20_000, "a", id="very deep"),
        pytest.param(
            "<p>a" * 50_000 + "<a href='" + "=" * 50_000, "a" + " a" * 49_999, id="long"
        ),
    ],
)
def test_extracts_main_text_from_single_page(source, text):
    assert main_text(parse_page(source)) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div>x</div><main><section><h1>a</h1>{}</section><section>{}</section></main>x",
        "<div role=main><div><h1>a</h1>{}</div><div>{}</div></div><div>x</div>",
        "<div><h1>a</h1>{}</div><main>{}</main><div>x</div>",
        "<nav>x</nav><section><h1>a</h1>{}</section><aside>x</aside><section>{}</section>",
        "<div><div><div><h1>a</h1>{}</div></div></div><div>{}</div><footer>x</footer>",
        "<form><div>x</div><div><h1>a</h1>{}</div><div>{}</div></form>",
        "<main><nav>x</nav></main><div><h1>a</h1>{}</div><div>{}</div>",
    ],
)
def test_main_text_includes_content_after_headline_block(layout):
    intro = " ".join(["b"] * 70)
    continuation = " ".join(["c"] * 30)
    assert (
        main_text(parse_page(layout.format(intro, continuation)))
        == f"a {intro} {continuation}"
    )


def test_duplicate_article_among_varying_blocks_is_not_a_template(spark):
    article = random_text(random.Random(0), 40)
    rows = [
        (n, f"<div><h1>a</h1>{article}</div><p>{n}", "http://a.example/")
        for n in range(5)
    ]
    result = extract_main_text(pages(spark, rows))
    assert outcome(result, "text") == {(f"a {article} {n}",): 1 for n in range(5)}


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- p li b a nav article script = ' & é".split() + [" "]
        )
    )
)
def test_parses_arbitrary_input_and_normalizes_whitespace(fragments):
    text = main_text(parse_page("".join(fragments)))
    assert text == " ".join(text.split())


def test_detects_templates_per_host_without_semantic_markup(spark, as_at_scale):
    rng = random.Random(0)
    slogan = random_text(rng, 12)
    quote = random_text(rng, 12)
    duplicate_text = random_text(rng, 30)
    rows, expected = [], []

    def add_page(url, source, text, n_template):
        rows.append((len(rows) // 2 or None, source, url))
        expected.append((url, text, n_template))

    for n in range(12):
        article = f"{random_text(rng, 30)}<p>{quote}" if n < 5 else random_text(rng, 30)
        text = article.replace("<p>", " ")
        add_page(
            f"https://u@A.example:80/{n}",
            f"<div>{slogan}</div><div>{article}</div>",
            text,
            1,
        )
        add_page(
            f"http://b.example?{n}", f"<article>{article}<p>{slogan}</article>", text, 1
        )
        add_page(
            f"http://copies.example/{n}",
            f"<nav>{n}</nav><article><p>{duplicate_text}",
            duplicate_text,
            0,
        )
        add_page(
            None if n else "no host", f"<div>{slogan}</div>{n}", f"{slogan} {n}", 0
        )
    add_page("http://a.example/last", f"<div>{slogan}</div>", "", 1)
    add_page("http://other.example/", f"<div>{slogan}</div>", slogan, 0)
    add_page("http://a.example/none", None, "", 0)
    result = extract_main_text(pages(spark, rows + rows[-1:]))
    assert outcome(result, "url", "text", "n_template") == Counter(
        expected + expected[-1:]
    )


def test_removes_per_section_menus_on_large_host(spark, as_at_scale):
    menu_layout = "<div>section {0}</div><p>story {1}</p>"
    quote_layout = "<article><p>quote {0}</p><p>story {1}</p></article>"
    rows = [(n, menu_layout.format(n % 3, n), "http://a.example/") for n in range(180)]
    rows += [
        (n, quote_layout.format(n % 3, n), "http://b.example/") for n in range(180)
    ]
    expected = [(f"story {n}", 1) for n in range(180)]
    expected += [(f"quote {n % 3} story {n}", 0) for n in range(180)]
    assert outcome(
        extract_main_text(pages(spark, rows)), "text", "n_template"
    ) == Counter(expected)


def test_removes_boilerplate_unless_quoted_in_article(spark):
    sources = [f"{'<p>we moved</p>' * (n < 6)}<p>story {n}</p>" for n in range(9)]
    sources.append("<article><p>they say</p><p>we moved</p></article>")
    result = extract_main_text(
        pages(spark, [(0, page, "http://a.example/") for page in sources])
    )
    expected = [*(f"story {n}" for n in range(9)), "they say we moved"]
    assert outcome(result, "text") == {(text,): 1 for text in expected}


def test_templates_apply_to_unseen_pages(spark):
    rows = [
        (n, f"<div>we moved</div><p>story {n}</p>", "http://a.example/")
        for n in range(4)
    ]
    result = extract_main_text(
        pages(spark, rows[:1]), detect_site_templates(pages(spark, rows[1:]))
    )
    assert outcome(result, "text", "n_template") == {("story 0", 1): 1}


def test_pages_are_not_shuffled_when_template_is_small(spark):
    rows = [
        (n, f"<div>menu</div><p>story {n}", f"http://{n % 3}.example/")
        for n in range(4000)
    ]
    pages_df = materialize(pages(spark, rows))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        result = extract_main_text(pages_df)
        assert ") Exchange" not in physical_plan(result)
        assert outcome(result, "text", "n_template") == {
            (f"story {n}", 1): 1 for n in range(4000)
        }
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("large", [False, True])
def test_host_and_page_joins_agree_on_edge_cases(spark, large):
    url, menu = "http://a.example/", "<div>menu</div>"
    rows = [(n // 2 or None, f"{menu}<p>story {n}</p>{menu}", url) for n in range(4)]
    rows += [rows[0], (1, None, url), (1, "", url), (2, menu, None), (None, None, None)]
    rows += [(3, menu, "no host"), (3, menu, "http://b.example/")]
    expected = [(f"story {n}", 2) for n in (0, 0, 1, 2, 3)] + [("", 0), ("menu", 0)] * 3
    with large_table_paths(spark) if large else nullcontext():
        result = extract_main_text(pages(spark, rows))
        assert outcome(result, "text", "n_template") == Counter(expected)


def test_large_template_is_not_replicated_to_every_page(spark):
    index_html = "".join(f"<p>entry {n}</p>" for n in range(6000))
    rows = [(n, f"{index_html}<p>story {n}", "http://a.example/") for n in range(3)]
    result = extract_main_text(pages(spark, rows))
    assert re.search(r"Right keys \[2\]: \[host#\d+, digest#", physical_plan(result))
    assert outcome(result, "text", "n_template") == {
        (f"story {n}", 6000): 1 for n in range(3)
    }


def test_empty_input_returns_no_rows(spark):
    assert not outcome(extract_main_text(pages(spark, [])), "text")


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = {}
    for page in queries.read(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected[page.page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    extracted_df = queries.page_texts(spark, medium_dir)
    assert dict(extracted_df.select("page_id", "text").collect()) == expected
