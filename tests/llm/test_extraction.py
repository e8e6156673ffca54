"""Test wrapper inference and article extraction on synthetic sites with known article text."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nestlake.llm import queries, wrappers
from nestlake.llm.extraction import (
    SiteExtractor,
    extract_article_text,
    extract_articles,
    infer_wrappers,
)
from nestlake.llm.html_tokens import tokenize
from nestlake.llm.wrappers import dumps, build_expression, generalise, loads
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import prose, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in ("home", "news", "about"))
    + "</ul>"
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <ul> <li> </ul> <h2> </h2> w w w".split()

LAYOUTS = {
    "declared": """<!DOCTYPE html><head><title>{title}</title><script>let end = "</p>"</script></head><body>
        <header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}
        <div class="ad-slot">{other}</div><form><p>Write to us</form></article><section id="comments">{comments}
        </section></main><aside><article><p>{other}</article></aside><footer>{other}</footer>""",
    "classes": """<div id="cookieBanner">We use cookies.</div><div class="wrap has-sidebar"><div class="post">
        <h1>{title}</h1><div class="entry">{body}</div></div><div class="sidebar"><p>{other}<p>{other}</div></div>""",
    "meaningless names": """<div class="q">{menu}</div><div class="w">A notice that every page carries.</div>
        <div class="e"><div class="r"><h1>{title}</h1>{body}<div class="t">Tell your friends.</div></div>
        <div class="y"><h3>Replies</h3>{comments}</div></div><div class="u">{other}</div>""",
    "bare": """<div>{menu}</div><div><h2>{title}</h2>{body}</div><div>Printed in the year of the test.</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>The same words on each page.</table>""",
    "no names": """<div><p>Welcome.</p></div><div><p>{title}</p>{body}</div><div><p>Goodbye.</p></div>""",
    "columns": """<div class="col-8"><p>{title}</p>{body}</div><div class="col-4"><p>{other}</p></div>""",
    "nested": """<article><h1>{title}</h1>{body}<div><a href="/">Back</a> | <a href="/next">{other}</a></div>
        <section><article><p>{other}</p></article></section></article>""",
    "one form": """<form action="/"><div class="menu">{menu}</div><div><h1>{title}</h1>{body}</div></form>""",
}


def make_page(layout, seed):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(seed)

    def random_text(num_words):
        return " ".join(prose(num_words, rng.random()).split())

    title = random_text(4)
    blocks = [random_text(rng.randint(20, 60)) for _ in range(rng.randint(1, 12))]
    templates = ["<p>{}</p>"] * 4 + [
        "<p>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</p></blockquote>",
    ]
    body = "".join(rng.choice(templates).format(block) for block in blocks)
    comments = "".join(
        f'<div class="i"><h4>{random_text(1)}</h4><p>{random_text(40)}</p></div>'
        for _ in range(rng.randrange(9))
    )
    page = LAYOUTS[layout].format(
        title=title, body=body, menu=MENU, comments=comments, other=random_text(8)
    )
    return page, " ".join([title, *blocks])


def make_irregular_blocks(count, seed):
    """Return the HTML and text of a block sequence too irregular to collapse into a repeat."""
    rng = random.Random(seed)
    blocks = [f"block {i} of article {seed}" for i in range(count)]
    templates = ["<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</ul>", "<pre>{}</pre>"]
    return "".join(rng.choice(templates).format(block) for block in blocks), " ".join(
        blocks
    )


def wrapper_of(*pages):
    return loads(
        dumps(reduce(generalise, [build_expression(tokenize(page)) for page in pages]))
    )


@pytest.mark.parametrize(
    "pages, expression",
    [
        (
            ["<h1>Books</h1><p>a</p>", "<h1>Books</h1><p>b</p>"],
            "<h1>#fixed</><p>#text</>",
        ),
        (
            ["<h1>a</h1><p>b</p>", "<h1>c</h1><h2>New</h2><p>d</p>"],
            "<h1>#text</>(<h2>#fixed</>)?<p>#text</>",
        ),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#text</>)+</>"),
        (
            ["<dt>Title<dd>a", "<dt>Title<dd>b<dt>Title<dd>c"],
            "(<dt>#fixed</><dd>#text</>)+",
        ),
        (["<h1>a</h1>", "<h1>b</h1><p>c<p>d"], "<h1>#text</>(<p>#text</>)*"),
        (
            ["<ol><li>a</ol>", "<ol><li>b</ol><ol><li>c<li>d</ol>"],
            "(<ol>(<li>#text</>)+</>)+",
        ),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repeats(pages, expression):
    assert str(wrapper_of(*pages)) == str(wrapper_of(*reversed(pages))) == expression


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain  text", "plain text"),
        (
            "<p>a<b>b</b>c<br>d &amp;amp; &#x41;&eacute;\n\t&lt;p&gt;</p><p> e </p>",
            "abc d &amp; Aé <p> e",
        ),
        (
            '<p title="a > b">1 < 2</p></div></p><!-- <p>no</p> --><style>p {}</style>',
            "1 < 2",
        ),
        ("<p>kept<script>never closed <p>lost", "kept"),
        ("<p>a <svg/> b <span hidden></span></p><p hidden>c</p>", "a b"),
        (
            f'<article><p>See <a href="x">this</a>.</p><p><a href="y">All a link</a></p>{MENU}',
            "See this. All a link",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 9000 + ";", "\ufffd"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_unseen_pages(layout):
    extractor = SiteExtractor(
        wrapper_of(*[make_page(layout, seed)[0] for seed in range(20)])
    )
    for page, article in (make_page(layout, seed) for seed in range(100, 160)):
        assert extract_article_text(page, extractor) == article


def test_unmarked_boilerplate_is_retained_without_wrapper():
    page, article = make_page("meaningless names", 0)
    assert (
        "Tell your friends." in extract_article_text(page)
        and "Tell your friends." not in article
    )


def test_duplicate_pages_are_not_treated_as_boilerplate():
    duplicate = '<div class="a"><h1>Title</h1><p>Text</p></div>'
    other = '<div class="b"><p>Something else</p></div>'
    assert (
        extract_article_text(
            duplicate, SiteExtractor(wrapper_of(duplicate, other, duplicate))
        )
        == "Title Text"
    )


@settings(deadline=None, derandomize=True, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=90), min_size=1, max_size=5
    )
)
def test_article_element_text_is_preserved_in_order_for_any_markup(bodies):
    tokens = [
        [
            f" w{n}-{i} " if fragment == "w" else fragment
            for i, fragment in enumerate(body)
        ]
        for n, body in enumerate(bodies)
    ]
    pages = [f"<nav>menu</nav><article>{''.join(body)}</article>" for body in tokens]
    extractor = SiteExtractor(wrapper_of(*pages))
    assert [extract_article_text(page, extractor) for page in pages] == [
        " ".join(re.findall(r"w\d+-\d+", page)) for page in pages
    ]


def test_irregular_site_wrapper_is_bounded_and_preserves_text():
    names = [a + b + c for a in "klmn" for b in "opqrstuvwx" for c in "ABCDEFGHIJ"]
    pages = [
        "".join(
            f'<div class="{outer}"><p class="{name}">{name}</div>'
            for outer in names[:60]
        )
        for name in names
    ]
    extractor = SiteExtractor(wrapper_of(*pages[:60]))
    assert str(extractor.wrapper).count("</>") < wrappers.MAX_TERMS
    assert extract_article_text(pages[-1], extractor) == " ".join([names[-1]] * 60)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("place, blocks", [(0, 200), (1, 200), (10, 3000), (20, 200)])
def test_long_page_does_not_affect_extraction_of_other_pages(layout, place, blocks):
    samples, (body, text) = [
        make_page(layout, seed) for seed in range(20)
    ], make_irregular_blocks(blocks, seed=0)
    page = LAYOUTS[layout].format(
        title="Long", body=body, menu=MENU, comments="", other="aside"
    )
    samples.insert(place, (page, f"Long {text}"))
    extractor = SiteExtractor(wrapper_of(*[page for page, _ in samples]))
    assert [extract_article_text(page, extractor) for page, _ in samples] == [
        article for _, article in samples
    ]


def test_merged_wrappers_of_long_pages_detect_shared_boilerplate():
    samples = [make_irregular_blocks(2000, seed) for seed in range(3)]
    pages = [
        f'<div>{body}<div class="t">Tell your friends.</div></div>'
        for body, _ in samples
    ]
    extractor = SiteExtractor(loads(dumps(reduce(generalise, map(wrapper_of, pages)))))
    assert [extract_article_text(page, extractor) for page in pages] == [
        text for _, text in samples
    ]


def test_boilerplate_is_not_confused_with_similar_block_in_long_page():
    samples = [(f"<p>text {i}</p>", f"text {i}") for i in range(5)]
    body, text = make_irregular_blocks(300, seed=0)
    samples.append((f"{body}<h3>End</h3>", f"{text} End"))
    pages = [f"<div>{body}<h2>Tell your friends.</h2></div>" for body, _ in samples]
    extractor = SiteExtractor(wrapper_of(*pages))
    assert [extract_article_text(page, extractor) for page in pages] == [
        text for _, text in samples
    ]


def test_boilerplate_missing_from_partial_wrapper_is_detected_by_frequency(spark):
    names = [a + b + c for a in "kl" for b in "opqrstuvwx" for c in "klmnopqrst"]
    rows = [
        (
            i,
            "http://a.test/",
            f'<div><h1>Title {i}</h1><p>Text {i}</p><p class="{name}">Notice {name}</p></div>',
        )
        for i, name in enumerate(names * 2)
    ]
    duplicate = (
        400,
        "http://a.test/",
        '<div><h1>Title 400</h1><p class="zzz">Text 400</p></div>',
    )
    pages = make_df(spark, PAGE_SCHEMA, [*rows, duplicate, duplicate]).repartition(3)

    assert loads(infer_wrappers(pages).first().wrapper).partial
    expected = [(i, f"Title {i} Text {i}") for i in [*range(401), 400]]
    assert row_multiset(extract_articles(pages).drop("url")) == row_multiset(expected)


def test_repeat_size_is_bounded_when_all_members_differ():
    names = ["".join(random.Random(i).choices("klmnop", k=8)) for i in range(400)]
    page = "".join(
        f'<div><section><p class="{name}">{name}</section></div>' for name in names
    )
    assert (
        max(
            len(list(repeat.descendants()))
            for repeat in build_expression(tokenize(page)).children
        )
        < 200
    )
    assert extract_article_text(page) == " ".join(names)


@pytest.mark.usefixtures("as_if_large")
def test_infers_one_wrapper_per_host_across_partitions(spark):
    samples = [
        (f"http://site{n}.test/{i}", *make_page(layout, i))
        for n, layout in enumerate(LAYOUTS)
        for i in range(15)
    ]
    pages = make_df(
        spark, PAGE_SCHEMA, [(i, url, page) for i, (url, page, _) in enumerate(samples)]
    ).repartition(5)
    assert infer_wrappers(pages).count() == len(LAYOUTS)
    assert row_multiset(extract_articles(pages)) == row_multiset(
        [(i, url, article) for i, (url, _, article) in enumerate(samples)]
    )


def test_edge_case_pages(spark):
    long_text = [f"line {i}" for i in range(30_000)]
    cases = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (3, "http://a.test/", "<nav>only a menu</nav>", ""),
        (None, None, "<p>no address</p>", "no address"),
        (5, "no scheme", "<p>no address</p>", "no address"),
        *[(6, "http://copies.test/", "<h1>Same</h1><p>page</p>", "Same page")] * 3,
        (7, "http://long.test/", "<p>".join(long_text), " ".join(long_text)),
    ]
    pages = with_clashing_columns(
        make_df(spark, PAGE_SCHEMA, [case[:3] for case in cases])
    ).withColumnRenamed("value", "text")
    assert row_multiset(extract_articles(pages)) == row_multiset(
        [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert extract_articles(make_df(spark, PAGE_SCHEMA, [])).count() == 0


def test_query_returns_text_of_each_article_element(spark, tables):
    expected = []
    for page in spark.read.parquet(f"{tables}/pages.parquet").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert row_multiset(queries.wrapper_extraction(spark, tables)) == row_multiset(
        expected
    )
