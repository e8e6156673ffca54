"""URL rules against brute force, and their spread over aliases. All sites are made up for the tests."""

import re

import pytest

from nestlake.llm import queries
from nestlake.llm.url_filter import RULE_SCHEMA, evaluate_urls
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
SITE_RULES = [("bad.test", "/", "block"), ("good.test", "/", "allow")]


def expected_rule_match(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (h + p, v)
        for h, p, v in queries.URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def canonical(target):
    return f'<link rel="canonical" href="{target}">'


def get_verdicts(spark, pages, rules=SITE_RULES, redirects=()):
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(i, *page) for i, page in enumerate(pages.items())]
    )
    redirects_df = make_df(spark, "source string, target string", list(redirects))
    result_rows = sorted(
        evaluate_urls(
            pages_df, make_df(spark, RULE_SCHEMA, rules), redirects_df
        ).collect()
    )
    return dict(zip(pages, [row.verdict for row in result_rows], strict=True))


def test_rules_match_brute_force_on_edge_case_urls(spark):
    urls = [
        None,
        "",
        "net/",
        "://",
        "http://net",
        "http://net/",
        "http://internet/",
        "HTTP://A.EXAMPLE.NET/en/x?y#z",
    ]
    urls += [
        "x://example.net/EN/",
        "x://example.net/en",
        "x://myexample.net/en/",
        "x://a.net:80/",
        "x://É.ORG/fr/\n",
    ]
    urls += [
        "x://a.com?to=http://b.net/",
        "x://a.net#/",
        "a?b://example.com/de/",
        "x://" + "a." * 20_000 + "net/",
    ]
    rows = [
        (i % 5 or None, url, [None, "", "<link " * 50_000][i % 3])
        for i, url in enumerate(urls)
    ] * 2
    pages_df = with_clashing_columns(make_df(spark, PAGE_SCHEMA, rows))

    result_df = evaluate_urls(pages_df, make_df(spark, RULE_SCHEMA, queries.URL_RULES))

    assert row_multiset(result_df) == row_multiset(
        [(page_id, *expected_rule_match(url), None) for page_id, url, _ in rows]
    )


@pytest.mark.usefixtures("as_if_large")
def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark):
    blocked = {
        "http://a.test/to-bad": canonical("https://BAD.test/1#top"),
        "http://a.test/dir/relative": "<LINK HREF=../to-bad REL='alternate canonical'/>",
        "http://b.test/based": f'<base href="http://a.test/dir/">{canonical("relative")}',
        "http://b.test/refresh": '<meta http-equiv="Refresh" content="0; URL=\'//bad.test/2\'">',
        "http://bad.test/3": canonical("http://c.test/?a=1&copy=2&amp;b=3"),
        "https://c.test/?a=1&copy=2&b=3": None,
        "http://hop.test/0": "",
        "http://bad.test/mixed": canonical("http://good.test/mixed"),
    }
    allowed = {
        "http://good.test/mixed": "",
        "http://d.test/mixed": canonical("http://bad.test/mixed"),
        "http://c.test/?a=2": "",
        "http://e.test/hidden": f"<!-- {canonical('//bad.test/1')} --><script>'{canonical('//bad.test/1')}'</script>",
        "http://e.test/other": '<link rel="stylesheet" href="//bad.test/canonical"><a href="//bad.test/1">a link</a>',
        "http://e.test/ring-1": canonical("ring-2"),
        "http://e.test/ring-2": canonical("ring-1") + canonical("http://[broken"),
        None: canonical("http://bad.test/1"),
    }
    hops = [f"http://hop.test/{i}" for i in range(30)] + ["http://bad.test/far"]

    verdicts = get_verdicts(
        spark,
        blocked | allowed,
        redirects=[*zip(hops, hops[1:]), (None, hops[0]), (hops[0], hops[0])],
    )

    assert verdicts == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_allow_takes_precedence_on_ties_and_null_rules_are_ignored(spark):
    rules = [
        ("A.test", "/", "block"),
        ("a.test", "/", "allow"),
        ("B.test", "", "block"),
        (None, "/", "block"),
    ]
    pages = {"http://a.test/": "", "http://b.test": ""}
    assert list(get_verdicts(spark, pages, rules).values()) == ["allow", "block"]
    with pytest.raises(ValueError, match="deny"):
        get_verdicts(spark, pages, [("a.test", "/", "deny")])


def test_empty_tables(spark):
    assert get_verdicts(spark, {}) == {}
    assert get_verdicts(spark, {"http://bad.test/": ""}, rules=[]) == {
        "http://bad.test/": "allow"
    }


def test_query_matches_brute_force(spark, tables):
    expected = [
        (page.page_id, *expected_rule_match(page.url))
        for page in spark.read.parquet(f"{tables}/pages.parquet").collect()
    ]
    assert row_multiset(
        queries.redirect_url_filter(spark, tables).drop("alias_group")
    ) == row_multiset(expected)
