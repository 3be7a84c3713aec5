"""Test URL rules and their propagation to aliases, using synthetic pages."""

from __future__ import annotations

from collections import Counter
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tallydesk.llm import urls
from tallydesk.llm.queries import URL_RULES
from tallydesk.llm.url_filter import classify_pages, match_rules
from tests.llm.corpus import make_dataframe, uses_python_workers, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def make_canonical_html(url):
    return f'<head><link href="{url}" REL=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "x://B.Example.COM/en/1?q#f": (
            "b.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://É.net/FR/": ("É.net", "/FR/", None, "allow"),
        "http://a.org?to=http://a.net/es/": ("a.org", "", None, "allow"),
        f"http://{'a.' * 50_000}net/es/": (
            "a." * 50_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)]
    rows += [rows[2], (None, "http://net/fr/", "")]
    pages = with_clashing_columns(make_dataframe(spark, rows, PAGES_SCHEMA))
    result = classify_pages(pages, make_dataframe(spark, URL_RULES, RULES_SCHEMA))
    assert Counter(row[:5] for row in result.collect()) == Counter(
        (page_id, *expected[url]) for page_id, url, _ in rows
    )
    assert not uses_python_workers(result)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh = (
        "<META http-equiv='refresh' content='0; URL=../hop/0?utm_source=x#top'>"
    )
    pages = {
        "canonical link": (
            "http://a.org/1",
            make_canonical_html("https://bad.org/p"),
            "block",
        ),
        "chain of redirects": ("http://short.org/go/1", meta_refresh, "block"),
        "target of a blocked page": ("http://c.org/", "", "block"),
        "blocked page": ("http://bad.org/q", make_canonical_html("//C.org"), "block"),
        "mirror": ("https://m.a.org/1", None, "block"),
        "allowed alias": (
            "http://good.org/1",
            make_canonical_html("http://bad.org/p"),
            "allow",
        ),
        "commented out": (
            "http://d.org/",
            f"<!-- {make_canonical_html('http://bad.org/p')} -->",
            "allow",
        ),
        "other query": ("http://a.org/1?page=2", "", "allow"),
        "harmless cycle": ("http://e.org/1", make_canonical_html("/2"), "allow"),
        "no address": (None, make_canonical_html("http://bad.org/p"), "allow"),
    }
    redirects = [
        (f"http://short.org/hop/{n}", f"http://short.org/hop/{n + 1}")
        for n in range(12)
    ]
    redirects += [
        (redirects[-1][1], "http://bad.org/r"),
        ("http://e.org/2", "http://e.org/1"),
        (None, "x"),
    ]
    rows = [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(pages.values())
    ]
    result = classify_pages(
        make_dataframe(spark, rows, PAGES_SCHEMA),
        make_dataframe(
            spark,
            [("bad.org", None, "block"), ("Good.org", "/", "allow")],
            RULES_SCHEMA,
        ),
        make_dataframe(spark, redirects, "url string, target string"),
    )
    actual = dict(zip(pages, result.orderBy("page_id").collect()))
    assert {name: row.verdict for name, row in actual.items()} == {
        name: page[2] for name, page in pages.items()
    }
    assert actual["chain of redirects"].blocked_alias == "bad.org/r"
    assert actual["mirror"].alias_class == actual["allowed alias"].alias_class


def test_resolve_url_matches_urljoin(spark):
    links = "g ./g g/ /g //h/g ?y g?y#s . .. ../ ../g ../../../g /./g g/../h https://o/p".split()
    rows = [(base, link) for base in ("http://a/b/c/d?q", "http://a") for link in links]
    resolved = urls.resolve_url(F.col("base"), F.col("link"))
    result = (
        make_dataframe(spark, rows, "base string, link string")
        .select("*", resolved)
        .collect()
    )
    assert [row[2] for row in result] == [urljoin(*row[:2]) for row in result]


def test_ties_resolve_to_allow_and_unknown_verdicts_raise(spark):
    parsed_urls = make_dataframe(spark, [("a.org", "/x")], "host string, path string")
    tied_rules = make_dataframe(
        spark, [("a.org", "/", "block"), ("a.org", "/", "allow")] * 2, RULES_SCHEMA
    )
    assert [row.verdict for row in match_rules(parsed_urls, tied_rules).collect()] == [
        "allow"
    ]
    with pytest.raises(ValueError, match="1 rules"):
        match_rules(
            parsed_urls, make_dataframe(spark, [("a.org", "/", "deny")], RULES_SCHEMA)
        )


def test_empty_tables_return_no_rows(spark):
    assert classify_pages(
        make_dataframe(spark, [], PAGES_SCHEMA), make_dataframe(spark, [], RULES_SCHEMA)
    ).isEmpty()
