"""URL rules and unwanted terms, case by case."""

import pytest

from shelfwise.llm.url_filter import Rule, filter_urls, split_url

RULES = [Rule.parse("block", "net/"), Rule.parse("allow", "example.net/en/"), Rule.parse("block", "shop.org/a")]


@pytest.mark.parametrize(
    ("url", "host", "path"),
    [
        ("https://Www.Example.NET/En/1?x=/y#z", "www.example.net", "/En/1"),
        ("http://a.net?q=1", "a.net", ""),
        ("http://a.net#top", "a.net", ""),
        ("http://É.net/É", "É.net", "/É"),
        ("x://a/b://c", "a", "/b://c"),
        ("no scheme/at all", "", ""),
        ("://", "", ""),
        ("", "", ""),
        (None, "", ""),
    ],
)
def test_split_url(url, host, path):
    assert split_url(url) == (host, path)


def test_verdicts(spark):
    cases = {
        "http://a.net/x": ("net/", "block"),
        "http://a.net": (None, "allow"),  # its path doesn't start with the rule's
        "http://example.net/en/x": ("example.net/en/", "allow"),
        "http://m.example.net/en/casino": ("example.net/en/", "allow"),  # the rule decides, not the terms
        "http://m.example.net/fr/x": ("net/", "block"),
        "http://notexample.org/": (None, "allow"),
        "http://shop.org/abc": ("shop.org/a", "block"),
        "http://a.org/casino": (None, "block"),
        "http://a.org/occasional/casinos": (None, "allow"),  # letters touch the term
        "http://cheap-pills.org/": (None, "block"),
        "http://cheap-cheap.org/": (None, "allow"),  # one soft term, twice
        "http://a.org/c%61sino": (None, "block"),
        "http://a.org/x?q=casino": (None, "block"),
        "http://a.org?q=c%61sino+royal": (None, "block"),
        "http://a.org/x#casino": (None, "block"),
        "http://a.org/x?q=casinos": (None, "allow"),
        "http://a.org/x?click=1&track=2": (None, "allow"),  # soft terms are common names of parameters
        "http://example.net/en/x?q=casino": ("example.net/en/", "allow"),
        None: (None, "allow"),
    }
    rows = [(k, url, "kept out") for k, url in enumerate(cases)] * 2 + [(None, "http://a.org/", "x")]
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), RULES).collect()
    assert len(got) == len(rows)
    urls = dict(enumerate(cases))
    assert all((r.rule, r.verdict) == cases[urls[r.id]] for r in got if r.id is not None)


def test_empty_table_and_no_terms(spark):
    pages = spark.createDataFrame([(1, "http://casino.org/")], "page_id long, url string")
    assert filter_urls(pages.limit(0)).collect() == []
    assert filter_urls(pages, strict_terms=(), soft_terms=()).first().verdict == "allow"
