"""Tests for longest-match URL rules and exact blocklist matching at any Bloom filter size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartledger.llm.queries import URL_RULES
from cartledger.llm.urls import Rule, canonical_url, filter_urls
from tests.llm.corpora import collect_row_counts
from tests.support import evaluate


def pages(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return df.withColumns(
        {name: F.lit("extra") for name in ("host", "block", "canonical_url")}
    )


def test_canonical_urls(spark):
    expected = {
        "HTTPS://user:pw@WWW.Example.ORG.:443/a//b/./c/../d/?b=2&utm_x=1&a=1#top": (
            "example.org/a/b/d?a=1&b=2"
        ),
        "http://m.example.org/../%41+b/index.html?ref=x": "example.org/A+b",
        "http://m.org:8080?q": "m.org:8080?q",
        "http://example.org/100%#a?b": "example.org/100%",
        "http:///path": None,
        "example.org": None,
        None: None,
    }
    assert evaluate(spark, canonical_url("url"), url=list(expected)) == list(
        expected.values()
    )


def test_rules_take_precedence_over_blocklist(spark):
    long_path = "/" + "a/" * 3_000
    expected = {
        "http://A.Example.COM/en/1?x#y": (
            "a.example.com",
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
        "http://listed.com/a": ("listed.com", "/a", "com/", "allow"),
        "http://listed.com": ("listed.com", "", None, "block"),
        "https://www.listed.org/a/#x": ("www.listed.org", "/a/", None, "block"),
        "x://net/es/\n?u=http://com/": ("net", "/es/\n", "net/es/", "block"),
        "://Ä.net/ES/": ("Ä.net", "/ES/", None, "allow"),
        "http://a.org" + long_path: ("a.org", long_path, None, "allow"),
        "listed.org/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = pages(
        spark, ["listed.com/a", "listed.com", "http://listed.org/a", "", None] * 2
    )
    verdicts_df = filter_urls(pages(spark, [*expected] * 2), blocklist, URL_RULES)
    assert collect_row_counts(
        verdicts_df, "host", "path", "rule", "verdict"
    ) == Counter([*expected.values()] * 2)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/x/")]
    verdicts_df = filter_urls(pages(spark, ["x://a.org/x/"]), pages(spark, []), rules)
    assert verdicts_df.first().rule == "org/x/"


@pytest.mark.parametrize("filter_bytes", [64, 2**20])
def test_bloom_filter_false_positives_are_not_blocked(spark, filter_bytes):
    urls = [f"http://example.org/{number}" for number in range(3000)]
    blocklist = pages(spark, urls[::3])
    verdicts_df = filter_urls(
        pages(spark, urls), blocklist, most_filter_bytes=filter_bytes
    )
    expected = Counter((i, "allow" if i % 3 else "block") for i in range(3000))
    assert collect_row_counts(verdicts_df, "page_id", "verdict") == expected


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), pages(spark, ["a.org"])).collect() == []
