"""Tests for URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from signalbox.llm.bloom import BloomFilteredTable, BloomFilterConfig
from signalbox.llm.jobs import URL_RULES
from signalbox.llm.url_filter import Rule, canonical_url, classify_urls
from tests.compare import assert_rows_equal
from tests.llm.corpus import table

PAGE_SCHEMA = "page_id long, url string"


def pages(spark, urls):
    return table(spark, enumerate(urls), PAGE_SCHEMA)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/de/" + "x/" * 100_000
    cases = {
        "https://A.Example.ORG/es/1?q#f": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x://É.com/DE/\n://b": ("É.com", "/DE/\n://b", None, "allow"),
        f"://com{long_path}": ("com", long_path, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, cases), pages(spark, [None, ""]), URL_RULES
    )
    expected = [(page_id, *case) for page_id, case in enumerate(cases.values())]
    assert_rows_equal(classified_df.drop("canonical_url", "listed"), expected)


def test_rules_override_blocklist_and_block_wins_ties(spark):
    urls = ["http://a.net/x", "http://b.net/x", "http://c.net/x"]
    rules = [
        Rule("allow", "a.net", "/"),
        Rule("allow", "c.net", "/"),
        Rule("block", "c.net", "/"),
    ]
    pages_df = table(
        spark, [*enumerate(urls), (1, urls[1]), (None, urls[1])], PAGE_SCHEMA
    )
    classified_df = classify_urls(pages_df, pages(spark, urls[:2] * 2), rules).select(
        "page_id", "verdict"
    )
    assert_rows_equal(
        classified_df,
        [(0, "allow"), (1, "block"), (1, "block"), (None, "block"), (2, "block")],
    )


def test_canonical_url_normalizes_url_variants(spark):
    cases = {
        " HTTPS://me@WWW.Site.example.:443//a/./b/../%63/index.html#top": "site.example/a/c",
        "http://m.site.example/a+b/?z=1&utm_source=x&&a=2&ref=y": "site.example/a+b?a=2&z=1",
        "http://m.example:8080/../100%": "m.example:8080/100%",
        "http://site.example": "site.example/",
        "site.example/a": None,
    }
    assert_rows_equal(
        pages(spark, cases).select("url", canonical_url(F.col("url"))), cases.items()
    )


@pytest.mark.parametrize("size", [BloomFilterConfig(), BloomFilterConfig(max_blocks=1)])
def test_exact_join_removes_false_positives(spark, size):
    pages_df = spark.range(5000).selectExpr(
        "id AS page_id", "concat('http://a.net/', id) AS url"
    )
    blocklist_df = spark.range(0, 9000, 7).selectExpr(
        "concat('https://www.a.net/', id, '/') AS url"
    )
    classified_df = classify_urls(pages_df, blocklist_df, size=size).select(
        "page_id", "verdict"
    )
    assert_rows_equal(
        classified_df, [(n, "allow" if n % 7 else "block") for n in range(5000)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_table = BloomFilteredTable(spark.range(20_000).toDF("key"))
    candidates_df, _ = bloom_table.probe(spark.range(120_000), F.col("id").cast("int"))
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert 0 < candidates_df.filter("id >= 20000").count() < 300


def test_handles_empty_tables(spark):
    empty_df = pages(spark, [])
    assert classify_urls(empty_df, empty_df).collect() == []
    assert (
        classify_urls(pages(spark, ["http://a.net/"]), empty_df).first().verdict
        == "allow"
    )
