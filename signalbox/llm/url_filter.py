"""Allow or block pages by URL, using a small set of host and path rules and a blocklist of any size."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.bloom import BloomFilteredTable, BloomFilterConfig

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|\z)"


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host after the first ``://``, with ASCII letters lower-cased; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment; empty if absent."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, credentials, default ports, ``www.`` and ``m.``, empty and dot segments, index
    files, tracking parameters and the fragment. The path is percent-decoded and parameters are sorted.
    """
    url = F.trim(url)
    host = F.regexp_replace(
        url_host(url), r"^(.*@)?((www|m)\.(?=.+\..))?|\.?(:80|:443)?\z", ""
    )
    path = F.regexp_replace(url_path(url), r"/index\.(html?|php)\z", "")
    path = F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
    segments = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    resolved = F.aggregate(
        segments, F.array().cast("array<string>"), _resolve_path_segment
    )
    segments = F.when(path.contains(".."), resolved).otherwise(segments)
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
    )
    return F.concat(
        F.nullif(host, F.lit("")), F.lit("/"), F.array_join(segments, "/"), query
    )


def _resolve_path_segment(above: Column, segment: Column) -> Column:
    parent = F.slice(above, 1, F.greatest(F.size(above) - 1, F.lit(0)))
    return F.when(segment == "..", parent).otherwise(F.array_append(above, segment))


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=precedence, reverse=True)
    ]
    return F.coalesce(*rule_matches, F.lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    size: BloomFilterConfig = BloomFilterConfig(),
) -> DataFrame:
    """Assign each row of ``pages`` (``page_id``, ``url``) the verdict ``allow`` or ``block``.

    The longest matching rule wins, with ties going to the longer host and then to ``block``. If no
    rule matches, a page is blocked when its canonical URL equals that of a ``url`` in ``blocklist``.
    Only pages that pass the blocklist's Bloom filter are shuffled for the exact join.

    Returns ``page_id, host, path, rule, verdict, canonical_url, listed``, one row per input row,
    including duplicates. A null URL, or one without ``://``, has an empty host and path and is never
    listed. Null and duplicate blocklist entries have no effect, and an empty blocklist blocks
    nothing. URLs may be of any length. Other columns are ignored.
    """
    url = F.col("url")
    blocklist_keys = blocklist.select(canonical_url(url).alias("key")).distinct()
    parsed = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    is_listed = F.col("entry").isNotNull()
    verdict = F.coalesce(rule["verdict"], F.when(is_listed, "block").otherwise("allow"))
    joined = BloomFilteredTable(blocklist_keys, size).attach(
        parsed, F.col("canonical_url"), "entry"
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "canonical_url",
        is_listed.alias("listed"),
    )
