"""Filter URLs using a small set of allow/block rules and an arbitrarily large blocklist."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.llm.corpus import ascii_lower, store

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches credentials, "www." and "m." prefixes, a trailing dot and default ports.
_HOST_STRIP_PATTERN = r"^(.*@)?((www|m)\.(?=.+\.))?|\.?(:80|:443)?$"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|msclkid|ref)(=|$)"
# A Bloom filter block is one cache line. A URL sets one bit in each of the block's 64-bit words.
_BLOCK_WORDS = 8


class Rule(NamedTuple):
    """A ``verdict`` for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
    most_filter_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` per page.

    The longest matching rule applies, and block rules win ties. If none matches, a page is blocked
    when its canonical URL equals that of a ``url`` in ``blocklist``, where the scheme is optional.

    Pages are prefiltered with a broadcast blocked Bloom filter of the blocklist. Only possible
    matches are shuffled for an exact hash join, where adaptive query execution handles skewed URLs.
    The filter is capped at ``most_filter_bytes``: a larger blocklist sends more false positives to
    the join but does not change the result.

    A URL that is null or has no ``://`` has an empty host and path, no canonical form, and is
    allowed. Returns exactly one row per input page row, even with duplicate rows or URLs on either
    side. Either input may be empty. Other columns are ignored.
    """
    url = F.trim("url")
    canonical = F.col("canonical_url")
    with_scheme = F.when(url.contains("://"), url).otherwise(
        F.concat(F.lit("://"), url)
    )
    blocked_urls = blocklist.select(canonical_url(with_scheme).alias("canonical_url"))
    blocked_urls = store(blocked_urls.distinct()).dropna()
    filter_bytes = min(blocked_urls.count() * bits_per_url / 8, most_filter_bytes)
    block, masks = _bloom_bits(
        canonical, max(math.ceil(filter_bytes / 8 / _BLOCK_WORDS), 1)
    )
    bloom = blocked_urls.groupBy(block.alias("block")).agg(
        F.array(*map(F.bit_or, masks)).alias("bits")
    )

    parsed = pages.select(
        "page_id",
        ascii_lower(_extract_url_part("url", 1)).alias("host"),
        _extract_url_part("url", 2).alias("path"),
        canonical_url("url").alias("canonical_url"),
    )
    all_bits_set = reduce(
        operator.and_,
        (F.col("bits")[i].bitwiseAND(mask) != 0 for i, mask in enumerate(masks)),
    )
    is_candidate = (
        (canonical.isNotNull() & all_bits_set).eqNullSafe(True).alias("possible")
    )
    with_bloom = parsed.withColumn("block", block).join(
        F.broadcast(bloom), "block", "left"
    )
    probed = store(with_bloom.select(*parsed.columns, is_candidate))
    exact_lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    checked_pages = (
        probed.filter("possible")
        .join(exact_lookup, "canonical_url", "left")
        .unionByName(probed.filter(~F.col("possible")), allowMissingColumns=True)
    )
    rule = _match_longest_rule(rules)
    is_listed = F.col("listed").isNotNull()
    return checked_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        canonical,
        is_listed.alias("listed"),
    )


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to a canonical form like ``example.org/a/b?x=1``, or null if it has no host.

    Removes the scheme, fragment, tracking parameters, dot segments and index pages, decodes percent
    escapes in the path, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        ascii_lower(_extract_url_part(url, 1)), _HOST_STRIP_PATTERN, ""
    )
    path = _extract_url_part(url, 2)
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    segments = F.aggregate(
        F.split(F.regexp_replace(decoded, r"/index\.(html?|php)$", ""), "/"),
        F.array().cast("array<string>"),
        lambda acc, segment: F.when(segment.isin("", "."), acc)
        .when(segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.array_append(acc, segment)),
    )
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat_ws("/", host, segments), query))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)


def _bloom_bits(key: Column, num_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's Bloom filter block index and its bit mask for each word of that block."""
    block_hash = F.xxhash64(key)
    bit_hash = F.xxhash64(block_hash)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(bit_hash, 6 * word).bitwiseAND(63) for word in range(_BLOCK_WORDS)
    )
    masks = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    return F.pmod(block_hash, F.lit(num_blocks)), masks


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r.host)
    )
    rule_matches = (
        F.when(
            dotted_host.endswith(f".{host.lower()}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
