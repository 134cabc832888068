"""Rule-based classifier that maps product names to categories using ordered regex patterns."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.functions.parsing import null_to_empty

OTHER_CATEGORY = "Other"

# Rules are inlined into the query plan, so tables above this configurable limit are rejected.
MAX_RULES_SETTING = "spark.cartledger.maxRules"
DEFAULT_MAX_RULES = 2_000

# Java's built-in \b differs between JDK versions. {1,2} lets a lookbehind span a surrogate pair.
_WORD = r"[\p{L}\p{N}_]"
_BOUNDARY = rf"(?:(?<={_WORD}{{1,2}})(?!{_WORD})|(?<!{_WORD}{{1,2}})(?={_WORD}))"
# A literal prefix, possibly followed by word boundaries and optional letters, e.g. ``bean[s]?\b``.
_KEYWORD = re.compile(r"(?:\\b)?(?P<start>[\w '&/-]+)(?:(?:\\b|\[\w+\]\??)[\w '&/-]*)*")


class Classifier(Protocol):
    """Interface for categorizing products during a load, using rules or a trained model."""

    @property
    def categories(self) -> list[str]:
        """All categories the classifier can assign."""

    def categorize(self, products_df: DataFrame) -> DataFrame:
        """Add a ``category`` column derived from ``product_name``."""


class Rule(NamedTuple):
    """A regex searched for in the lowercased name. The lowest ``rule_no`` takes precedence."""

    rule_no: int
    category: str
    name_regex: str


class RuleSet:
    """Rules compiled into column expressions, so classification needs no join or shuffle."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = sorted(rules)

    @classmethod
    def from_table(cls, df: DataFrame) -> RuleSet:
        """Collect the rules from a DataFrame with a column for each ``Rule`` field."""
        limit = int(df.sparkSession.conf.get(MAX_RULES_SETTING, str(DEFAULT_MAX_RULES)))
        rows = df.select(*Rule._fields).take(limit + 1)
        if len(rows) > limit:
            raise ValueError(
                f"a rule table may hold at most {limit} rules; see {MAX_RULES_SETTING}"
            )
        return cls(Rule(*row) for row in rows)

    @property
    def categories(self) -> list[str]:
        """All categories the classifier can assign."""
        return sorted({OTHER_CATEGORY, *(rule.category for rule in self.rules)})

    def winning_rule(self, name: Column) -> Column:
        """Return the number of the first matching rule, or null if none matches."""
        return F.coalesce(*self._number_if_matched(name))

    def matching_rules(self, name: Column) -> Column:
        """Return the numbers of all matching rules in ascending order."""
        return F.array_except(
            F.array(*self._number_if_matched(name)), F.array(_null_rule_no())
        )

    def category_of_rule(self, rule_no: Column) -> Column:
        """Look up the category for a rule number, defaulting to ``Other``."""
        rule_numbers = F.lit([rule.rule_no for rule in self.rules]).cast(
            "array<bigint>"
        )
        categories = F.lit([rule.category for rule in self.rules]).cast("array<string>")
        category = F.try_element_at(
            F.map_from_arrays(rule_numbers, categories), rule_no
        )
        return F.coalesce(category, F.lit(OTHER_CATEGORY))

    def category(self, name: Column) -> Column:
        """Return the category for a product name."""
        return self.category_of_rule(self.winning_rule(name))

    def categorize(self, products_df: DataFrame) -> DataFrame:
        """Add a ``category`` column derived from ``product_name``."""
        return products_df.withColumn("category", self.category(F.col("product_name")))

    def _number_if_matched(self, name: Column) -> list[Column]:
        lowered = F.lower(null_to_empty(name))
        return [
            F.when(
                lowered.rlike(_to_java_pattern(rule.name_regex)),
                F.lit(rule.rule_no).cast("long"),
            )
            for rule in self.rules
        ] or [_null_rule_no()]


def _null_rule_no() -> Column:
    return F.lit(None).cast("long")


def _to_java_pattern(pattern: str) -> str:
    java_regex = re.sub(
        r"\\.", lambda match: _BOUNDARY if match[0] == r"\b" else match[0], pattern
    )
    return f"{_build_prefilter_lookahead(pattern)}(?:{java_regex})"


def _build_prefilter_lookahead(pattern: str) -> str:
    """Build a lookahead that matches the leading characters of a keyword alternation.

    Java tries every alternative at every position. Rejecting most positions with a single check
    makes classification, the most expensive step of a load, about four times as fast.
    """
    keywords = [_KEYWORD.fullmatch(alternative) for alternative in pattern.split("|")]
    if not all(keywords):
        return ""
    chars_by_pos = zip(*(keyword["start"][:3] for keyword in keywords))
    classes = (
        "".join(f"\\x{{{ord(c):x}}}" for c in sorted(set(chars)))
        for chars in chars_by_pos
    )
    return "(?=[" + "][".join(classes) + "])"
