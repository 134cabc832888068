"""Diagnostics for the category rules: overlaps, misclassifications and coverage gaps.

Popular products repeat, so names are counted first and each distinct name is matched only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartledger.functions.categories import RuleSet
from cartledger.functions.money import sum_counts, ratio
from cartledger.functions.parsing import prevent_filter_pushdown
from cartledger.operators.frames import add_row_number

TOP_TERMS = 100
_TERM_PATTERN = r"\p{L}{3,}"


def rule_coverage(lines: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Count each rule's matched, won and shadowed lines, and find the rule that shadows it most."""
    matching_rules = RuleSet.from_table(rule_table).matching_rules(
        F.col("product_name")
    )
    match_counts = (
        _name_counts(lines)
        .select("lines", prevent_filter_pushdown(matching_rules).alias("rules"))
        .select(
            "lines",
            F.explode("rules").alias("rule_no"),
            F.get("rules", 0).alias("winner"),
        )
        .groupBy("rule_no", "winner")
        .agg(F.sum("lines").alias("lines"))
    )
    count = F.col("lines")
    is_shadowed = F.col("winner") != F.col("rule_no")
    return (
        rule_table.join(match_counts, "rule_no", "left")
        .groupBy("rule_no", "category")
        .agg(
            sum_counts(count).alias("matched"),
            sum_counts(F.when(~is_shadowed, count)).alias("won"),
            sum_counts(F.when(is_shadowed, count)).alias("shadowed"),
            F.min_by("winner", F.when(is_shadowed, F.struct(-count, "winner"))).alias(
                "top_shadow_rule"
            ),
        )
    )


def rule_confusion_matrix(labels: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the distribution of rule-assigned categories for each manually labeled category."""
    pair_counts = (
        labels.dropna(subset=["product_name", "category"])
        .groupBy("product_name", F.col("category").alias("labeled_category"))
        .count()
        .groupBy(
            "labeled_category",
            rules.category(F.col("product_name")).alias("rule_category"),
        )
        .agg(F.sum("count").alias("labels"))
    )
    category_total = F.sum("labels").over(Window.partitionBy("labeled_category"))
    return pair_counts.withColumn(
        "share_pct", ratio(F.col("labels") * 100, category_total)
    )


def uncategorized_terms(
    lines: DataFrame, rules: RuleSet, top: int = TOP_TERMS
) -> DataFrame:
    """Return the terms that occur in the most unmatched lines, as candidates for new rules."""
    name = F.col("product_name")
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(name), F.lit(_TERM_PATTERN), 0)
    )
    # A filter would be pushed down below the aggregation and evaluate the rules on every line.
    unmatched_words = F.when(rules.winning_rule(name).isNull(), words)
    term_counts = (
        _name_counts(lines)
        .select(F.explode(unmatched_words).alias("term"), "lines")
        .groupBy("term")
        .agg(F.sum("lines").alias("line_count"), F.count("*").alias("name_count"))
    )
    order_by = [F.desc("line_count"), "term"]
    return add_row_number(term_counts.orderBy(*order_by).limit(top), [], order_by)


def _name_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_name").agg(F.count("*").alias("lines"))
