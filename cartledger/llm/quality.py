"""Flag documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.llm.corpus import bind_once, sliding_windows, store, extract_words
from cartledger.llm.mcd import McdEstimator, chi_square_quantile
from cartledger.operators.joins import fits_broadcast

# Minimum standard deviation of each transformed feature, based on ordinary prose.
FEATURE_FLOORS = {
    "length": 1.5,
    "word_length": 0.08,
    "symbols": 0.03,
    "capitals": 0.06,
    "repeated_lines": 0.12,
    "repeated_words": 0.12,
}

_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20
_REPEAT_WINDOW = 5


def evaluate_quality(
    docs_df: DataFrame,
    confidence: float = 0.999_999,
    min_stratum_size: int = 50,
    estimator: McdEstimator = McdEstimator(FEATURE_FLOORS),
) -> DataFrame:
    """Return the ``compute_text_statistics`` columns with a robust ``distance`` and ``kept`` flag.

    Documents that fail the base rules get a null distance and are excluded from fitting. The rest
    are kept if their Mahalanobis distance from the minimum covariance determinant fit for their
    language and source is at or below the ``confidence`` quantile. The default is high because
    prose has heavier tails than a Gaussian. A source with fewer than ``min_stratum_size`` valid
    documents falls back to its language, and a language below that size to the whole corpus. Texts
    are scanned once; fitting runs on the materialized statistics.

    A null text has no words, and a null language or source is treated as a regular value. Every row
    is returned and counted, including duplicates. Empty input produces empty output. Other columns
    are ignored.
    """
    stats_df = store(compute_text_statistics(docs_df))
    valid_df = stats_df.filter(~F.col("base_failed")).withColumns(_build_features())
    counts_df = valid_df.groupBy("lang", "source").count()
    strata_df = store(_choose_strata(counts_df, min_stratum_size))
    # There is at most one fit per (language, source) pair, which bounds the broadcast size.
    row_bytes = estimator.fit_bytes + 2 * F.octet_length(F.to_json("own"))
    join_hint = F.broadcast if fits_broadcast(strata_df, row_bytes) else lambda df: df

    exploded_df = valid_df.select(
        F.explode(F.array(*_candidate_strata())).alias("stratum"), *FEATURE_FLOORS
    )
    training_df = exploded_df.join(
        join_hint(strata_df.select("stratum")), "stratum", "left_semi"
    )
    fits_df = strata_df.join(
        join_hint(estimator.fit(training_df, join_hint)), "stratum"
    )
    distance = F.sqrt(F.abs(estimator.squared_distance())).alias("distance")
    joined_df = valid_df.join(
        join_hint(fits_df), _candidate_strata()[0] == fits_df["own"]
    )
    max_distance = chi_square_quantile(confidence, len(estimator.floors)) ** 0.5
    return (
        joined_df.select(*stats_df.columns, distance)
        .unionByName(stats_df.filter("base_failed"), allowMissingColumns=True)
        .withColumn("kept", F.coalesce(F.col("distance") <= max_distance, F.lit(False)))
    )


def compute_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Compute counts over each document's full ``text``, splitting words on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a 5-gram that occurs more than once. ``base_failed`` flags documents with fewer
    than ten words or more than 20% repeated words.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    parsed_df = docs_df.select(
        "doc_id",
        "lang",
        "source",
        extract_words("text").alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
    }
    stats_df = parsed_df.select(
        "doc_id",
        "lang",
        "source",
        *(expr.cast("long").alias(name) for name, expr in counts.items()),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > _MAX_REPEATED_PERCENT * n_words
    return stats_df.withColumn("base_failed", (n_words < _MIN_WORDS) | is_repetitive)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent."""
    ngram_count = F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    # Use flat structs because Spark is many times slower at comparing nested ones.
    ngrams = sliding_windows(
        words,
        _REPEAT_WINDOW,
        ngram_count,
        F.sequence(F.lit(1), ngram_count).alias("start"),
    )

    def are_equal(pair: Column) -> Column:
        reversed_indices = reversed(range(_REPEAT_WINDOW))
        return reduce(
            operator.and_,
            (pair.one[f"w{i}"] == pair.next[f"w{i}"] for i in reversed_indices),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        next_ngrams = F.slice(sorted_ngrams, 2, F.size(sorted_ngrams))
        adjacent_pairs = F.arrays_zip(
            sorted_ngrams.alias("one"), next_ngrams.alias("next")
        )
        duplicate_pairs = F.filter(adjacent_pairs, are_equal)
        starts = F.transform(
            duplicate_pairs, lambda pair: F.array(pair.one.start, pair.next.start)
        )
        return F.sort_array(F.flatten(starts))

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(_REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_non_overlapping), F.lit(0), lambda acc, x: acc + x
        )

    return bind_once(
        bind_once(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )


def _build_features() -> dict[str, Column]:
    """Build approximately normal features by taking logs of sizes and square roots of rates."""
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    return {
        "length": F.log(n_words),
        "word_length": F.log(F.try_divide(word_chars, n_words)),
        "symbols": F.sqrt(F.try_divide("n_symbols", word_chars)),
        "capitals": F.sqrt(F.try_divide("n_capitals", word_chars)),
        "repeated_lines": F.sqrt(F.try_divide("n_dup_lines", "n_lines")),
        "repeated_words": F.sqrt(F.try_divide("n_repeat_words", n_words)),
    }


def _candidate_strata() -> list[Column]:
    """Return stratum keys from finest to coarsest: (language, source), language, whole corpus."""
    keys = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    return [F.slice(keys, 1, depth) for depth in (2, 1, 0)]


def _choose_strata(counts_df: DataFrame, min_stratum_size: int) -> DataFrame:
    """Map each (language, source) key, ``own``, to the finest ``stratum`` with enough rows."""
    source_key, lang_key, corpus_key = _candidate_strata()
    lang_counts_df = counts_df.groupBy(lang_key.alias("language")).agg(
        F.sum("count").alias("in_language")
    )
    stratum = (
        F.when(F.col("count") >= min_stratum_size, source_key)
        .when(F.col("in_language") >= min_stratum_size, lang_key)
        .otherwise(corpus_key)
    )
    joined_df = counts_df.withColumn("language", lang_key).join(
        lang_counts_df, "language"
    )
    return joined_df.select(source_key.alias("own"), stratum.alias("stratum"))
