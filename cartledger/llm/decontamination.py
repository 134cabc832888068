"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles at fixed offsets. A document contains the
window only if it contains every shingle, so a prefix of one shingle is sufficient under any
ordering. Ordering by ascending corpus frequency minimizes the number of candidate matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.llm.corpus import (
    ascii_lower,
    document_key,
    match_documents,
    sliding_windows,
    store,
    extract_words,
)
from cartledger.operators.frames import union_by_name
from cartledger.operators.joins import fits_broadcast, build_lookup_table

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ROW_BYTES = 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    min_overlap_percent: int = 5,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each row.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. Matching ignores ASCII case and punctuation. ``spans`` holds the half-open word ranges
    covered by matching windows. A document is contaminated if they cover at least
    ``min_overlap_percent`` of its words.

    Texts are scanned once, keeping only shingles that appear in the benchmark. The benchmark is
    broadcast if it is small enough; otherwise the joins shuffle, and adaptive query execution
    handles skew from passages shared by many documents.

    Null and empty texts have no words in either input. Each document row is evaluated on its own
    text, even if its ID is null or duplicated. Benchmark rows with the same ID count as one item;
    items with a null ID produce hits but are omitted from ``item_ids``. Either input may be empty.
    Other columns are ignored.
    """
    windows = store(
        _build_benchmark_windows(benchmark, window_words, shingle_words)
    ).filter(F.col("length") > 0)
    # The total size of all window shingles is an upper bound for every benchmark-side table.
    estimated_bytes = F.octet_length(
        F.array_join("shingles", "")
    ) + _ROW_BYTES * F.size("shingles")
    maybe_broadcast = (
        F.broadcast if fits_broadcast(windows, estimated_bytes) else lambda df: df
    )
    width = F.least("length", F.lit(shingle_words))
    widths = sorted(row[0] for row in windows.select(width).distinct().collect())

    benchmark_shingles = windows.select(F.explode("shingles").alias("shingle"))
    benchmark_shingles = maybe_broadcast(
        build_lookup_table(benchmark_shingles, ["shingle"], in_windows=F.count("*"))
    )
    scanned = store(
        _find_shingle_postings(docs, benchmark_shingles, widths or [shingle_words])
    )
    postings = scanned.filter(F.col("shingle").isNotNull())

    prefixes = maybe_broadcast(store(_select_rarest_shingles(windows, postings)))
    start = F.col("position") - F.col("offset")
    candidates = (
        postings.join(prefixes, "shingle")
        .filter(F.col("length") <= F.col("n_words"))
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select("document", start.alias("start"), "window", "length", "shingles")
    )
    occurrences = store(_verified(candidates, postings, shingle_words))
    window_items = maybe_broadcast(windows.select("window", "item_id"))
    matched_items = occurrences.join(window_items, "window").select(
        "document", "item_id"
    )

    span = F.when(F.col("start").isNotNull(), F.struct("start", "end"))
    word_counts = scanned.filter("opens").select("document", "n_words")
    by_document = union_by_name(
        word_counts, _merge_spans(occurrences), matched_items
    ).groupBy("document")
    n_hit = F.col("n_hit")
    return by_document.agg(
        F.count("n_words").cast("int").alias("rows"),
        F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum(F.col("end") - F.col("start")), F.lit(0)).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_list(span)).alias("spans"),
    ).select(
        F.explode(F.array_repeat("document.doc_id", "rows")).alias("doc_id"),
        "document",
        "n_words",
        n_hit,
        "item_ids",
        "spans",
        ((n_hit > 0) & (100 * n_hit >= min_overlap_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    contaminated = find_contamination(docs, benchmark, **options).filter("contaminated")
    return match_documents(docs, store(contaminated.select("document")), "left_anti")


def _normalized_words() -> Column:
    return extract_words(ascii_lower("text"), WORD_PATTERN).alias("words")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct windows as a ``window`` hash, ``length`` and ``shingles``."""
    words = F.col("words")
    items = benchmark.select("item_id", _normalized_words())
    n_windows = F.greatest(F.size(words) - window_words + 1, F.lit(1))
    windows = items.select(
        "item_id", F.inline(sliding_windows(words, window_words, n_windows))
    )
    windows = windows.select(
        "item_id", F.array_compact(F.array(*windows.columns[1:])).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
    )
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, shingle_words), " ")
    )
    return windows.distinct().select(
        "item_id",
        F.unhex(F.sha1(F.array_join(words, " "))).alias("window"),
        F.size(words).alias("length"),
        shingles.alias("shingles"),
    )


def _find_shingle_postings(
    docs: DataFrame, benchmark_shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Find the positions of ``benchmark_shingles`` in each document.

    A document's first row (``opens``) is kept even without a match, to preserve its word count.
    """
    words = F.col("words")
    doc_ngrams = docs.select(
        document_key(docs).alias("document"), _normalized_words()
    ).select(
        "document",
        F.size(words).alias("n_words"),
        sliding_windows(words, max(widths), F.size(words)).alias("runs"),
    )
    exploded_ngrams = F.posexplode_outer("runs").alias("position", "run")

    def build_shingle(width: int) -> Column:
        parts = [F.col(f"run.w{i}") for i in range(width)]
        return F.when(parts[-1].isNotNull(), F.concat_ws(" ", *parts))

    shingles_by_width = F.posexplode(F.array(*map(build_shingle, widths))).alias(
        "nth_width", "shingle"
    )
    is_first_row = (F.coalesce("position", F.lit(0)) == 0) & (F.col("nth_width") == 0)
    in_benchmark = F.col("in_windows").isNotNull()
    return (
        doc_ngrams.select("document", "n_words", exploded_ngrams)
        .select("document", "n_words", "position", shingles_by_width)
        .filter(is_first_row | F.col("shingle").isNotNull())
        .join(benchmark_shingles, "shingle", "left")
        .filter(is_first_row | in_benchmark)
        .select(
            "document",
            "n_words",
            "position",
            F.when(in_benchmark, F.col("shingle")).alias("shingle"),
            "in_windows",
            is_first_row.alias("opens"),
        )
    )


def _select_rarest_shingles(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the rarest ``shingle`` and ``offset`` of each window whose shingles are all in the corpus."""
    frequencies = build_lookup_table(
        postings, ["shingle"], uses=F.count("*"), in_windows=F.max("in_windows")
    )
    distinct_windows = windows.drop("item_id").distinct()
    window_shingles = distinct_windows.select(
        "*", F.posexplode("shingles").alias("offset", "shingle")
    )
    rarest = F.min(F.struct("uses", "in_windows", "shingle", "offset")).alias("rarest")
    return (
        window_shingles.join(frequencies, "shingle")
        .groupBy(*distinct_windows.columns)
        .agg(rarest, F.count("*").alias("present"))
        .filter(F.col("present") == F.size("shingles"))
        .select(*distinct_windows.columns, "rarest.shingle", "rarest.offset")
    )


def _verified(
    candidates: DataFrame, postings: DataFrame, shingle_words: int
) -> DataFrame:
    """Keep candidates whose window is fully covered by shingles at the expected positions."""
    last_offset = F.size("shingles") - 1
    offsets = F.array_union(
        F.sequence(F.lit(0), last_offset, F.lit(shingle_words)), F.array(last_offset)
    )
    candidate_keys = ["document", "window", "start", "length", "needed"]
    required_shingles = candidates.withColumns(
        {"needed": F.size(offsets), "offset": F.explode(offsets)}
    ).select(
        *candidate_keys,
        (F.col("start") + F.col("offset")).alias("position"),
        F.col("shingles")[F.col("offset")].alias("shingle"),
    )
    return (
        required_shingles.join(
            postings, ["document", "position", "shingle"], "left_semi"
        )
        .groupBy(*candidate_keys)
        .agg(F.size(F.collect_set("position")).alias("found"))
        .filter(F.col("found") == F.col("needed"))
        .select(
            "document",
            "window",
            "start",
            (F.col("start") + F.col("length")).alias("end"),
        )
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("apart", F.col("start") > max_previous_end)
        .withColumn("span", F.count_if("apart").over(window_spec))
        .groupBy("document", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )
