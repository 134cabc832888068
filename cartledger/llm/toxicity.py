"""Score documents for toxicity based on lexicon matches and their context.

Labelled documents extend the lexicon to the languages they are written in. They also calibrate the
weight of each term's fuzzy matches, since some terms are one edit away from harmless words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartledger.llm.batches import balanced_slices, prepare_workers
from cartledger.llm.corpus import sanitize_text, store, extract_words
from cartledger.llm.lexicon import Hit, Lexicon, extract_normalized_words
from cartledger.llm.training import sample_per_label

THRESHOLD = 0.5

# Common English insults, included in the lexicon even without labels.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dickhead dumbass fucker "
    "idiot imbecile moron scumbag stupid".split()
)

# Prior weights of a match at edit distance 0, 1 or 2, for seed terms and learned terms.
_SEED_WEIGHTS = (0.95, 0.85, 0.7)
_LEARNED_WEIGHTS = (0.7, 0.5, 0.3)
# Without labels, a text is toxic if it has two ordinary hits, or one that targets a person.
_PRIOR_COEFFICIENTS = (-5.0, 4.0, 8.0)
_PRIOR_PRECISION = 0.5

# Minimums for learning a word or stem: share of toxic documents, toxic-to-clean frequency ratio,
# and a log-likelihood ratio too high to be reached by chance across a whole vocabulary.
_LEAST_SHARE = 0.005
_LEAST_RATIO = 20
_LEAST_SURPRISE = 12
_STEM_LENGTHS = (4, 5, 6, 7)
# Calibrated weights below this are set to zero, as those matches are mostly false positives.
_MIN_WEIGHT = 0.3

_HIT_TYPE = pa.struct(
    {
        "position": pa.int64(),
        "term": pa.string(),
        "edits": pa.int32(),
        "context": pa.float64(),
    }
)
_SCORED_TYPE = pa.struct({"score": pa.float64(), "hits": pa.list_(_HIT_TYPE)})
_TERM_MATCH_TYPE = pa.struct(
    {"term": pa.string(), "edits": pa.int32(), "context": pa.float64()}
)
_DOC_MATCHES_TYPE = pa.struct(
    {"n_words": pa.int64(), "uses": pa.list_(_TERM_MATCH_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, term weights by edit distance, and a logistic regression on the summed weights."""

    lexicon: Lexicon
    weights: Mapping[str, Sequence[float]]
    coefficients: Sequence[float]

    @classmethod
    def of_terms(cls, terms: Iterable[str] = SEED_TERMS) -> ToxicityModel:
        """Build a model from ``terms`` with prior weights, without needing labels."""
        weights = {term.lower(): _SEED_WEIGHTS for term in terms}
        return cls(Lexicon(weights), weights, _PRIOR_COEFFICIENTS)

    def score(self, n_words: int, hits: Iterable[Hit]) -> float:
        """Return the probability that a text with these hits is toxic."""
        evidence = sum(self.weights[hit.term][hit.edits] * hit.context for hit in hits)
        return float(
            _sigmoid(np.dot(self.coefficients, _build_features(evidence, n_words)))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    seed_terms: Iterable[str] = SEED_TERMS,
) -> ToxicityModel:
    """Train a model on at most ``rows_per_class`` documents from each class, toxic and clean.

    ``labels`` has columns ``doc_id`` and ``toxic``. Labels other than 0 and 1, and labels without a
    matching document, are ignored. If either class is missing, the model uses only the seed terms.
    """
    prepare_workers(docs.sparkSession)
    seed_model = ToxicityModel.of_terms(seed_terms)
    int_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample, label_counts = sample_per_label(
        docs, int_labels.where(F.col("label").isin(0, 1)), rows_per_class
    )
    sample = store(_deduplicate_by_minhash(sample))
    sample_sizes = dict(sample.groupBy("label").count().collect())
    if len(sample_sizes) < 2:
        return seed_model

    priors = (
        dict.fromkeys(
            _find_discriminative_words(sample, sample_sizes), _LEARNED_WEIGHTS
        )
        | seed_model.weights
    )
    lexicon = Lexicon(priors)

    @F.arrow_udf(from_arrow_type(_DOC_MATCHES_TYPE))
    def match_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            [(n, _aggregate_hits(hits)) for n, hits in lexicon.search(texts)],
            _DOC_MATCHES_TYPE,
        )

    matches = sample.select("label", match_terms("text").alias("found")).select(
        "label", "found.*"
    )
    sampling_weights = [label_counts[label] / sample_sizes[label] for label in (0, 1)]
    class_weights = [weight / min(sampling_weights) for weight in sampling_weights]
    return ToxicityModel(
        lexicon, *_calibrate(sorted(matches.collect()), priors, class_weights)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted`` and the lexicon ``hits``, using only each row's full ``text``.

    Runs in one pass without a shuffle. Null and empty texts get no hits and the minimum score; a
    score of exactly 0.5 counts as toxic. Returns one row per input row, including duplicates, and
    empty input gives empty output. Other columns are preserved; existing output columns are
    overwritten.
    """
    scored = _build_score_column(docs.sparkSession, model)
    predicted = (scored["score"] >= THRESHOLD).cast("int")
    return docs.withColumns(
        {"score": scored["score"], "predicted": predicted, "hits": scored["hits"]}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts as toxic, leaving all columns unchanged."""
    return docs.where(
        _build_score_column(docs.sparkSession, model)["score"] < THRESHOLD
    )


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(from_arrow_type(_SCORED_TYPE))
    def toxicity(texts: pa.Array) -> pa.Array:
        matches = broadcast_model.value.lexicon.search(texts)
        return pa.array(
            [(broadcast_model.value.score(n, hits), hits) for n, hits in matches],
            _SCORED_TYPE,
        )

    return toxicity(sanitize_text("text"))


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash sketch.

    Otherwise, duplicates of a toxic text would make all of its words look toxic.
    """
    hashes = F.transform(
        F.array_distinct(extract_words("text")), lambda word: F.xxhash64(word)
    )
    sketch = F.slice(F.sort_array(hashes), 1, 3).alias("sketch")
    return (
        sample.groupBy("label", sketch).agg(F.max("text").alias("text")).drop("sketch")
    )


def _find_discriminative_words(
    sample: DataFrame, sample_sizes: Mapping[int, int]
) -> list[str]:
    """Return the words that are frequent in toxic documents and rare in clean ones.

    Counts are also aggregated by stem, so that rare inflections can reach the thresholds together.
    """

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in balanced_slices(batch["text"]):
                counts = Counter(), Counter()
                for row in batch[part].to_pylist():
                    counts[row["label"]].update(
                        set(extract_normalized_words(row["text"]))
                    )
                vocab = list(counts[0].keys() | counts[1].keys())
                columns = [
                    pa.array([count[word] for word in vocab], pa.int64())
                    for count in counts
                ]
                yield pa.record_batch(
                    [pa.array(vocab, pa.string()), *columns], ["w", "c", "t"]
                )

    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "word string, clean long, toxic long"
    )
    totals = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    stems = (
        F.concat(F.left("word", F.lit(length)), F.lit("-")) for length in _STEM_LENGTHS
    )
    stem = F.explode(F.array_distinct(F.array("word", *stems)))
    by_word = store(partial_counts.groupBy("word").agg(*totals)).withColumn(
        "stem", stem
    )

    clean = F.col("clean")
    toxic = F.col("toxic")
    base_rate = sample_sizes[1] / (sample_sizes[0] + sample_sizes[1])
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / (clean + toxic) / expected), F.lit(0))
        for count, expected in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_discriminative = (
        toxic / sample_sizes[1] >= _LEAST_RATIO * clean / sample_sizes[0]
    )
    is_significant = (toxic >= _LEAST_SHARE * sample_sizes[1]) & (
        log_likelihood_ratio >= _LEAST_SURPRISE
    )
    toxic_stems = (
        by_word.groupBy("stem").agg(*totals).where(is_discriminative & is_significant)
    )
    toxic_words = by_word.where(toxic > clean).join(toxic_stems, "stem", "left_semi")
    return sorted(row.word for row in toxic_words.select("word").distinct().collect())


def _aggregate_hits(hits: Iterable[Hit]) -> list[tuple[str, int, float]]:
    contexts = defaultdict(float)
    for hit in hits:
        contexts[hit.term, hit.edits] += hit.context
    return [(*match, context) for match, context in contexts.items()]


def _calibrate(
    examples: Sequence[tuple],
    priors: Mapping[str, Sequence[float]],
    class_weights: Sequence[float],
) -> tuple[dict[str, list[float]], list[float]]:
    """Weight each (term, edit distance) by how often it indicates toxicity, then fit the model.

    The regression's features use leave-one-out weights, so each example is treated as unseen text.
    """
    match_counts = [Counter(), Counter()]
    for label, _, matches in examples:
        for term, edits, _ in matches:
            match_counts[label][term, edits] += 1
    labels = np.array([example[0] for example in examples])
    sample_weights = np.array(class_weights)[labels]
    base_rate = np.average(labels, weights=sample_weights)

    def estimate_weight(
        term: str, edits: int, held_out_label: int | None = None
    ) -> float:
        clean, toxic = (
            (match_counts[y][term, edits] - (y == held_out_label)) * class_weights[y]
            for y in (0, 1)
        )
        above_chance = toxic - clean * base_rate / (1 - base_rate)
        estimate = float(above_chance + priors[term][edits]) / (clean + toxic + 1)
        return estimate if estimate >= _MIN_WEIGHT else 0.0

    features = [
        _build_features(
            sum(
                estimate_weight(term, edits, label) * total
                for term, edits, total in matches
            ),
            n_words,
        )
        for label, n_words, matches in examples
    ]
    weights = {
        term: [estimate_weight(term, edits) for edits in range(3)] for term in priors
    }
    return weights, _fit_logistic(np.array(features), labels, sample_weights)


def _build_features(evidence: float, n_words: int) -> tuple[float, float, float]:
    """Return the intercept, log evidence, and evidence density smoothed for very short texts."""
    return 1.0, math.log1p(evidence), math.sqrt(evidence / (n_words + 20))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> list[float]:
    """Fit with bounded Newton steps and a Gaussian prior around the default coefficients."""
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (sample_weights * (probs - labels))
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)),
            gradient + _PRIOR_PRECISION * (coefficients - prior),
        )
        coefficients -= step / max(np.abs(step).max(), 1)
    return coefficients.tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
