"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed character
n-grams. The SVM for two similar languages is trained on only those two, so it learns the features
that distinguish them.
"""

from __future__ import annotations

import math
import sys
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.llm.batches import prepare_workers
from cartledger.llm.corpus import sanitize_text, store
from cartledger.llm.training import sample_per_label

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "jv", "ms", "su", "tl"),
}

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_CHUNK_CHARS = 2**20
# Train on passages of several lengths so that the SVMs also handle very short texts.
_PASSAGE_CHARS = (16, 48, 160, 480)
_EPOCHS = 6
# Caps the broadcast model size at 256 MiB.
_MAX_SVMS = 1024


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of ``classes``, as a ``weights`` column. Positive margins select the first."""

    classes: Sequence[str]
    weights: np.ndarray

    def decide(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a 0-1 confidence based on its lowest margin."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = (values @ self.weights[indices]).tolist()
        class_margins = {name: [] for name in self.classes}
        for (first, second), margin in zip(combinations(self.classes, 2), margins):
            class_margins[first].append(margin)
            class_margins[second].append(-margin)
        best = max(
            class_margins,
            key=lambda name: (
                sum(m > 0 for m in class_margins[name]),
                sum(class_margins[name]),
            ),
        )
        return best, (1 + float(np.tanh(2 * min(class_margins[best])))) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, str, float]:
        """Return the family, language and confidence score for the whole text."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0
        vector = _vectorize(text)
        family, family_score = self.families.decide(*vector)
        language, language_score = self.languages[family].decide(*vector)
        return family, language, family_score * language_score


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    penalty: float = 1.0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``docs_per_language`` rows per language.

    Each SVM is fitted in its own task. Rows with no ID, no language or no letters are ignored.
    The model uses 256 KiB per SVM, regardless of corpus size.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample, _ = sample_per_label(docs, labels, docs_per_language)

    @F.arrow_udf("array<string>")
    def extract_passages(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_sample_passages(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    examples = store(
        sample.select("label", F.explode(extract_passages("text")).alias("passage"))
    )
    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    languages_by_family = defaultdict(list)
    for (language,) in sorted(examples.select("label").distinct().collect()):
        languages_by_family[family_by_language.get(language, language)].append(language)

    # One class-to-languages mapping per classifier, starting with the family classifier.
    class_maps = [
        languages_by_family,
        *({code: [code] for code in codes} for codes in languages_by_family.values()),
    ]
    svm_counts = [math.comb(len(classes), 2) for classes in class_maps]
    if sum(svm_counts) > _MAX_SVMS:
        raise ValueError(
            f"over {_MAX_SVMS} machines are needed; put more labels in families"
        )
    pairwise_labels = spark.createDataFrame(
        list(_assign_pairwise_labels(class_maps)),
        "vote int, duel int, label string, side int",
    )

    def fit_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("passage", "ascending"), ("side", "ascending")])
        weights = _fit_svm(
            table["passage"].to_pylist(), table["side"].to_numpy(), penalty
        )
        return table.select(["vote", "duel"])[:1].append_column(
            "weights", [[weights.tobytes()]]
        )

    examples_by_pair = examples.join(F.broadcast(pairwise_labels), "label").groupBy(
        "vote", "duel"
    )
    svms = examples_by_pair.applyInArrow(fit_pair, "vote int, duel int, weights binary")
    weights = [np.zeros((_NUM_FEATURES, count), np.float32) for count in svm_counts]
    for classifier_index, pair_index, weight_bytes in svms.collect():
        weights[classifier_index][:, pair_index] = np.frombuffer(
            weight_bytes, np.float32
        )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(list(classes), matrix)
        for classes, matrix in zip(class_maps, weights)
    )
    return LanguageModel(
        family_classifier, dict(zip(languages_by_family, language_classifiers))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and ``score`` from each row's full ``text``, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by summed margins, then by label order. Every row is scored,
    including duplicates, and empty input produces empty output. Existing columns are preserved
    unless they share a name with an output column, in which case they are overwritten.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = pa.struct(
        {"family": pa.string(), "lang_pred": pa.string(), "score": pa.float64()}
    )

    @F.arrow_udf("family string, lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.predict(text.as_py()) for text in texts], result_type
        )

    prediction = predict_language(sanitize_text("text"))
    return docs.withColumns({name: prediction[name] for name in result_type.names})


def _assign_pairwise_labels(
    class_maps: Sequence[Mapping[str, Sequence[str]]],
) -> Iterator[tuple[int, int, str, int]]:
    """Yield the binary target (+1 or -1) of each language in each classifier's class pairs."""
    for classifier_index, classes in enumerate(class_maps):
        for pair_index, class_pair in enumerate(combinations(classes.values(), 2)):
            for target, languages in zip((1, -1), class_pair):
                yield from (
                    (classifier_index, pair_index, language, target)
                    for language in languages
                )


def _sample_passages(text: str) -> list[str]:
    """Sample one passage of each length at a random offset, seeded by the text."""
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    starts = (rng.integers(max(len(text) - length, 0) + 1) for length in _PASSAGE_CHARS)
    passages = {
        text[start : start + length] for start, length in zip(starts, _PASSAGE_CHARS)
    }
    return sorted(passage for passage in passages if any(map(str.isalpha, passage)))


def _fit_svm(passages: list[str], targets: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    The penalty is scaled to give both classes equal weight.
    """
    vectors = [_vectorize(passage) for passage in passages]
    class_fractions = np.where(targets > 0, np.mean(targets > 0), np.mean(targets < 0))
    ridge_terms = (class_fractions / penalty).tolist()
    signs = targets.tolist()
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[i]
            gradient = (
                signs[i] * float(values @ weights[indices])
                - 1
                + ridge_terms[i] * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + ridge_terms[i])):
                duals[i] += step
                weights[indices] += step * signs[i] * values
    return weights


def _vectorize(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Encode a text as a sparse unit vector: square roots of hashed n-gram relative frequencies."""
    padded, counts = f" {text} ", 0
    for start in range(0, len(padded), _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS].encode("utf-32-le")
        letters = _letter_codes()[np.frombuffer(chunk, np.uint32)]
        # Collapse consecutive non-letter characters into a single space.
        letters = letters[np.append(True, (letters[1:] | letters[:-1]) > 0)]
        ngram_indices = []
        hashes = np.zeros(len(letters) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + letters[offset:] + np.uint32(1)) * np.uint32(
                0x9E3779B1
            )
            ngram_indices.append(hashes >> np.uint32(32 - _FEATURE_BITS))
        counts += np.bincount(np.concatenate(ngram_indices), minlength=_NUM_FEATURES)
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum(), dtype=np.float32)


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase and others to 0."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    # Only the first four Unicode planes contain letters.
    for code in range(4 * 2**16):
        if unicodedata.category(chr(code))[0] in "LM":
            codes[code] = ord(chr(code).lower()[0])
    return codes
