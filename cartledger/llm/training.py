"""Training data sampling and fold assignment for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.llm.corpus import sanitize_text, unit_hash

# More classes than this indicates that the wrong column was passed as the label.
_MAX_CLASSES = 10_000


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, deterministically across runs and engines."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> tuple[DataFrame, dict]:
    """Return up to ``max_per_label`` (``text``, ``label``) rows per label, and the label counts.

    ``labels`` has columns ``doc_id`` and ``label``; rows with a null in either are dropped.
    Sampling uses a hash of the id, so it does not depend on partitioning. Labels are downsampled
    before ranking so that a majority class does not overload a single task.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = dict(labels.groupBy("label").count().take(_MAX_CLASSES + 1))
    if len(counts) > _MAX_CLASSES:
        raise ValueError(f"the labels have more than {_MAX_CLASSES} classes")
    count_map = F.create_map(
        *(F.lit(part) for entry in counts.items() for part in entry)
    )
    if counts:
        labels = labels.filter(
            unit_hash("doc_id") * count_map[F.col("label")] < 2 * max_per_label + 100
        )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(unit_hash("doc_id"), "doc_id")
    )
    sampled_labels = labels.withColumn("rank", rank).filter(
        F.col("rank") <= max_per_label
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    matched = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    return matched.agg(F.max("text").alias("text")).select("text", "label"), counts
