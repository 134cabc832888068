"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, mask PII, pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other tables. All stages except the last preserve the input schema, including extra columns. Every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.llm import queries
from cartledger.llm.decontamination import drop_contaminated
from cartledger.llm.jaccard import drop_near_duplicates
from cartledger.llm.surrogates import replace_personal_data
from cartledger.llm.toxicity import drop_toxic
from cartledger.sources.filesystem import TempFolder
from cartledger.sources.scratch import scratch_scope, shared_folder
from cartledger.sources.tables import write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on ``sf_dir``'s labels. Keep null and empty texts."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest id. Texts without words are kept."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Keep null and empty texts."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``. Rows with null text are unchanged."""
    masked_df = replace_personal_data(
        docs, queries.get_surrogate_key(spark), spans=None
    )
    return masked_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed training sequence pieces with their ids. Null or empty text is one token."""
    return queries.pack_for_training(docs)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("pii", with_surrogates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each intermediate result.

    The shared folder holds at most two intermediate results plus one stage's scratch data.
    """
    docs = queries.read(spark, sf_dir, "documents")
    previous_dir = None
    *intermediate_stages, (_, final_stage) = PIPELINE_STAGES
    for name, stage in intermediate_stages:
        output_dir = TempFolder(spark, shared_folder(spark), name)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), output_dir.path, "documents")
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return final_stage(spark, docs, sf_dir)
