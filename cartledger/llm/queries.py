"""Entry points that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.llm.chats import format_chats
from cartledger.llm.decontamination import find_contamination
from cartledger.llm.jaccard import JaccardJoin
from cartledger.llm.language import identify_languages, train_language_model
from cartledger.llm.packing import pack_documents
from cartledger.llm.quality import evaluate_quality
from cartledger.llm.surrogates import replace_personal_data
from cartledger.llm.token_counts import count_tokens
from cartledger.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from cartledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from cartledger.llm.training import in_fold
from cartledger.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from cartledger.sources.tables import table_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Secret key for PII surrogates. Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.cartledger.surrogateSecret"

_log = logging.getLogger(__name__)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of documents ``held_out`` from training."""
    docs_df = read(spark, data_dir, "documents").withColumn("held_out", in_fold(4, 2))
    model = train_language_model(docs_df.filter(~F.col("held_out")))
    predictions_df = identify_languages(docs_df, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "family")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = evaluate_quality(read(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def token_counts(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    tokenizer = Tokenizer.read(resolve_vocabulary_path(COUNTING_VOCABULARY, vocab_dir))
    counts_df = count_tokens(read(spark, data_dir, "documents"), tokenizer)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with 20% of labels ``held_out`` from training."""
    scored_df = score_toxicity(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    n_hits = F.size("hits").alias("n_hits")
    return scored_df.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted", n_hits
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist_df: DataFrame
) -> DataFrame:
    """Check whether each page is allowed by ``URL_RULES``, falling back to the URL blocklist."""
    return filter_urls(read(spark, data_dir, "pages"), blocklist_df, URL_RULES)


def packed_pieces(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    return pack_for_training(read(spark, data_dir, "documents"), vocab_dir).drop(
        "token_ids"
    )


def chat_records(
    spark: SparkSession, data_dir: str, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Format conversations as canonical JSON, with tool calls linked and schema-validated."""
    return format_chats(read(spark, data_dir, "conversations"), tool_schemas)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by its smallest document id."""
    groups_df = JaccardJoin.of(read(spark, data_dir, "documents")).groups()
    return groups_df.select("doc_id", "n_shingles", "component_id", "class_id")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their spans."""
    pseudonymized_df = replace_personal_data(
        read(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id", "text", F.size("spans").alias("n_replaced"), "spans"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a digest of the matched item ids."""
    overlap_df = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet corpus table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels_df = read(spark, data_dir, "labels").filter(~in_fold(5, 0))
    return train_toxicity_model(read(spark, data_dir, "documents"), labels_df)


def pack_for_training(docs_df: DataFrame, vocab_dir: str | None = None) -> DataFrame:
    """Pack 2048-token sequences and return their pieces with ``token_ids`` and ``ids_crc32``."""
    tokenizer = Tokenizer.read(resolve_vocabulary_path(PACKING_VOCABULARY, vocab_dir))
    pieces_df = pack_documents(docs_df, tokenizer, END_OF_DOCUMENT)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(*pieces_df.columns[:3], checksum, *pieces_df.columns[3:])


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, logging a warning if it is unset.

    Without a key, anyone can verify a guess at a surrogate's original value.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        _log.warning(
            "set %s before you hand out texts with surrogates", SURROGATE_KEY_SETTING
        )
    return key
