"""Count the tokens in each document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.llm.batches import balanced_slices, prepare_workers
from cartledger.llm.corpus import sanitize_text
from cartledger.llm.tokenizer import Tokenizer


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, batch_bytes: int = 2**18
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, in one pass without a shuffle.

    Long texts are split at boundaries that no token spans, and the segments are encoded in batches
    of about ``batch_bytes`` each, regardless of skew in text size. Only the counts are returned to
    the JVM.

    Null and empty texts count as 0. Returns one row per input row, including duplicates, and empty
    input gives empty output. Other columns are preserved; existing output columns are overwritten.
    """
    prepare_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for part in balanced_slices(texts):
            counts[part] = broadcast_tokenizer.value.lengths(texts[part], batch_bytes)
        return pa.array(counts)

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(sanitize_text("text"))}
    )
