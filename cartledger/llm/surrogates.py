"""Pseudonymize text by replacing PII with realistic synthetic values (surrogates).

Each surrogate is derived from a secret key, the entity and an attempt number. First attempts rarely
collide, so only the collisions need to be resolved across the corpus and joined back to their
documents. That step stores and shuffles keyed digests, never the raw values.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Mapping
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartledger.llm.batches import prepare_workers
from cartledger.llm.corpus import KEY_BYTES, document_key, sanitize_text, store
from cartledger.llm.entities import (
    PII_PREFILTER_PATTERN,
    NAME_KINDS,
    Mention,
    detect_pii,
    format_surrogate,
    generate_surrogate,
)
from cartledger.operators.frames import union_by_name
from cartledger.operators.joins import broadcast_if_small

# After this many collisions a format is considered saturated, and each further attempt widens it.
_MAX_SAME_FORMAT_ATTEMPTS = 4
_MAX_ATTEMPTS = 64

_ENTITY_TYPE = pa.struct(
    {"entity": pa.string(), "kind": pa.string(), "shape": pa.string()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
_REWRITTEN_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


class SurrogateGenerator:
    """Generates deterministic surrogates from a secret key."""

    def __init__(self, key: str):
        self._key = hashlib.sha256(key.encode()).digest()

    def describe(self, mention: Mention) -> tuple[str, str, str]:
        """Return a mention's digest, kind and shape, the PII-free inputs to its surrogate."""
        shape = generate_surrogate(mention.kind, mention.value, itemgetter(0))
        return self.digest(mention.kind, mention.value), mention.kind, shape

    def digest(self, *parts: object) -> str:
        """Return a keyed hash of ``parts``."""
        message = "\n".join(map(str, parts)).encode()
        return hashlib.blake2b(message, key=self._key, digest_size=16).hexdigest()

    def draw(self, entity: str, kind: str, shape: str, attempt: int) -> str:
        """Generate an entity's candidate surrogate for the given attempt."""
        random_ints = (
            int(self.digest(entity, attempt, i), 16) for i in itertools.count()
        )
        extra_length = max(attempt - _MAX_SAME_FORMAT_ATTEMPTS + 1, 0)
        return generate_surrogate(
            kind,
            shape,
            lambda options: options[next(random_ints) % len(options)],
            extra_length,
        )

    def rewrite(
        self, text: str, mentions: list[Mention], attempts: Mapping[str, int]
    ) -> tuple:
        """Replace mentions with surrogates and return the new text and their spans in it."""
        parts, spans, read_pos, write_pos = [], [], 0, 0
        for mention in mentions:
            entity, kind, shape = self.describe(mention)
            value = self.draw(entity, kind, shape, attempts.get(entity, 0))
            surrogate = format_surrogate(kind, value, text[mention.start : mention.end])
            parts += text[read_pos : mention.start], surrogate
            start = write_pos + mention.start - read_pos
            read_pos = mention.end
            write_pos = start + len(surrogate)
            spans.append((start, write_pos, kind))
        return "".join(parts) + text[read_pos:], spans


def replace_personal_data(
    docs: DataFrame, key: str, spans: str | None = "spans"
) -> DataFrame:
    """Replace PII in each full ``text`` with surrogates and add their offsets as column ``spans``.

    A surrogate preserves the type, gender, script and format of the original and has valid check
    digits. All mentions of an entity in the corpus map to the same surrogate, regardless of spacing
    or case, and no two entities share one. A surrogate never equals a real value in the corpus,
    except that a name may map to another person's name. When entities collide on a value, the one
    with the smaller digest keeps it.

    Texts with no detected PII, including null and empty ones, are unchanged. Returns one row per
    input row, even for null or duplicate ids, and empty input gives empty output. Other columns are
    preserved; an existing column with the name given by ``spans`` is overwritten.
    """
    prepare_workers(docs.sparkSession)
    generator = SurrogateGenerator(key)

    @F.arrow_udf(from_arrow_type(pa.list_(_ENTITY_TYPE)))
    def extract_entities(texts: pa.Array) -> pa.Array:
        entities = [
            list(set(map(generator.describe, mentions)))
            for _, mentions in _detect_pii_batch(texts)
        ]
        return pa.array(entities, pa.list_(_ENTITY_TYPE))

    @F.arrow_udf(from_arrow_type(_REWRITTEN_TYPE))
    def rewrite_texts(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        results = [
            (
                generator.rewrite(text, mentions, dict(doc_attempts or ()))
                if mentions
                else (None, [])
            )
            for (text, mentions), doc_attempts in zip(
                _detect_pii_batch(texts), attempts.to_pylist()
            )
        ]
        return pa.array(results, _REWRITTEN_TYPE)

    text = sanitize_text(docs["text"])
    doc_entities = store(
        docs.select(
            document_key(docs).alias("document"), F.inline(extract_entities(text))
        )
    )
    retried = _resolve_collisions(doc_entities.drop("document").distinct(), generator)
    attempts = F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias(
        "attempts"
    )
    overrides = store(
        doc_entities.join(retried, "entity").groupBy("document").agg(attempts)
    )
    overrides = broadcast_if_small(overrides, KEY_BYTES * (1 + F.size("attempts")))

    result = rewrite_texts(text, overrides["attempts"])
    columns = {name: docs[f"`{name}`"] for name in docs.columns}
    columns["text"] = F.coalesce(result["text"], docs["text"])
    if spans:
        columns[spans] = result["spans"]
    joined = docs.join(overrides, document_key(docs) == overrides["document"], "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _detect_pii_batch(texts: pa.Array) -> Iterator[tuple[str, list[Mention]]]:
    """Yield each text with its mentions, blanking texts the prefilter rejects to skip decoding."""
    for text in pc.if_else(
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN), texts, ""
    ):
        decoded = text.as_py()
        yield decoded, detect_pii(decoded)


def _resolve_collisions(
    entities: DataFrame, generator: SurrogateGenerator
) -> DataFrame:
    """Return the final ``attempt`` for each ``entity`` whose first surrogate collided."""

    @F.arrow_udf("string")
    def hash_candidate(
        entity: pa.Array, kind: pa.Array, shape: pa.Array, attempt: pa.Array
    ) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (entity, kind, shape, attempt)))
        return pa.array(
            [generator.digest(row[1], generator.draw(*row)) for row in rows],
            pa.string(),
        )

    def build_claims(pending: DataFrame, attempt: int) -> DataFrame:
        with_attempt = pending.select(
            *_ENTITY_TYPE.names, F.lit(attempt).alias("attempt")
        )
        return store(
            with_attempt.withColumn("claim", hash_candidate(*with_attempt.columns))
        )

    all_claims = new_claims = build_claims(entities, 0)
    # Reserve real values by treating them as claimed before the first attempt.
    reserved = all_claims.where(~F.col("kind").isin(*NAME_KINDS))
    reserved = reserved.withColumns({"claim": F.col("entity"), "attempt": F.lit(-1)})
    priority = F.struct("attempt", "entity")
    for attempt in range(1, _MAX_ATTEMPTS):
        # Few entities need a retry, so shuffle only the claims they could collide with.
        claim_keys = broadcast_if_small(new_claims.select("claim"), KEY_BYTES)
        matching_claims = union_by_name(all_claims, reserved).join(
            claim_keys, "claim", "left_semi"
        )
        holders = matching_claims.groupBy("claim").agg(F.min(priority).alias("holder"))
        needs_retry = (priority != F.col("holder")) | (
            F.col("claim") == F.col("entity")
        )
        new_claims = build_claims(
            new_claims.join(holders, "claim").where(needs_retry), attempt
        )
        if new_claims.isEmpty():
            retried = all_claims.where(F.col("attempt") > 0)
            return retried.groupBy("entity").agg(F.max("attempt").alias("attempt"))
        all_claims = union_by_name(all_claims, new_claims)
    raise RuntimeError(
        "the corpus leaves too few unused values for distinct surrogates"
    )
