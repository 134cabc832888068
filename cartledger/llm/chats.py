"""Format conversations for training, linking tool calls to their results."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartledger.llm.batches import prepare_workers
from cartledger.llm.corpus import KEY_BYTES, sanitize_text, store
from cartledger.llm.messages import CALL_START, parse_message
from cartledger.operators.frames import union_by_name
from cartledger.operators.joins import broadcast_if_small

_CALL_KEY = ["chat", "id"]
_STRING_LIST_TYPE = pa.list_(pa.string())
_MESSAGE_TYPE = pa.struct(
    {
        "json": pa.string(),
        "calls": _STRING_LIST_TYPE,
        "references": _STRING_LIST_TYPE,
        "answers": pa.string(),
        "problems": _STRING_LIST_TYPE,
    }
)


def format_chats(
    turns_df: DataFrame, tools: Mapping[str, Mapping], part_turns: int = 1024
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into canonical JSON records.

    ``tools`` maps each tool name to the JSON Schema of its arguments. A message's calls are sorted
    in dependency order, and their results are placed directly after it in the same order. Each
    record has ``messages`` (a JSON array), ``n_messages``, ``n_calls``, ``n_linked``, ``problems``
    and ``valid`` (true if there are no problems). Invalid messages are never dropped: a result
    keeps its position if its call is missing, ambiguous or not in an earlier turn.

    Links are resolved using IDs only. Text is never materialized: each message is shuffled once to
    build its record, and each result once more to join its call. The tradeoff is that tool calls
    and results are parsed twice.

    Each conversation produces one record per ``part_turns`` turn numbers, keyed by ``first_turn``,
    so no task has to hold an arbitrarily long conversation. If duplicate turn numbers make a part
    too large, it is split by turn and then into several records with a ``shard`` number.

    Null text is treated as empty, and a null role is written as null. Null IDs form one
    conversation, and null turns form a separate part. Duplicate rows are removed, and distinct
    messages within a turn are ordered by their JSON. Empty input produces empty output. Other
    columns are ignored.
    """
    prepare_workers(turns_df.sparkSession)

    @F.arrow_udf(from_arrow_type(_MESSAGE_TYPE))
    def parse_message_udf(roles: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(roles.to_pylist(), texts.to_pylist())
        return pa.array(
            [parse_message(role, text, tools) for role, text in pairs], _MESSAGE_TYPE
        )

    def parse_turns(df: DataFrame) -> DataFrame:
        parsed = parse_message_udf(
            F.make_valid_utf8("role"), sanitize_text("text")
        ).alias("parsed")
        # Wrap the ID in a struct to make the join key null-safe.
        keys = F.struct("conv_id").alias("chat"), F.col("turn").cast("long")
        return df.select(*keys, parsed).select("chat", "turn", "parsed.*")

    is_result = F.col("role").eqNullSafe("tool")
    uses_tools = is_result | F.col("text").contains(CALL_START).eqNullSafe(True)
    tool_turns_df = parse_turns(turns_df.where(uses_tools)).withColumn(
        "digest", F.xxhash64("json")
    )
    links_df = store(tool_turns_df.drop("json", "problems").distinct())
    index_df = store(_build_call_index(links_df))
    problems_df = store(_find_broken_links(links_df, index_df))

    answered_call_id = F.col("answers")
    positions_df = union_by_name(
        parse_turns(turns_df.where(~uses_tools)),
        links_df.where(answered_call_id.isNull()),
        _align_results_with_calls(
            links_df.where(answered_call_id.isNotNull()), index_df
        ),
        problems_df,
    )
    link_problems = _build_problems_column(
        answered_call_id, unlinked_result=F.col("step").isNull()
    )
    results_df = _align_results_with_calls(
        parse_turns(turns_df.where(is_result)), index_df
    )
    results_df = results_df.withColumn("problems", F.concat("problems", link_problems))
    messages_df = union_by_name(
        parse_turns(turns_df.where(~is_result)), results_df, problems_df
    )
    return _build_records(_assign_shards(messages_df, positions_df, part_turns))


def _build_call_index(links_df: DataFrame) -> DataFrame:
    """Return the position and result count of each tool call, keyed by chat and call ``id``."""
    calls = links_df.select("chat", "turn", F.posexplode("calls").alias("step", "id"))
    results = links_df.select(
        "chat", F.col("answers").alias("id"), F.col("turn").alias("answered")
    )
    return (
        union_by_name(calls, results.where(F.col("id").isNotNull()))
        .groupBy(*_CALL_KEY)
        .agg(
            F.count("step").alias("n_made"),
            F.min("turn").alias("made"),
            F.min("step").alias("step"),
            (F.count("*") - F.count("step")).alias("n_results"),
            F.max("answered").alias("last_answer"),
        )
        .where(F.col("n_made") > 0)
    )


def _align_results_with_calls(results_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Assign each result that follows its call the ``turn`` and ``step`` of that call."""
    turn, is_linked = F.col("turn"), _follows_call()
    keyed_df = results_df.withColumn("id", F.col("answers"))
    aligned_df = keyed_df.join(
        index_df.hint("shuffle_hash"), _CALL_KEY, "left"
    ).withColumns(
        {
            "turn": F.when(is_linked, F.col("made")).otherwise(turn),
            "step": F.when(is_linked, F.col("step")),
            "logged": F.when(is_linked, turn),
        }
    )
    return aligned_df.select(*results_df.columns, "step", "logged")


def _find_broken_links(links_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return ``problems`` for invalid references and calls, with the ``turn`` where each occurs."""
    call_id = F.col("id")
    references_df = links_df.select("chat", "turn", F.explode("references").alias("id"))
    ref_problems_df = references_df.join(
        index_df.hint("shuffle_hash"), _CALL_KEY, "left"
    ).select(
        "chat", "turn", _build_problems_column(call_id, bad_reference=~_follows_call())
    )
    call_problems = _build_problems_column(
        call_id,
        repeated_id=F.col("n_made") > 1,
        several_results=F.col("n_results") > 1,
        no_result=~(F.col("last_answer") > F.col("made")).eqNullSafe(True),
    )
    call_problems_df = index_df.select(
        "chat", F.col("made").alias("turn"), call_problems
    )
    return union_by_name(ref_problems_df, call_problems_df).where(
        F.size("problems") > 0
    )


def _follows_call() -> Column:
    return ((F.col("n_made") == 1) & (F.col("made") < F.col("turn"))).eqNullSafe(True)


def _build_problems_column(call_id: Column, **checks: Column) -> Column:
    labels = (
        F.when(cond, F.concat(F.lit(f"{name} "), call_id))
        for name, cond in checks.items()
    )
    return F.array_compact(F.array(*labels)).alias("problems")


def _assign_shards(
    messages_df: DataFrame, positions_df: DataFrame, part_turns: int
) -> DataFrame:
    """Add ``first_turn`` and ``shard``, which with the chat identify a record of bounded size.

    ``positions_df`` holds each message's chat and turn, and can be counted without parsing text.
    """
    turn = F.col("turn")
    part = F.struct((turn - F.pmod(turn, part_turns)).alias("first")).alias("part")
    sizes = positions_df.groupBy("chat", part).count()
    oversized = broadcast_if_small(
        store(sizes.where(F.col("count") > 2 * part_turns)), KEY_BYTES
    )
    num_shards = F.ceil(F.col("count") / part_turns)
    return (
        messages_df.select("*", part)
        .join(oversized, ["chat", "part"], "left")
        .withColumns(
            {
                "first_turn": F.when(
                    num_shards.isNull(), F.col("part.first")
                ).otherwise(turn),
                "shard": F.coalesce(
                    F.pmod(F.xxhash64("json", "problems"), num_shards), F.lit(0)
                ),
            }
        )
    )


def _build_records(messages_df: DataFrame) -> DataFrame:
    entry = F.struct(
        "turn", "step", "logged", "json", F.array_size("calls").alias("n_calls")
    )
    grouped_df = messages_df.groupBy("chat.conv_id", "first_turn", "shard").agg(
        F.sort_array(F.collect_set(F.when(F.col("json").isNotNull(), entry))).alias(
            "entries"
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
    )
    n_calls = F.aggregate(
        F.array_compact("entries.n_calls"), F.lit(0), lambda acc, x: acc + x
    )
    return grouped_df.select(
        "conv_id",
        "first_turn",
        "shard",
        F.concat(F.lit("["), F.array_join("entries.json", ","), F.lit("]")).alias(
            "messages"
        ),
        F.size("entries").alias("n_messages"),
        n_calls.alias("n_calls"),
        F.size(F.array_compact("entries.step")).alias("n_linked"),
        "problems",
        (F.size("problems") == 0).alias("valid"),
    )
