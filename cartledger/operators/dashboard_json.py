"""Encode and decode the compact JSON used by an account's dashboard.

A document lists ``items`` as ``[order_key, date, hour, total, category, payment, shipping]`` and
``refunds`` as ``[order_key, amount, reason]``. Category, payment and reason are dictionary-encoded
as indexes into ``catNames``, ``payNames`` and ``reasonNames``, ordered by first occurrence.

Most accounts fit in one document. A longer history is split into numbered parts, each of which
continues all five lists: it holds the names that first occur in it, and ``start`` gives the offset
of each list. Concatenating the lists of all parts reconstructs the full document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.functions.money import MONEY
from cartledger.functions.parsing import null_to_empty
from cartledger.operators.frames import union_by_name
from cartledger.operators.numbering import number_rows
from cartledger.operators.skew import HotKeys
from cartledger.sources.scratch import release_materialized, materialize

# Maximum number of entries in any list of a document.
PART_ROWS = 20_000

DOCUMENT_SCHEMA = """
    account_id bigint, part bigint,
    start struct<items: bigint, refunds: bigint, catNames: int, payNames: int, reasonNames: int>,
    catNames array<string>, payNames array<string>, reasonNames array<string>,
    items array<array<string>>, refunds array<array<string>>, split boolean
"""

# Items and refunds are handled together as entries, whose ``name`` is the category or the reason.
ITEM, REFUND = "item", "refund"
_ROW_LISTS = {"items": ITEM, "refunds": REFUND}
_NAME_LISTS = {
    "catNames": ("items", "name"),
    "payNames": ("items", "payment"),
    "reasonNames": ("refunds", "name"),
}
_INDEX_COLUMNS = {"name": "name_idx", "payment": "pay_idx"}
_LIST_KEY = ("account_id", "kind")
_LIST_ORDER = ("local_date", "row_id")
_DECODED_COLUMNS = (
    *_LIST_KEY,
    "seq",
    "order_key",
    "amount",
    "name_idx",
    "name",
    "local_date",
    "local_hour",
    "pay_idx",
    "payment",
    "shipping_charge",
)


def encode(
    items: DataFrame,
    refunds: DataFrame,
    meta: Mapping[str, str],
    rows_per_part: int = PART_ROWS,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Encode items and refunds as one row per document; ``split`` flags multi-part accounts.

    ``row_counts`` optionally provides precomputed ``items`` and ``refunds`` counts per account.
    """
    entries = _build_entries(items, refunds)
    if row_counts is None:
        list_lengths = entries.groupBy(*_LIST_KEY).count()
    else:
        list_lengths = row_counts.unpivot(
            "account_id", list(_ROW_LISTS), "kind", "count"
        )
    large_accounts = materialize(
        list_lengths.filter(F.col("count") > rows_per_part).drop("kind")
    )
    min_id, max_id = large_accounts.agg(
        F.min("account_id"), F.max("account_id")
    ).first()
    if min_id is None:
        documents = _build_unsplit_documents(entries)
    else:
        hot_keys = HotKeys.among(large_accounts, ["account_id"], size=F.col("count"))
        # Unlike the join, this range filter is pushed down to the scan of files sorted by account.
        candidates = entries.filter(F.col("account_id").between(min_id, max_id))
        # Materialize, or the range sort used for numbering would rescan all entries for its sample.
        large_account_entries = materialize(
            hot_keys.join_stored(candidates, large_accounts, "left_semi")
        )
        documents = union_by_name(
            _build_unsplit_documents(
                hot_keys.join_stored(entries, large_accounts, "left_anti")
            ),
            _build_split_documents(large_account_entries, hot_keys, rows_per_part),
        )
        release_materialized(large_account_entries)
    return documents.select(
        "account_id",
        "part",
        "start",
        F.struct(*(F.lit(value).alias(field) for field, value in meta.items())).alias(
            "meta"
        ),
        *_NAME_LISTS,
        *_ROW_LISTS,
        F.array().cast("array<date>").alias("cancelledDates"),
        "split",
    )


def decode_self_contained_documents(documents: DataFrame) -> DataFrame:
    """Decode documents with complete dictionaries into one row per item or refund."""
    names = F.when(F.col("kind") == ITEM, F.col("catNames")).otherwise(
        F.col("reasonNames")
    )
    decoded = {
        "name": F.get(names, "name_idx"),
        "payment": F.get("payNames", "pay_idx"),
    }
    return _parse_documents(documents).withColumns(decoded).select(*_DECODED_COLUMNS)


def decode_split_documents(documents: DataFrame) -> DataFrame:
    """Decode split documents into one row per item or refund, resolving names across parts."""

    def dictionary_struct(field: str) -> Column:
        list_col, value_col = _NAME_LISTS[field]
        key_cols = F.lit(_ROW_LISTS[list_col]).alias("kind"), F.lit(value_col).alias(
            "column"
        )
        return F.struct(
            *key_cols, F.col("start")[field].alias("first"), F.col(field).alias("list")
        )

    name_lists = documents.select(
        "account_id", F.inline(F.array(*map(dictionary_struct, _NAME_LISTS)))
    )
    exploded = name_lists.select(
        *_LIST_KEY, "column", "first", F.posexplode("list").alias("place", "text")
    )
    index = (F.col("first") + F.col("place")).alias("index")
    dictionaries = materialize(exploded.select(*_LIST_KEY, "column", "text", index))
    hot_keys = HotKeys.find(
        documents, ["account_id"], fan_out=PART_ROWS, store_sample=True
    )
    entries = _parse_documents(documents).drop(*_NAME_LISTS)
    for value_col in _INDEX_COLUMNS:
        dictionary = _select_dictionary(dictionaries, value_col)
        extra_join_keys = ["kind", _INDEX_COLUMNS[value_col]]
        entries = hot_keys.join_stored(
            entries,
            dictionary,
            "left",
            extra_join_keys,
            _dictionary_entry_bytes(value_col),
        )
    return entries.select(*_DECODED_COLUMNS)


def _select_dictionary(dictionaries: DataFrame, value_col: str) -> DataFrame:
    """Select one column's dictionary, renaming ``text`` and ``index`` to match the entries."""
    dictionary = dictionaries.filter(F.col("column") == value_col).drop("column")
    return dictionary.withColumnsRenamed(
        {"text": value_col, "index": _INDEX_COLUMNS[value_col]}
    )


def _dictionary_entry_bytes(value_col: str) -> Column:
    """Estimate a broadcast dictionary entry's size; the value is stored in both key and row."""
    return 2 * F.octet_length(null_to_empty(value_col)) + 128


def _build_entries(items: DataFrame, refunds: DataFrame) -> DataFrame:
    return union_by_name(
        items.select(
            "account_id",
            F.lit(ITEM).alias("kind"),
            F.col("item_id").alias("row_id"),
            "order_key",
            F.col("total").alias("amount"),
            F.col("category").alias("name"),
            "payment",
            "local_date",
            "local_hour",
            "shipping_charge",
        ),
        refunds.select(
            "account_id",
            F.lit(REFUND).alias("kind"),
            F.col("refund_id").alias("row_id"),
            "order_key",
            "amount",
            F.col("reason").alias("name"),
            F.lit("").alias("payment"),
        ),
    )


def _build_unsplit_documents(entries: DataFrame) -> DataFrame:
    """Collect each account's entries into one document and build its dictionaries from arrays."""

    def lookup_index(entry: Column, field: str) -> Column:
        return F.array_position(field, entry[_NAME_LISTS[field][1]]) - 1

    columns = {
        "part": F.lit(0),
        "split": F.lit(False),
        "start": F.struct(
            *(F.lit(0).alias(field) for field in (*_ROW_LISTS, *_NAME_LISTS))
        ),
    }
    for field, (list_col, value_col) in _NAME_LISTS.items():
        columns[field] = F.array_distinct(F.col(list_col)[value_col])
    documents = _collect_entries(entries, ["account_id"], _LIST_ORDER)
    return _encode_entries(documents.withColumns(columns), lookup_index)


def _build_split_documents(
    entries: DataFrame, hot_keys: HotKeys, rows_per_part: int
) -> DataFrame:
    """Number entries and dictionary values across tasks, then split them into document parts."""
    indexed = numbered = number_rows(entries, "seq", _LIST_ORDER, within=_LIST_KEY)
    unpivoted = numbered.unpivot(
        [*_LIST_KEY, "seq"], list(_INDEX_COLUMNS), "column", "text"
    )
    first_seen = unpivoted.groupBy(*_LIST_KEY, "column", "text").agg(
        F.min("seq").alias("first_seq")
    )
    ranked = number_rows(
        first_seen, "index", ["first_seq"], within=[*_LIST_KEY, "column"]
    )
    dictionaries = materialize(ranked.withColumn("index", F.col("index").cast("int")))
    for value_col, index_col in _INDEX_COLUMNS.items():
        dictionary = _select_dictionary(dictionaries, value_col)
        new_value = F.when(
            F.col("seq") == F.col("first_seq"), F.struct(value_col, index_col)
        )
        indexed = hot_keys.join_stored(
            indexed,
            dictionary,
            "inner",
            ["kind", value_col],
            _dictionary_entry_bytes(value_col),
        )
        indexed = indexed.withColumn(f"new_{value_col}", new_value).drop("first_seq")

    parts = indexed.withColumn("part", F.floor(F.col("seq") / rows_per_part))
    columns = {"split": F.lit(True)}
    offsets = [(F.col("part") * rows_per_part).alias(field) for field in _ROW_LISTS]
    for field, (list_col, value_col) in _NAME_LISTS.items():
        new_values = F.array_compact(F.col(list_col)[f"new_{value_col}"])
        columns[field] = new_values[value_col]
        offsets.append(F.array_min(new_values[_INDEX_COLUMNS[value_col]]).alias(field))
    columns["start"] = F.struct(*offsets)
    documents = _collect_entries(parts, ["account_id", "part"], ["seq"]).withColumns(
        columns
    )
    return _encode_entries(
        documents, lambda entry, field: entry[_INDEX_COLUMNS[_NAME_LISTS[field][1]]]
    )


def _collect_entries(
    entries: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Group entries into one row per document, with sorted ``items`` and ``refunds`` arrays.

    Structs are built before the shuffle to use codegen; inside the aggregate they would be
    evaluated in interpreted mode.
    """
    payload_cols = [
        name for name in entries.columns if name not in (*group_by, *order_by, "kind")
    ]
    entry = F.struct(*order_by, *payload_cols)
    entry_cols = [
        F.when(F.col("kind") == kind, entry).alias(list_col)
        for list_col, kind in _ROW_LISTS.items()
    ]
    agg_exprs = [
        F.sort_array(F.collect_list(list_col)).alias(list_col)
        for list_col in _ROW_LISTS
    ]
    return (
        entries.select(*group_by, *entry_cols)
        .repartition(*group_by)
        .groupBy(*group_by)
        .agg(*agg_exprs)
    )


def _encode_entries(
    documents: DataFrame, lookup_index: Callable[[Column, str], Column]
) -> DataFrame:
    """Encode entries as JSON arrays. ``lookup_index`` returns an entry's index in a dictionary."""

    def encode_item(entry: Column) -> Column:
        purchase_fields = [
            entry[name] for name in ("order_key", "local_date", "local_hour", "amount")
        ]
        indexes = lookup_index(entry, "catNames"), lookup_index(entry, "payNames")
        return _mixed_type_array(*purchase_fields, *indexes, entry["shipping_charge"])

    def encode_refund(entry: Column) -> Column:
        return _mixed_type_array(
            entry["order_key"], entry["amount"], lookup_index(entry, "reasonNames")
        )

    return documents.withColumns(
        {
            "items": F.transform("items", encode_item),
            "refunds": F.transform("refunds", encode_refund),
        }
    )


def _mixed_type_array(*values: Column) -> Column:
    """Build an array of variants, so that each value keeps its type in JSON."""
    return F.array(*(value.cast("variant") for value in values))


def _parse_documents(documents: DataFrame) -> DataFrame:
    """Explode documents into typed entry rows, keeping each document's dictionaries."""
    position = F.col("place")
    item_count = F.col("item_count")
    offsets = F.col("start")
    is_item = position < item_count

    def get_field(item_index: int, refund_index: int | None = None) -> Column:
        return F.get("entry", F.when(is_item, item_index).otherwise(refund_index))

    entries = documents.withColumn("item_count", F.size("items")).select(
        "*", F.posexplode(F.concat("items", "refunds")).alias("place", "entry")
    )
    seq = F.when(is_item, offsets["items"] + position).otherwise(
        offsets["refunds"] + position - item_count
    )
    return entries.select(
        "account_id",
        *_NAME_LISTS,
        F.when(is_item, ITEM).otherwise(REFUND).alias("kind"),
        seq.alias("seq"),
        get_field(0, 0).cast("long").alias("order_key"),
        get_field(1).cast("date").alias("local_date"),
        get_field(2).cast("int").alias("local_hour"),
        get_field(3, 1).cast(MONEY).alias("amount"),
        get_field(4, 2).cast("int").alias("name_idx"),
        get_field(5).cast("int").alias("pay_idx"),
        get_field(6).cast(MONEY).alias("shipping_charge"),
    )
