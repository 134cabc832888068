"""Test the end-to-end jobs that turn raw exports into predicted categories and dashboard pages."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartledger.plans import load, pages
from cartledger.queries import cleaning, loading
from cartledger.queries.learning import LABEL_CUTOFF
from cartledger.sources.tables import read_table
from cartledger.sources.warehouse import Warehouse
from tests import plain_exports as plain
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    stopped_at,
    collect_sorted_tuples,
)

NOTE = 'a "note" </script>\n'


def get_top_label(items, label_column, measure_fn):
    totals = Counter()
    for item in items:
        totals[item[label_column]] += measure_fn(item)
    return min(totals, key=lambda name: (-totals[name], name))


def test_published_pages_match_loaded_data_after_interrupted_run(
    spark, awkward_tables, target, tmp_path
):
    with stopped_at(pages, "write_table", after=True):
        loading.publish_from_exports(spark, awkward_tables, target)
    published = loading.publish_from_exports(spark, awkward_tables, target, note=NOTE)

    files, rules = (
        read_rows(awkward_tables, name) for name in ("export_files", "category_rules")
    )
    items_by_account = plain.group_by_account(
        collect_dicts(Warehouse.read(spark, f"{target}/warehouse").items, "item_id")
    )
    outcomes = plain.compute_load_outcomes(files, rules, tmp_path)
    for row, outcome in zip(
        collect_dicts(published, "account_id"), outcomes, strict=True
    ):
        expected = dict.fromkeys(row) | {"account_id": outcome["account_id"]}
        expected["status"] = outcome["status"].replace("loaded", "no_items")
        if account_items := items_by_account.get(row["account_id"]):
            assert Path(target, row["page"]).is_file()
            expected |= {
                name: outcome[name] for name in outcome.keys() & row.keys()
            } | {
                "status": "published",
                "page": row["page"],
                "note": NOTE,
                "date_from": min(item["local_date"] for item in account_items),
                "date_to": max(item["local_date"] for item in account_items),
                "net": outcome["gross"] - outcome["refunded"],
                "top_category": get_top_label(
                    account_items, "category", lambda item: item["total"]
                ),
                "top_payment": get_top_label(account_items, "payment", lambda item: 1),
            }
        assert row == expected
    assert items_by_account and not list(Path(target).rglob("drafts-*"))


def test_failed_load_does_not_publish_pages(spark, awkward_tables, target, monkeypatch):
    monkeypatch.setattr(
        "cartledger.operators.order_lines.local_hour", lambda *_: F.lit(24)
    )
    with pytest.raises(load.LoadValidationError):
        loading.publish_from_exports(spark, awkward_tables, target)
    assert not Path(target, "site").exists()


def test_load_with_learned_categories(spark, small_tables, target):
    loaded = loading.load_with_learned_categories(spark, small_tables, target)

    common_columns = ["line_id", "account_id", "local_date", "total", "payment"]
    cleaned = cleaning.clean_order_lines(spark, small_tables)
    assert_same_rows(loaded.select(common_columns), cleaned.select(common_columns))
    refunded_by_order = Counter()
    for *order_key, amount in collect_sorted_tuples(
        cleaning.clean_refunds(spark, small_tables), "account_id", "order_id", "amount"
    ):
        refunded_by_order[tuple(order_key)] += amount
    raw_lines = read_table(spark, small_tables, "order_history").drop("account_id")
    lines = loaded.join(raw_lines, "line_id").collect()
    assert all(
        row.order_refunded == refunded_by_order[row.account_id, row.order_id or ""]
        for row in lines
    )

    category_by_product = {row.product_name or None: row.category for row in lines}
    assert category_by_product.pop(None) == "Other"
    is_correct = [
        category_by_product[row["product_name"]] == row["category"]
        for row in read_rows(small_tables, "product_labels")
        if row["labeled_on"] >= LABEL_CUTOFF
        and row["category"]
        and row["product_name"] in category_by_product
    ]
    assert sum(is_correct) >= 0.8 * len(is_correct) > 0
