"""Test HTML dashboard content and check the page script's results against the range panels."""

import json
import re
import shutil
import subprocess
from collections import defaultdict
from pathlib import Path

import pytest

from cartledger.queries import dashboards, dashboards_sql, quality, ranges_sql
from cartledger.sources.versions import current_version
from tests.support import read_rows, run_sql, write_rows


@pytest.fixture(scope="module")
def pages(spark, awkward_tables, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("pages") / "a site")
    manifest = dashboards.publish_dashboard_pages(
        spark, awkward_tables, target, note="</script>"
    )
    version_dir = Path(current_version(spark, target))
    assert all(
        (version_dir / row.page).stat().st_size == row.bytes
        for row in manifest.collect()
    )
    return {row.account_id: version_dir / row.page for row in manifest.collect()}


def test_every_account_with_data_has_a_page(pages, awkward_tables):
    rows = read_rows(awkward_tables, "wh_items") + read_rows(
        awkward_tables, "wh_refunds"
    )
    assert set(pages) == {row["account_id"] for row in rows}


def test_pages_are_self_contained_and_redacted(pages):
    html_pages = [page.read_text("utf-8") for page in pages.values()]
    assert any("[order]" in html and "[mail]" in html for html in html_pages)
    for html in html_pages:
        assert html.count("</script>") == 3
        assert not re.search(r'https?:|src=|href=|123-1234567|a@b|Zephra[^"]*\d', html)


def test_pages_exclude_values_flagged_by_privacy_audit(
    spark, awkward_tables, tmp_path, target
):
    # All of these sensitive values are synthetic.
    sensitive_fields = {"category": "Zork Deluxe Kettle", "payment": "Norvia 987654"}
    reason = "order 111-2222222-3333333 of jo@mail.invalid"
    item, refund = (
        read_rows(awkward_tables, name)[0] for name in ("wh_items", "wh_refunds")
    )
    join_keys = {name: item[name] for name in ("account_id", "order_key")}
    write_rows(tmp_path, "wh_orders", [])
    write_rows(tmp_path, "wh_items", [item | sensitive_fields])
    write_rows(tmp_path, "wh_refunds", [refund | join_keys | {"reason": reason}])
    write_rows(tmp_path, "category_rules", read_rows(awkward_tables, "category_rules"))
    assert quality.audit_privacy(spark, str(tmp_path)).count() == 4

    [manifest_row] = dashboards.publish_dashboard_pages(
        spark, str(tmp_path), target
    ).collect()

    html = Path(current_version(spark, target), manifest_row.page).read_text("utf-8")
    assert '"Other"' in html and "order [order] of [mail]" in html
    assert not re.search("Zork|987654|2222222|mail.invalid", html)


@pytest.mark.skipif(
    shutil.which("node") is None, reason="needs Node.js to run the page's script"
)
def test_page_metrics_match_range_panels(pages, awkward_tables):
    def run_grouped_query(sql, order_by, key="request_id"):
        grouped = defaultdict(list)
        for row in run_sql(
            awkward_tables, f"FROM ({sql}) ORDER BY {order_by}"
        ).to_pylist():
            grouped[row[key]].append(row)
        return grouped

    def to_series(rows, label, measure, scale=1):
        return [[row[label], row[measure] * scale] for row in rows]

    presets = run_grouped_query(ranges_sql.DATE_PRESETS, "row_no", key="account_id")
    requests = run_grouped_query("FROM range_requests", "request_id", key="account_id")
    summaries = run_grouped_query(
        dashboards_sql.BUILD_REQUESTED_DASHBOARDS, "request_id"
    )
    months = run_grouped_query(ranges_sql.RANGE_MONTHLY_TREND, "month")
    buckets = run_grouped_query(ranges_sql.RANGE_SPENT_VS_REFUNDED, "bucket")
    categories = run_grouped_query(ranges_sql.RANGE_CATEGORY_SPEND, "row_no")
    weekdays = run_grouped_query(ranges_sql.RANGE_WEEKDAY_RHYTHM, "weekday_no")
    hours = run_grouped_query(ranges_sql.RANGE_HOURLY_RHYTHM, "hour")
    bands = run_grouped_query(ranges_sql.RANGE_PRICE_BANDS, "band_no")
    known_categories = {
        rule["category"] for rule in read_rows(awkward_tables, "category_rules")
    }

    for account_id, page in pages.items():
        date_ranges = [
            [request["date_from"], request["date_to"]]
            for request in requests[account_id]
        ]
        runner = Path(__file__).with_name("open_page.js")
        command = ["node", runner, page, json.dumps(date_ranges, default=str)]
        page_output = json.loads(subprocess.check_output(command))

        if account_id not in presets:
            assert all(metrics["items"] == 0 for metrics in page_output["ranges"])
            continue
        assert [list(preset.values()) for preset in page_output["presets"]] == [
            [row["preset"], str(row["date_from"]), str(row["date_to"])]
            for row in presets[account_id]
        ]
        for request, metrics in zip(
            requests[account_id], page_output["ranges"], strict=True
        ):
            request_id = request["request_id"]
            [summary] = summaries[request_id]
            expected = {
                "gross": summary["gross"] * 100,
                "refunded": summary["refunded"] * 100,
                "orders": summary["orders"],
                "items": summary["items"],
                "latePct": pytest.approx(summary["late_night_pct"]),
                "freePct": pytest.approx(summary["free_shipping_pct"]),
                "longestStreak": summary["longest_streak"],
                "longestGap": summary["longest_gap"],
                "persona": summary["persona"],
                "monthlySpend": to_series(months[request_id], "month", "spend", 100),
                "monthlyOrders": to_series(months[request_id], "month", "orders"),
                "refundedSeries": to_series(
                    buckets[request_id], "bucket", "refunded", 100
                ),
                "weekdays": to_series(weekdays[request_id], "weekday", "spend", 100),
                "hours": to_series(hours[request_id], "hour", "items"),
                "bands": to_series(bands[request_id], "band", "items"),
            }
            assert {name: metrics[name] for name in expected} == expected
            assert metrics["bestMonth"][0] == summary["best_month"]
            spend_by_category = defaultdict(int)
            for category, cents in to_series(
                categories[request_id], "category", "spend", 100
            ):
                spend_by_category[
                    category if category in known_categories else "Other"
                ] += cents
            assert dict(metrics["categories"]) == dict(spend_by_category)
            assert f"Items|{summary['items']}|" in metrics["shown"]
            assert not re.search("NaN|undefined|Infinity", metrics["shown"])
