"""Test the report catalogue and the CLI. The export loaded here is synthetic."""

from decimal import Decimal

import pytest

from cartledger.cli import main
from cartledger.plans.catalogue import REPORTS, run_reports
from cartledger.queries import reporting
from cartledger.sources.versions import current_version
from cartledger.sources.warehouse import Warehouse
from tests.support import read_rows, collect_sorted_tuples


def test_each_report_uses_its_own_sort_order(spark, awkward_tables):
    results = run_reports(Warehouse.read(spark, awkward_tables))
    assert list(results) == list(REPORTS)
    hours = [row.hour for row in results["hourly_items"].collect()]
    assert hours == sorted(hours)
    spends = [row.spend for row in results["category_spend"].collect()]
    assert spends == sorted(spends, reverse=True)
    assert results["day_of_week"].first().weekday == "Sun"


def test_runs_single_report_by_name(spark, awkward_tables, target):
    measures = reporting.run_named_reports(
        spark, awkward_tables, target, name="price_bands"
    )
    assert set(collect_sorted_tuples(measures, "report", "measure")) == {
        ("price_bands", "items")
    }
    written_rows = read_rows(current_version(spark, target), "price_bands")
    assert [list(row) for row in written_rows] == [["band", "items", "row_no"]] * 6
    assert [row["row_no"] for row in written_rows] == [1, 2, 3, 4, 5, 6]


def test_unknown_report_error_lists_available_reports(spark, awkward_tables):
    with pytest.raises(
        ValueError, match="'total'; available: totals, yearly_spend_vs_refund"
    ):
        reporting.run_named_reports(spark, awkward_tables, name="total")


def test_cli_loads_unzipped_export_and_prints_reports(spark, tmp_path, target, capsys):
    export_dir = tmp_path / "export"
    rules_path = tmp_path / "rules.csv"
    (export_dir / "Returns").mkdir(parents=True)
    (export_dir / "Order History.csv").write_text(
        "Order ID,Order Status,Order Date,Total Amount,Product Name\n"
        "a,Closed,2024-01-01T03:00:00Z,30,Plum Jam\n"
        "a,Closed,2024-01-01T03:00:00Z,10,Jamboree Flag\n"
    )
    (export_dir / "Returns" / "Refund Details.csv").write_text(
        "Order ID,Refund Date,Creation Date,Refund Amount,Payment Status,Disbursement Type\n"
        "a,2024-01-09,2024-01-08,8,Completed,Refund\n"
    )
    rules_path.write_text("rule_no,category,name_regex\n1,Pantry,jam\\b|honey\n")

    options = [
        "--rules",
        str(rules_path),
        "--account-id",
        "1",
        "--zone",
        "Europe/Berlin",
    ]
    main(["load", str(export_dir), target, *options])
    main(["report", target, "--name", "refund_rate_by_category"])
    main(["hourly_items", target, "--output", str(tmp_path / "hours.parquet")])

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|1|loaded|2|1|40.00|1|8.00|0|" in stdout
    assert "|Pantry|30.00|6.00|20.0|2|" in stdout
    assert read_rows(tmp_path, "hours") == [
        {"account_id": 1, "hour": 4, "items": 2, "spend": Decimal(40)}
    ]

    main(["range_streaks", target, "--request", "1,,2024-06-30"])
    main(
        [
            "load",
            str(export_dir),
            str(tmp_path / "site"),
            *options,
            "--pages",
            "--note",
            "mine",
        ]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|0|1|0|" in stdout
    assert (
        "/1.html|mine|2024-01-01|2024-01-01|2|1|40.00|1|8.00|32.00|Pantry|Other|"
        in stdout
    )
