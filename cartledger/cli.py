"""CLI for loading unzipped exports, printing reports and running any ``queries`` entry point."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartledger.functions.categories import Classifier, RuleSet
from cartledger.functions.dates import DEFAULT_ZONE
from cartledger.models.product_classifier import LearnedClassifier
from cartledger.operators.ranges.selection import Request
from cartledger.operators.reports import PER_ACCOUNT
from cartledger.plans.catalogue import REPORTS, run_reports
from cartledger.plans.load_files import load_export_folders
from cartledger.plans.publish import publish_export_folders
from cartledger.queries import (
    cleaning,
    dashboards,
    insights,
    learning,
    loading,
    quality,
    ranges,
    reporting,
    streams,
)
from cartledger.session import build_session
from cartledger.sources.schemas import SCHEMAS
from cartledger.sources.warehouse import Warehouse

_MODULES = (
    loading,
    cleaning,
    reporting,
    ranges,
    dashboards,
    quality,
    insights,
    streams,
    learning,
)
_OPTION_TYPES = {"str": str, "date": date.fromisoformat, "Request": Request.parse}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cartledger").setLevel(logging.INFO)
    arguments.run(SparkSession.getActiveSession() or build_session(), arguments)


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_args = (
        spark,
        arguments.source,
        arguments.target,
        _build_classifier(spark, arguments),
    )
    options = {"zone": arguments.zone, "account_id": arguments.account_id}
    if arguments.pages:
        summary_df = publish_export_folders(*job_args, note=arguments.note, **options)
    else:
        summary_df = load_export_folders(*job_args, **options)
    summary_df.show(arguments.rows, truncate=False)


def _build_classifier(spark: SparkSession, arguments: argparse.Namespace) -> Classifier:
    if arguments.model:
        return LearnedClassifier.load(spark, arguments.model)
    reader = spark.read.schema(SCHEMAS["category_rules"])
    if arguments.rules.endswith(".csv"):
        rules_df = reader.csv(
            arguments.rules, header=True, escape='"', enforceSchema=False
        )
    else:
        rules_df = reader.parquet(arguments.rules)
    return RuleSet.from_table(rules_df)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse.read(spark, arguments.warehouse)
    group_cols = PER_ACCOUNT if arguments.per_account else ()
    for name, report_df in run_reports(warehouse, arguments.name, group_cols).items():
        print(name)
        report_df.show(arguments.rows, truncate=False)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.command]
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_query_options(query)
    }
    result_df = query(spark, arguments.folder, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=False)


def _get_query_options(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the session and the input folder."""
    return list(inspect.signature(query).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cartledger", description="Order-history analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=description, description=description)
        command.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        command.set_defaults(run=handler)
        return command

    load = add_command("load", "Build a warehouse from unzipped exports.", _load)
    load.add_argument("source", help="a folder with one subfolder per account id")
    load.add_argument("target", help="where the warehouse is published")
    classifier_group = load.add_mutually_exclusive_group(required=True)
    classifier_group.add_argument(
        "--rules", help="the category rules, as Parquet or CSV"
    )
    classifier_group.add_argument(
        "--model", help="the target of learn_product_categories"
    )
    load.add_argument(
        "--pages", action="store_true", help="also write each account's page"
    )
    load.add_argument("--note", default="", help="a note to show on every page")
    load.add_argument(
        "--zone", default=DEFAULT_ZONE, help="the zone of local dates and hours"
    )
    load.add_argument(
        "--account-id", type=int, help="the source is this one account's export"
    )

    report = add_command("report", "Print the named reports of a warehouse.", _report)
    report.add_argument("warehouse")
    report.add_argument("--name", choices=REPORTS, help="only this report")
    report.add_argument(
        "--per-account", action="store_true", help="break down by account"
    )

    for name, query in QUERIES.items():
        command = add_command(name, query.__doc__.replace("``", ""), _query)
        command.add_argument("folder", help="the folder that holds the input tables")
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        for option in _get_query_options(query):
            option_type = _OPTION_TYPES[option.annotation.removesuffix(" | None")]
            flag = "--" + option.name.replace("_", "-")
            command.add_argument(flag, type=option_type, default=option.default)
    return parser
