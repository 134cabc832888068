"""Test helpers for building small tables, querying them with DuckDB and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory
from types import ModuleType
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from cartledger.session import session_settings
from cartledger.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing fields with null."""
    ddl_tokens = [token.rstrip(",") for token in SCHEMAS[table_name].split()]
    schema = pa.schema(zip(ddl_tokens[::2], map(_ARROW_TYPES.get, ddl_tokens[1::2])))
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_rows(data_dir: Path | str, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append one Parquet file to a table atomically, since a streaming query may be reading it."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{uuid4().hex}.parquet")


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def evaluate(spark: SparkSession, expression: Column, **columns: Sequence) -> list:
    """Evaluate an expression over the given columns and return one value per row."""
    df = spark.createDataFrame(pa.table(columns))
    return df.select(expression).toArrow().column(0).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    return df.orderBy(*order_by).toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    tables = [_to_normalized_arrow(data) for data in (actual, expected)]
    schemas = [list(zip(table.schema.names, table.schema.types)) for table in tables]
    assert schemas[0] == schemas[1]
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_non_float_sort_key) for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }
    assert len(actual_rows) == len(expected_rows)


def override_setting(
    spark: SparkSession, key: str, value: str
) -> AbstractContextManager[None]:
    return session_settings(spark, {key: value})


@dataclass
class ExecutionMetrics:
    """Physical operators and scan and shuffle row counts from the executed query plans."""

    operators: set[str] = field(default_factory=set)
    rows_shuffled: int = 0
    _scans: dict[int, str] = field(default_factory=dict)
    _totals: Counter = field(default_factory=Counter)

    def rows_read(self, path_substring: str) -> int:
        return sum(
            self._totals[acc_id]
            for acc_id, path in self._scans.items()
            if path_substring in path
        )

    def note(self, event: dict) -> None:
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            nodes += node["children"]
            self.operators.add(node["nodeName"])
            for metric in node["metrics"]:
                if (
                    "Location" in node["metadata"]
                    and metric["name"] == "number of output rows"
                ):
                    self._scans[metric["accumulatorId"]] = node["metadata"]["Location"]
        for update in event.get("Task Info", {}).get("Accumulables", []):
            if update["Name"] == "number of output rows":
                self._totals[update["ID"]] += int(update["Update"])
            elif update["Name"] == "internal.metrics.shuffle.write.recordsWritten":
                self.rows_shuffled += int(update["Update"])


@contextmanager
def executions(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture a Spark event log for the block and populate the yielded metrics from it on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir, override_setting(
        spark, "spark.sql.maxMetadataStringLength", "999"
    ):
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf.set("spark.eventLog.rolling.enabled", "false"),
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty(120_000)
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "log").read_bytes().splitlines():
            metrics.note(json.loads(line))


@contextmanager
def stopped_at(
    module: ModuleType, function: str, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) ``function`` runs and assert the block raises it."""
    original = getattr(module, function)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, function, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _non_float_sort_key(row: Mapping) -> list[str]:
    return [repr(value) for value in row.values() if not isinstance(value, float)]


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
