from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartledger.operators.skew import HOT_KEY_ROWS_SETTING
from cartledger.session import build_session
from cartledger.sources.schemas import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.support import override_setting, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Far from both UTC and the warehouse time zone, to expose reliance on this setting.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(sample_data: Path) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(sample_data: Path) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(output_dir, name, [])
    return str(output_dir)


@pytest.fixture
def every_key_hot(spark: SparkSession) -> Iterator[None]:
    """Treat every key with more than one row as a hot key to exercise skew handling."""
    with override_setting(spark, HOT_KEY_ROWS_SETTING, "2"):
        yield


@pytest.fixture(params=["small_tables", "awkward_tables"])
def any_tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "published here")
