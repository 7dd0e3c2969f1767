from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from bidyard.functions.ordered import SLICE_ROWS_SETTING
from bidyard.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import get_query_plan, settings, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder of sample tables within TEST_DATA_DIR",
    )
    parser.addoption(
        "--seed", type=int, default=1, help="the seed of the generated awkward tables"
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "4g",
        # This time zone has DST transitions, which must not affect any result.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path, pytestconfig: pytest.Config) -> str:
    return str(data_root / pytestconfig.getoption("sample", "sf0.001"))


@pytest.fixture(scope="session")
def awkward(
    tmp_path_factory: pytest.TempPathFactory, pytestconfig: pytest.Config
) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_tables(pytestconfig.getoption("seed", 1)),
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame the test writes or collects to Arrow, including intermediates."""
    captured_plans: list[str] = []

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            captured_plans.append(get_query_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(capture_plan(DataFrame.write.fget))
    )
    monkeypatch.setattr(DataFrame, "toArrow", capture_plan(DataFrame.toArrow))
    return captured_plans


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    with settings(spark, {SLICE_ROWS_SETTING: "25"}):
        yield
