from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift.operators.skew import MIN_ROWS_SETTING
from starsift.session import start_session
from starsift.sources.lakehouse import Lakehouse
from tests import handmade
from tests.rows import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Start a small local session in a non-UTC time zone, since results must not depend on the session time zone."""
    session = start_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler: its overhead outweighs the gains for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def handmade_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("handmade")
    handmade.write_tables(spark, data_dir)
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, tmp_path / "lake")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-table query plans by lowering the hot-key threshold and disabling automatic broadcast joins."""
    with settings(
        spark, {MIN_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
