"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallydesk.session import build_session
from tests.folders import write_parquet_layout
from tests.messy import generate_messy_tables
from tests.sizes import as_if_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with an unusual time zone to catch results that depend on it."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.driver.memory": "8g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    """Return the path to the smallest sample dataset."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with widespread data quality issues."""
    return write_parquet_layout(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with empty tables."""
    return write_parquet_layout(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_plans() -> Iterator[None]:
    """Force file splitting and key salting on small inputs, as if they were large."""
    with as_if_large():
        yield
