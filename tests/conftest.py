import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fundlake.session import build_session
from tests.messy_market import generate_messy_market
from tests.support import write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Raw tables for 80 funds."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Raw tables for 800 funds, enough to evaluate a trained model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Small raw tables with many ties, conflicts and malformed values."""
    return write_raw_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_market(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty raw tables."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
