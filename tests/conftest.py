"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from tallyhouse import build_session
from tests import samples
from tests.support import CLUSTER_LIKE_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                f"-Dderby.stream.error.file={base_dir}/derby.log"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a half-hour UTC offset with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_root) -> str:
    """About 60,000 order lines of realistic, dirty data."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A few hundred edge-case rows with skewed keys, ties, nulls and extreme values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop(tmp_path_factory) -> str:
    """Nine order lines whose reports can be verified by hand."""
    return write_tables(tmp_path_factory.mktemp("shop"), **samples.SHOP)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
