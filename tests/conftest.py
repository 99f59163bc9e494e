import os
from pathlib import Path

import pytest

from stallwatch.session import build_session
from tests.builders import write_archive
from tests.planted_archive import SyntheticRowGenerator
from tests.rough_archive import EdgeCaseRowGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 archives."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough(spark, tmp_path_factory) -> str:
    """Return the path to an archive of edge-case rows."""
    return write_archive(
        tmp_path_factory.mktemp("rough"), **EdgeCaseRowGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def planted(spark, tmp_path_factory) -> str:
    """Return the path to an archive of edge-case rows and synthetic rows with learnable patterns."""
    return write_archive(
        tmp_path_factory.mktemp("planted"), **SyntheticRowGenerator(0).tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Return the path to an archive of empty tables."""
    return write_archive(tmp_path_factory.mktemp("empty"))
