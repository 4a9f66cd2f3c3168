"""Shared fixtures for the Spark session, test data directories and stores."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cabstand.plans.store.trip_store import TripStore
from cabstand.plans.zones.directory import ZoneIds
from cabstand.session import build_session
from cabstand.sources.warehouse import Warehouse
from tests.building import make_lookup_df
from tests.odd_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session with task retries and a time zone that has a DST gap in March."""
    settings = {
        "spark.driver.memory": "4g",
        # The jobs are tiny, so full JIT optimisation would take longer than running them.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Provide a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, which contains about 20,000 stored trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a small data directory where most rows are edge cases and a third are duplicates."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty trip store."""
    return TripStore(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def zone_ids(spark):
    """Return a ``ZoneIds`` containing zones 1, 2 and 3."""
    return ZoneIds(make_lookup_df(spark))
