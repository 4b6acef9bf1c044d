"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tablewarden.runtime.scratch import SHARED_FOLDER_SETTING
from tablewarden.runtime.session import build_session, settings
from tablewarden.sources.store import Store
from tablewarden.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import DATASET_CONFS, NO_BROADCAST_CONF, write_tables

# Retry failed tasks once to mimic task retries on a cluster.
# The suite runs many tiny queries, so the JVM's optimising JIT compiler would cost more time than it saves.
SESSION_SETTINGS = {
    "spark.master": "local[*, 2]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.log.level": "OFF",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("tests", SESSION_SETTINGS)
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=DATASET_CONFS)
def data_dir(request, spark):
    """Yield each dataset's directory with its Spark configuration applied."""
    with settings(spark, DATASET_CONFS[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to simulate query plans for large tables."""
    with settings(
        spark,
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
