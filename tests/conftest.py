from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from fleetmart.operators.intervals import CROWDED_KEY_SETTING
from fleetmart.operators.skew import HOT_KEY_SETTING
from fleetmart.session import build_session
from fleetmart.storage.scratch import SMALL_INPUT_SETTING
from fleetmart.storage.warehouse import Warehouse
from tests.odd_sources import write_edge_case_sources
from tests.shuffles import Shuffle, find_shuffles


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """A session that treats tiny inputs as large ones: it stages them and handles every repeated key as skewed.

    Its time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "0")
    session.conf.set(HOT_KEY_SETTING, "2")
    session.conf.set(CROWDED_KEY_SETTING, "30")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "cluster_like"])
def each_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_sources(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_session(spark: SparkSession) -> SparkSession:
    """A session that plans tiny inputs like large ones without hot keys, with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def shuffles(monkeypatch: pytest.MonkeyPatch) -> list[Shuffle]:
    """Record the shuffles in the query plan of every DataFrame that the test stages or writes to Parquet."""
    recorded_shuffles = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **options):
        recorded_shuffles.extend(find_shuffles(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return recorded_shuffles
