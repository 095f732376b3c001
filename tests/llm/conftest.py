import pytest
from pyspark.sql import SparkSession

from fleetmart.llm.frames import BROADCAST_SETTING


@pytest.fixture(scope="session")
def without_broadcasts(spark: SparkSession) -> SparkSession:
    """A session that treats every table as too large to broadcast."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
