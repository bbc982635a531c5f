import os

import pytest

from flowsieve.session import start_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            # Coalescing small inputs into one partition would hide cross-partition bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Results must not depend on the session time zone, even with a fractional-hour offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_edge_case_tables(), [])
    )


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable size-based broadcast joins to simulate cluster-scale tables."""
    monkeypatch.setattr("flowsieve.operators.joins.BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
