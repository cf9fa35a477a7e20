import os
from pathlib import Path

import pytest

from roadwatch.operators.joins import BROADCAST_LIMIT_KEY
from roadwatch.session import start_session
from tests.helpers import settings
from tests.rough_feed import write_edge_case_tables

# On inputs this small the optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data) -> str:
    return str(data / "sf0.01")


@pytest.fixture(scope="session")
def rough_tables(data, tmp_path_factory) -> str:
    """Return the path to a copy of `tables` with the edge-case rows from `rough_feed` added."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(data / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test once with the default config and once with broadcast joins disabled."""
    no_broadcast_conf = {
        BROADCAST_LIMIT_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf if request.param == "shuffled" else {}):
        yield request.param
