import os
from pathlib import Path

import pytest

from feewright.operators.ordering import SLICE_ROWS_SETTING
from feewright.session import build_session, session_settings
from tests.support.tables import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task, so that failed tasks are retried as on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Limit JIT compilation: hundreds of tiny queries take longer to compile than to run.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.driver.memory": "4g",
            # This zone has DST transitions at midnight; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark):
    """Treat groups of a few dozen rows as hot keys, so that small inputs exercise skew handling."""
    with session_settings(spark, {SLICE_ROWS_SETTING: "8"}):
        yield
