import os
from pathlib import Path

import pytest

from dialbook.session import build_session
from tests import awkward_tables
from tests.helpers import SCHEMAS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_sample(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in SCHEMAS}
    )


@pytest.fixture(
    params=[
        "awkward",
        "sample",
        pytest.param("empty", marks=pytest.mark.thorough),
        pytest.param("awkward without_broadcasts", marks=pytest.mark.thorough),
    ]
)
def source(request):
    """Return the source directory, parametrized over the test datasets."""
    return [request.getfixturevalue(name) for name in request.param.split()][0]


@pytest.fixture
def destination(tmp_path):
    return str(tmp_path / "destination")


@pytest.fixture
def without_broadcasts(spark):
    """Force small tables through the execution paths used for large ones."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, conf_overrides):
        yield
