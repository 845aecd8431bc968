import os
from pathlib import Path

import pytest

from lauter import Lake, build_session
from lauter.operators import skew
from tests import awkward_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Allow one retry per task, to mimic task retries on a cluster.
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so full JIT optimization isn't worth its cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    # The path includes characters that are special in glob patterns and URIs.
    return Lake(spark, str(tmp_path / "my lake [é+1]"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    empty_tables = {name: [] for name in awkward_tables.build_tables()}
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty input tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths on small data: disable auto-broadcast joins and salt hot keys."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
