import os

import pytest

from hustings.operators.sizing import SMALL_TABLE_SETTING
from hustings.session import build_session, temporary_settings
from hustings.sources.tables import Tables
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose any reliance on the session zone."""
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir(sample_dir) -> str:
    return os.path.join(os.path.dirname(sample_dir), "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    return write_tables(folder, entity_queries=[], lexicon=[], modifiers=[])


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds inputs from rows. Omitted tables are empty or small defaults."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture
def nothing_is_small(spark):
    """Disable the small-table and broadcast join thresholds to exercise the large-input plans."""
    settings = {SMALL_TABLE_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, settings):
        yield
