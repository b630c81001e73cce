import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from cursus.runtime.session import build_session, configured
from tests.support import samples


def generated_tables(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    """Return the path to the tables generated at the smallest scale factor."""
    return generated_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    """Return the path to generated tables large enough to test the accuracy of estimates."""
    return generated_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Return the path to small tables in which nearly every row is an edge case."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Return the path to tables that are all empty except for study fields and campaigns."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable auto-broadcast joins and partition coalescing so small data gets large-data plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
