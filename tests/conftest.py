import os

import pytest
from hypothesis import HealthCheck, settings

from makeready.session import build_session
from tests import odd_shop, support, worked_example

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session configured to expose time zone and partitioning bugs.

    Its time zone observes daylight saving time, and AQE partition coalescing is disabled so that
    even a few rows are spread over several blocks and tasks.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "makeready-tests",
        local_cores=4,
        settings={
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_shop.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def example_data(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("example"), **worked_example.build_source_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return support.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes the given tables to a new data folder, leaving the rest empty."""
    return lambda **tables: support.write_tables(
        tmp_path_factory.mktemp("shop"), **tables
    )
