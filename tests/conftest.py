import os
from pathlib import Path

import hypothesis
import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import large_table_paths, write_tables
from tillmark.session import build_session

# Each example is a whole table and runs a Spark job, so use few examples and no deadline.
hypothesis.settings.register_profile(
    "spark",
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def as_at_scale(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def unsold_dir(tmp_path_factory):
    """Write the edge-case dataset with empty fact tables and an empty sales feed."""
    tables = generate_edge_case_tables() | {
        "fact_sales": [],
        "sales_feed": [],
        "fact_inventory": [],
    }
    return write_tables(tmp_path_factory.mktemp("unsold"), **tables)
