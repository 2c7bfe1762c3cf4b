import os

import pytest

from homelake.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone far from UTC, to expose time-zone-dependent behavior."""
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """A directory of realistic input tables, large enough to train the models."""
    root = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder that holds sf0.01."
    )
    return f"{root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.fixture
def out(tmp_path):
    """An output directory whose name requires escaping in globs and URLs."""
    return str(tmp_path / "lake [1] 5%")
