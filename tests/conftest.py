from __future__ import annotations

import os

import pytest

from growthloom.session import build_session
from growthloom.sources import schemas
from tests.awkward import write_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # Use a time zone with daylight saving, so some test timestamps fall in the DST gap.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    return build_session("growthloom-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in vars(schemas).values():
        if isinstance(table, schemas.Table):
            write_table(data_dir, table, [])
    return str(data_dir)
