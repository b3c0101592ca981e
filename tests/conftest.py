import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import make_edge_case_tables
from tests.support import start_test_session, write_snapshot
from tests.worked_example import NOW, WORKED_EXAMPLE
from tillwatch.functions.clock import AS_OF_VARIABLE


@pytest.fixture(scope="session", autouse=True)
def stopped_clock() -> Iterator[None]:
    """Freeze the default as-of time at ``NOW``."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(AS_OF_VARIABLE, str(NOW))
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def example(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the worked example as a snapshot and return its directory."""
    return write_snapshot(tmp_path_factory.mktemp("example"), **WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[tuple]]:
    return make_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd(
    tmp_path_factory: pytest.TempPathFactory, odd_rows: dict[str, list[tuple]]
) -> str:
    """Write the edge-case tables in ``odd_rows`` as a snapshot and return its directory."""
    return write_snapshot(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot of empty tables and return its directory."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of a sample snapshot with about 400 merchants."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample snapshot sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
