"""Shared fixtures for the Spark session and the test data directories."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from corpusmill import workspace
from corpusmill.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables, which have thousands of realistic rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write the small edge-case tables and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(params=["inlined", "joined"])
def either_lookup(request, monkeypatch):
    """Run a test twice: with the defaults, and as if every table were too large to broadcast."""
    if request.param == "joined":
        monkeypatch.setattr(workspace, "SMALL_TABLE_ROWS", 0)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run the module's tests that use this fixture in a thread pool, as they mostly wait on Spark.

    These tests may take their own parameters, ``data_dir``, ``tmp_path``, ``folder`` and
    session-scoped fixtures, and must not mutate shared state. Each is still reported separately.
    """

    def resolve_argument(test, name):
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if name == "data_dir":
            return request.getfixturevalue(f"{parameters[name]}_dir")
        if name in ("tmp_path", "folder"):
            tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp("test")
            return tmp_dir if name == "tmp_path" else str(tmp_dir / "out")
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    args_by_test = {
        test: [
            resolve_argument(test, name)
            for name in inspect.signature(test.function).parameters
        ]
        for test in request.session.items
        if test.module is request.module and "side_by_side" in test.fixturenames
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            test: pool.submit(test.function, *args_by_test[test])
            for test in args_by_test
        }


def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test that has already run in the ``side_by_side`` thread pool."""
    if "side_by_side" not in pyfuncitem.funcargs:
        return None
    pyfuncitem.funcargs["side_by_side"][pyfuncitem].result()
    return True
