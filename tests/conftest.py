import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from loanloom.operators import skew
from loanloom.runtime import build_session
from loanloom.sources.folders import Folder
from tests.books import make_edge_case_tables, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Generated code that grows too large to compile should fail a test, not just run slowly.
            "spark.sql.codegen.fallback": "false",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of a job output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def landing(tmp_path) -> Path:
    """Create an empty landing directory for incoming files."""
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that simulates a cluster failure just before a job writes the given table."""

    @contextmanager
    def fail_on_write(table_name: str):
        original_write = Folder.write

        def write_or_fail(folder, name, rows):
            if name == table_name:
                raise InterruptedError(name)
            return original_write(folder, name, rows)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "write", write_or_fail)
            yield

    return fail_on_write


@pytest.fixture
def small_keys_are_hot(monkeypatch):
    """Lower the hot key threshold to three rows so that small tables exercise the skew handling paths."""
    monkeypatch.setattr(skew, "HOT_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_SIGHTINGS", 3)
    monkeypatch.setattr(skew, "MAX_UNSLICED_ROWS", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
