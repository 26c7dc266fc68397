import os
from pathlib import Path

import pytest

from bandledger.operators import components, joins, proximity, quantiles, sequences
from bandledger.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose code that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def data_dir(tables_root) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "published")


@pytest.fixture
def tight_limits(monkeypatch):
    """Lower the size thresholds so small inputs exercise the large-input code paths."""
    monkeypatch.setattr(quantiles, "GROUP_ROWS", 12)
    monkeypatch.setattr(sequences, "SLICE_ROWS", 10)
    monkeypatch.setattr(sequences, "CUT_FINENESS", 1)
    monkeypatch.setattr(components, "TASK_EDGES", 40)
    monkeypatch.setattr(proximity, "SEARCH_BOX_POINTS", 8)
    monkeypatch.setattr(proximity, "PAIRED_BOX_POINTS", 8)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)


@pytest.fixture(params=["default limits", "tight limits"])
def either_limits(request):
    """Run a test against both the default and the large-input code paths."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def no_broadcast(monkeypatch):
    """Disable broadcasting of lookup tables and force salting of frequent join keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
