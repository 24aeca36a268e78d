import os
from pathlib import Path

import pytest

from blotter.operators import components, joins, running
from blotter.session import build_session
from blotter.sources import codes, restore, tables
from blotter.streaming import steps
from tests.dirty_capture import make_dirty_tables
from tests.support import CODE_LINES, write_capture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Let the many short-lived streaming queries share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the generated captures ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_capture(tmp_path_factory):
    return write_capture(tmp_path_factory.mktemp("dirty"), **make_dirty_tables())


@pytest.fixture
def code_file(tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text("\n".join(CODE_LINES))
    return str(path)


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower size thresholds so that a few hundred rows exercise the code paths intended for billions."""
    monkeypatch.setattr(running, "MAX_BLOCK_ROWS", 40)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    monkeypatch.setattr(codes, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 20)
    monkeypatch.setattr(restore, "PIECE_LINES", 30)
    monkeypatch.setattr(steps, "MAX_STEP_MESSAGES", 250)
    monkeypatch.setattr(tables, "FEW_KEYS", 5)
    monkeypatch.setattr(tables, "SKIPPING_BYTES", 0)
