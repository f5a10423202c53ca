import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sinks.folders import Folder
from tests.odd_landing import write_edge_case_landing
from tests.support import LOW_THRESHOLD_CONF


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # Without its native library, Hadoop spawns several processes for each local file.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyhouse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_landing(tmp_path_factory.mktemp("odd-landing"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_tasks(configure):
    for name, value in LOW_THRESHOLD_CONF.items():
        configure(name, value)


@pytest.fixture
def fail_once(monkeypatch):
    """Fail the next write to a table, given by folder name, just before it commits its listing."""
    original_create_text = Folder.create_text

    def inject_failure(table: str) -> None:
        def failing_create_text(folder, name, text):
            if folder.path.endswith(f"{table}/_listings"):
                monkeypatch.setattr(Folder, "create_text", original_create_text)
                raise OSError("stopped for the test")
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", failing_create_text)

    return inject_failure
