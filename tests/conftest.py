import os
from pathlib import Path

import pytest

from spendloom.operators import ordered
from spendloom.session import build_session
from spendloom.sources import files
from spendloom.warehouse.tables import Warehouse
from tests.awkward_sources import write_edge_case_sources


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.stage.maxConsecutiveAttempts": "20",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_segments():
    """Lower the minimum segment size so skewed groups in small test tables are split as in production."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MIN_SEGMENT_ROWS", 64)
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_sources(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Make the next attempt to publish the named table fail after its rows have been written."""
    original_publish = files.publish_text
    tables_to_fail = []

    def publish_or_fail(spark, file, text):
        table = file.split("/")[-3]
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise InterruptedError(f"stopped before publishing {table}")
        original_publish(spark, file, text)

    monkeypatch.setattr(files, "publish_text", publish_or_fail)
    return tables_to_fail.append
