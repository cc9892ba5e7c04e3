from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from castmart import Warehouse, build_session
from castmart.operators import ordered
from castmart.sources.folders import Folder
from castmart.sources.warehouse import Part, Table
from tests.awkward import generate_edge_case_tables
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The test data spans this zone's DST gap, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing area")


@pytest.fixture(params=["small groups", "huge groups"])
def any_group_size(request, monkeypatch) -> None:
    """Run a test twice: with the default threshold, then treating every group as too large for one task."""
    if request.param == "huge groups":
        monkeypatch.setattr(ordered, "WINDOW_ROWS", 0)


@pytest.fixture
def searches(monkeypatch) -> list[set[Part]]:
    """Record the table parts scanned by each key lookup."""
    scanned_parts = []
    original_parts_holding = Table.parts_holding

    def spy_parts_holding(table, keys, among, **options):
        if among:
            scanned_parts.append(set(among))
        return original_parts_holding(table, keys, among, **options)

    monkeypatch.setattr(Table, "parts_holding", spy_parts_holding)
    return scanned_parts


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that injects a failure just before the given table commits and expects it to raise."""

    @contextmanager
    def fail_before_commit(table: str):
        original_publish = Folder.publish_text

        def publish_or_fail(folder, name, text):
            if folder.path.endswith(f"/{table}"):
                raise RuntimeError("stopped by the test")
            original_publish(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            yield

    return fail_before_commit
