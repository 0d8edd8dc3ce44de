"""Shared fixtures: a local SparkSession and test input tables."""

import pytest

from factfold.runtime.files import OwnFolder
from factfold.session import build_session
from factfold.sources import tables
from tests.awkward_tables import generate_edge_case_tables
from tests.support import get_shared_data_dir, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("local[8,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_large_data(configure, monkeypatch):
    """Force large-input plans: no auto broadcast, partition coalescing or small-table fast path."""
    monkeypatch.setattr(tables, "MAX_UNSPLIT_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(params=[tables.MAX_UNSPLIT_BYTES, 0], ids=["tiny table", "large table"])
def either_merge(request, monkeypatch):
    """Run a test with both merge strategies: shuffling all target rows, or only matching rows."""
    monkeypatch.setattr(tables, "MAX_UNSPLIT_BYTES", request.param)


@pytest.fixture
def start_new_run(spark, monkeypatch):
    """Simulate a process restart by clearing the catalog and the directory ownership registry."""

    def reset_state() -> None:
        monkeypatch.setattr(OwnFolder, "_made", {})
        for table in spark.sql("SHOW TABLES").collect():
            spark.sql(f"DROP TABLE {table.tableName}")

    return reset_state


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "tables")


@pytest.fixture(scope="session")
def typical() -> str:
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
