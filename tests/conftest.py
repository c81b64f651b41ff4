"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.comparing import to_multiset
from wiredesk.session import SPARK_CONFIG
from wiredesk.sources import batches


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SPARK_CONFIG)
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Results must not depend on the session time zone, so test with one that observes DST.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets() -> Path:
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case dataset and return its directory."""
    return awkward.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Run a query on only the given tables and return a multiset of rows with floats rounded."""

    def run_query(query, **tables):
        data_dir = awkward.write_dataset(tmp_path_factory.mktemp("data"), tables)
        rows = query(spark, data_dir).collect()
        return to_multiset(
            [round(v, 6) if isinstance(v, float) else v for v in row] for row in rows
        )

    return run_query


@pytest.fixture
def early_folds(monkeypatch):
    """Compact batch tables after every second batch."""
    monkeypatch.setattr(batches, "FOLD_SIZE", 2)


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and auto broadcast joins so small inputs run like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
