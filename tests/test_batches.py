"""Tests for tables written incrementally in numbered batches."""

from pathlib import Path

import pytest

from tests.building import make_df
from tests.comparing import to_multiset
from tests.failures import stop_before_commit
from wiredesk.errors import MissingInputError, SetupError
from wiredesk.sources.batches import WITHDRAWN, BatchTable

SCHEMA = f"key STRING, value INT, {WITHDRAWN} BOOLEAN"

pytestmark = pytest.mark.usefixtures("early_folds")


def get_input_folders(table):
    return sorted({Path(path).parent.name for path in table.read().inputFiles()})


def test_reads_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = BatchTable.create(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().collect() == []
    steps = [
        (
            [("a", 1, False), ("b", 1, False), (None, 1, False)],
            {"a": 1, "b": 1, None: 1},
        ),
        ([("a", None, False), (None, 2, False)], {"a": None, "b": 1, None: 2}),
        ([], {"a": None, "b": 1, None: 2}),
        ([("a", 0, True)], {"b": 1, None: 2}),
        ([("b", 0, True)], {None: 2}),
        ([("a", 3, False)], {"a": 3, None: 2}),
    ]
    for batch_id, (changes, expected) in enumerate(steps):
        table.write(batch_id, make_df(spark, SCHEMA, changes))
        assert to_multiset(BatchTable.open(spark, str(tmp_path)).read()) == to_multiset(
            expected.items()
        )
    assert get_input_folders(table) == ["batches-0-3", "batches-4-5"]


def test_recovers_from_interrupted_compaction(spark, tmp_path):
    table = BatchTable.create(spark, str(tmp_path), "id BIGINT")
    table.write(0, spark.range(0, 1))
    with stop_before_commit("batches-0-1"):
        table.write(1, spark.range(1, 2))
    assert to_multiset(table.read()) == to_multiset(spark.range(2))
    for batch_id in range(2, 5):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert to_multiset(table.read()) == to_multiset(spark.range(5))
    assert get_input_folders(table) == ["batches-0-3", "batches-4-4"]


def test_ignores_replayed_batch_and_rejects_out_of_order_batch_id(spark, tmp_path):
    table = BatchTable.create(spark, str(tmp_path), "id BIGINT")
    for batch_id in range(3):
        assert table.last_batch() == batch_id - 1
        assert table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert not table.write(2, spark.range(99))
    assert to_multiset(table.read()) == to_multiset(spark.range(3))
    for batch_id in (0, 4):
        with pytest.raises(SetupError):
            table.write(batch_id, table.read())


def test_open_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        BatchTable.open(spark, str(tmp_path))
