import pytest

from wiredesk.errors import SetupError
from wiredesk.llm.resuming import write_once


def test_completed_table_is_not_recomputed(spark, tmp_path):
    output_path = write_once(spark, str(tmp_path), "input", lambda: spark.range(3))
    assert (
        write_once(spark, str(tmp_path), "input", lambda: pytest.fail("ran again"))
        == output_path
    )
    assert spark.read.parquet(output_path).count() == 3


def test_interrupted_attempt_output_is_ignored_and_preserved(spark, tmp_path):
    uncommitted_path = str(tmp_path / "attempt-0007")
    spark.range(9).write.parquet(uncommitted_path)
    output_path = write_once(spark, str(tmp_path), "input", lambda: spark.range(3))
    assert [
        spark.read.parquet(path).count() for path in (output_path, uncommitted_path)
    ] == [3, 9]


def test_rejects_table_built_from_different_input(spark, tmp_path):
    write_once(spark, str(tmp_path), "input", lambda: spark.range(0))
    with pytest.raises(SetupError, match="made from input"):
        write_once(spark, str(tmp_path), "other", lambda: spark.range(3))
