"""Fault injection helpers for simulating job crashes."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from wiredesk.sources import storage


@contextmanager
def stop_before_commit(table_folder: str):
    """Inject and expect a failure between writing a table's batch files and its commit marker."""
    original_mark_committed = storage.mark_committed

    def fail_for_table(spark, path):
        if table_folder in path.split("/"):
            raise RuntimeError("stopped on purpose")
        original_mark_committed(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "mark_committed", fail_for_table)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def delete_last_commit(checkpoint_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch write."""
    commits_dir = Path(str(checkpoint_dir).removeprefix("file:"), "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
