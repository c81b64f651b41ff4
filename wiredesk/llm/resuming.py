"""Durable checkpoints that let an interrupted job resume without recomputing finished results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wiredesk.errors import SetupError
from wiredesk.sources import storage


def write_once(
    spark: SparkSession, folder: str, source: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of the committed Parquet table in `folder`, computing it if there is none.

    Each attempt writes to a new subfolder, so partial output is neither read nor deleted. `source`
    identifies the input. Raises `SetupError` if the committed table came from a different source.
    """
    attempts = storage.list_matching_names(
        spark, folder, "attempt-[0-9][0-9][0-9][0-9]"
    )
    for location in (storage.join_path(folder, name) for name in attempts):
        committed_source = storage.read_commit_note(spark, location)
        if committed_source == source:
            return location
        if committed_source is not None:
            raise SetupError(
                f"{location} was made from {committed_source}, not from {source}"
            )
    next_attempt = int(attempts[-1].removeprefix("attempt-")) + 1 if attempts else 1
    location = storage.join_path(folder, f"attempt-{next_attempt:04d}")
    compute().write.parquet(location)
    storage.commit_with_note(spark, location, source)
    return location
