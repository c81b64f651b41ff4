"""Backfill an incremental job by replaying an archived table in batches, oldest first."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, width_bucket

from wiredesk.functions.times import epoch_seconds
from wiredesk.sources.files import PARQUET_CODEC


def replay_in_batches(
    df: DataFrame, time_column: str, target_dir: str, num_batches: int
) -> Iterator[int]:
    """Append `df` to the Parquet folder `target_dir` in batches covering equal time intervals.

    Yields after each batch so the caller can run the job that watches the folder. This lets a long
    backfill commit incrementally, without any single run having to process all the data.
    """
    seconds = epoch_seconds(col(time_column))
    start, end = df.agg(F.min(seconds), F.max(seconds)).first()
    bucket = (
        width_bucket(seconds, lit(start or 0), lit((end or 0) + 1), num_batches) - 1
    )
    for batch_id in range(num_batches):
        batch_df = df.where(coalesce(bucket, lit(0)) == batch_id)
        batch_df.write.parquet(target_dir, mode="append", compression=PARQUET_CODEC)
        yield batch_id
