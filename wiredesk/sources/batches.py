"""A Parquet table written in sequentially numbered, atomically committed batches."""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from wiredesk.errors import SetupError
from wiredesk.sources import storage

# Optional tombstone column for keyed tables: true marks the row's key as deleted.
WITHDRAWN = "_withdrawn"

# Number of folders, each covering the same number of batches, that are compacted into one.
FOLD_SIZE = 32

_BATCH = "_batch"
_LAYOUT_FILE = "_layout.json"


class BatchTable:
    """An exactly-once sink on plain Parquet for `foreachBatch` jobs and retried loads.

    Batch N is stored in `batches-N-N` and is committed once its marker file exists. A retry
    overwrites the same folder, so writes are idempotent. Without keys, the table is the union of
    its batches. With keys, each batch is an upsert containing only changed rows, and reads return
    the latest row per key. Write cost therefore scales with the changes, not the table size.
    Concurrent writers are not supported.

    Consecutive batches are compacted into folders such as `batches-0-31`, keeping the number of
    folders to read low for long-running jobs. A retention policy may expire the superseded folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.keys = list(keys)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ) -> "BatchTable":
        """Create the table at `location`, preserving any existing batches."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        table = cls(spark, location, schema.toNullable(), keys)
        if table.last_batch() < 0:
            metadata = {"schema": table.schema.jsonValue(), "keys": table.keys}
            storage.write_text(
                spark, storage.join_path(location, _LAYOUT_FILE), json.dumps(metadata)
            )
        return table

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "BatchTable":
        """Open an existing table."""
        storage.require_exists(
            spark, storage.join_path(location, _LAYOUT_FILE), "table"
        )
        metadata = json.loads(
            storage.read_text(spark, storage.join_path(location, _LAYOUT_FILE))
        )
        return cls(
            spark, location, StructType.fromJson(metadata["schema"]), metadata["keys"]
        )

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return sum(map(len, self._committed())) - 1

    def write(self, batch_id: int, rows: DataFrame) -> bool:
        """Commit `rows` as `batch_id`. Replaying the last batch is a no-op that returns False."""
        last_batch_id = self.last_batch()
        if batch_id == last_batch_id:
            return False
        if batch_id != last_batch_id + 1:
            raise SetupError(
                f"{self.location} is at batch {last_batch_id} and cannot take batch {batch_id}; "
                "a table must stay with the checkpoint that filled it"
            )
        self._commit(range(batch_id, batch_id + 1), rows)
        if (batch_id + 1) % FOLD_SIZE == 0:
            self._fold()
        return True

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the table's current rows.

        `where` filters the stored rows before deduplication by key. On a keyed table, it must match
        the latest row for a key whenever it matches an older one.
        """
        rows = self._newest(self._committed(), where)
        if WITHDRAWN in rows.columns:
            rows = rows.where(~col(WITHDRAWN)).drop(WITHDRAWN)
        return rows

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by one recent batch, or no rows if `batch_id` is negative."""
        return self._newest([range(batch_id, batch_id + 1)] if batch_id >= 0 else [])

    def _committed(self) -> list[range]:
        """Return the fewest committed batch ranges that cover the table, oldest first."""
        first_folders = storage.list_matching_names(
            self.spark, self.location, "batches-0-*"
        )
        size = max(
            (int(name.removeprefix("batches-0-")) + 1 for name in first_folders),
            default=0,
        )
        batch_ranges, start = [], 0
        while size:
            batch_range = range(start, start + size)
            if storage.is_committed(self.spark, self._folder(batch_range)):
                batch_ranges.append(batch_range)
                start = batch_range.stop
            else:
                size //= FOLD_SIZE
        return batch_ranges

    def _fold(self) -> None:
        for _, same_size_ranges in groupby(self._committed(), len):
            batch_ranges = list(same_size_ranges)[:FOLD_SIZE]
            if len(batch_ranges) == FOLD_SIZE:
                merged_range = range(batch_ranges[0].start, batch_ranges[-1].stop)
                rows = self._newest(batch_ranges).hint("rebalance")
                # Sort by timestamp so that time-range queries can skip Parquet pages.
                ts_cols = [
                    name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"
                ]
                self._commit(
                    merged_range,
                    rows.sortWithinPartitions(ts_cols) if ts_cols else rows,
                )
                self._fold()
                return

    def _newest(
        self, batch_ranges: list[range], where: Column | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(_BATCH, "long")
        )
        rows = reader.parquet(*map(self._folder, batch_ranges))
        if not batch_ranges:
            # Make the relation explicitly empty so the optimizer can eliminate joins with it.
            rows = rows.limit(0)
        if where is not None:
            rows = rows.where(where)
        if self.keys and len(batch_ranges) > 1:
            values = struct(
                *(name for name in self.schema.names if name not in self.keys)
            )
            latest = rows.groupBy(*self.keys).agg(
                max_by(values, _BATCH).alias("newest")
            )
            rows = latest.select(*self.keys, "newest.*")
        return rows.select(*self.schema.names)

    def _commit(self, batch_range: range, rows: DataFrame) -> None:
        batch_df = rows.to(self.schema).withColumn(
            _BATCH, lit(batch_range[-1]).cast("long")
        )
        batch_df.write.mode("overwrite").parquet(self._folder(batch_range))
        storage.mark_committed(self.spark, self._folder(batch_range))

    def _folder(self, batch_range: range) -> str:
        return storage.join_path(
            self.location, f"batches-{batch_range[0]}-{batch_range[-1]}"
        )
