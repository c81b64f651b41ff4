"""The warehouse: a namespace of Parquet tables in the session's catalog."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField, StructType

from wiredesk.errors import MissingInputError, SetupError
from wiredesk.schemas import ARTICLE_SCHEMA
from wiredesk.sources import storage
from wiredesk.sources.batches import BatchTable
from wiredesk.sources.files import PARQUET_CODEC

NEWS_TABLE = "news_tables"
WIDE_TABLE = "news_report_table"

# Schemas of the tables loaded from the stage, keyed by table name.
LOADED_TABLE_SCHEMAS: Mapping[str, str] = {
    NEWS_TABLE: ARTICLE_SCHEMA,
    WIDE_TABLE: (
        f"{ARTICLE_SCHEMA}, source_description STRING, "
        "report_generated_at TIMESTAMP_NTZ DEFAULT convert_timezone('UTC', localtimestamp())"
    ),
}

_GENERATION_PREFIX = "generation-"
_ADOPTED = "_adopted"
_DROPPED_MARKER = "_DROPPED"
_LOAD_HISTORY_SCHEMA = (
    "file_path STRING, status STRING, rows_parsed BIGINT, rows_loaded BIGINT, errors BIGINT, "
    "loaded_at TIMESTAMP_NTZ, load_id BIGINT"
)
_REJECTS_SCHEMA = (
    "file_path STRING, title STRING, source STRING, time_text STRING, url STRING, reason STRING, "
    "load_id BIGINT, accepted BOOLEAN"
)


@dataclass(frozen=True)
class LoadedTable:
    """An incrementally loaded table with a per-file load history (`ledger`).

    Load N is stored in partition `load_id=N` and is committed once the load history has batch N. An
    interrupted load is retried with the same ID, overwriting its partial output. The load history,
    rejected records and checkpoint are stored alongside the data and are replaced with it.
    """

    spark: SparkSession
    name: str
    folder: str
    ledger: BatchTable

    @property
    def schema(self) -> StructType:
        """The declared schema, excluding the `load_id` partition column."""
        return self.spark.table(self.name).drop("load_id").schema

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for streaming loads into this table."""
        return storage.join_path(self.folder, "checkpoint")

    def require_current(self) -> None:
        """Raise `MissingInputError` if the table was dropped or replaced after it was opened."""
        if _get_table_location(self.spark, self.name) != self.folder:
            raise MissingInputError(
                f"table {self.name} is no longer the one at {self.folder}"
            )

    def last_load(self) -> int:
        """Return the ID of the latest committed load, or -1 if there is none."""
        return self.ledger.last_batch()

    def rows(self, load_id: int | None = None) -> DataFrame:
        """Read all committed loads from the catalog table, or only `load_id` if given."""
        self.spark.catalog.refreshTable(self.name)
        load_id_col = col("load_id")
        load_filter = (
            load_id_col <= self.last_load()
            if load_id is None
            else load_id_col == load_id
        )
        return self.spark.table(self.name).where(load_filter).drop("load_id")

    def rejects(self) -> DataFrame:
        """Return the records rejected by committed loads, with their file, reason and load ID."""
        records_df = self.spark.read.schema(_REJECTS_SCHEMA).parquet(
            storage.join_path(self.folder, "loads")
        )
        rejected_df = records_df.where(
            ~col("accepted") & (col("load_id") <= self.last_load())
        )
        return rejected_df.dropna(subset="reason").drop("accepted")

    def write_next_load(
        self, df: DataFrame, accepted: Column | bool = True
    ) -> DataFrame:
        """Write the next load's data files and return all written rows.

        A single pass writes accepted rows to the load's partition and the rest to a sibling folder.
        Declared columns missing from `df` get their defaults; extra columns are kept in the files only.
        """
        self.require_current()

        def resolve_column(field: StructField) -> Column:
            default_expr = field.metadata.get("CURRENT_DEFAULT", "NULL")
            column = col(field.name) if field.name in df.columns else expr(default_expr)
            return column.cast(field.dataType)

        declared_columns = {field.name: resolve_column(field) for field in self.schema}
        typed_df = df.withColumns(declared_columns | {"accepted": lit(accepted)})
        folder = self._load_folder(self.last_load() + 1)
        writer = typed_df.write.partitionBy("accepted").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(folder, mode="overwrite", compression=PARQUET_CODEC)
        return self.spark.read.schema(typed_df.schema).parquet(folder)

    def adopt_folder(self, location: str) -> None:
        """Use an existing folder of Parquet files as the first load, without moving them."""
        qualified_path = storage.qualify_path(self.spark, location)
        storage.commit_with_note(
            self.spark, storage.join_path(self.folder, _ADOPTED), qualified_path
        )

    def commit_next_load(self, files_df: DataFrame | None = None) -> int:
        """Commit the written load by recording `files_df` in the load history; return its ID."""
        load_id = self.last_load() + 1
        files_df = self.ledger.read_batch(-1) if files_df is None else files_df
        self.register_loads([load_id])
        self.ledger.write(load_id, files_df.withColumn("load_id", lit(load_id)))
        return load_id

    def register_loads(self, load_ids: Sequence[int]) -> None:
        """Register the partitions of the given loads in the catalog."""
        partition_locations = {
            f"at_{n}": storage.join_path(self._load_folder(n), "accepted=true")
            for n in load_ids
        }
        if 0 in load_ids:
            external_location = storage.read_commit_note(
                self.spark, storage.join_path(self.folder, _ADOPTED)
            )
            partition_locations["at_0"] = (
                external_location or partition_locations["at_0"]
            )
        partition_specs = " ".join(
            f"PARTITION (load_id = {n}) LOCATION :at_{n}" for n in load_ids
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}",
                partition_locations,
            )

    def _load_folder(self, load_id: int) -> str:
        return storage.join_path(self.folder, "loads", f"load_id={load_id}")


class Warehouse:
    """A set of tables that share a root location and a catalog namespace.

    Replacing a table creates a new folder, `NAME/generation-N`. The old one is left for a retention
    policy to expire. Tables are registered in the catalog when opened, so later applications can
    find them even without a metastore.
    """

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        self.namespace = (
            namespace
            or "news_" + hashlib.sha256(self.location.encode()).hexdigest()[:12]
        )

    def table(self, name: str = NEWS_TABLE) -> LoadedTable:
        """Open a table defined in `LOADED_TABLE_SCHEMAS`. The table must already exist."""
        return self._open_loaded(name, self._require_folder(name))

    def create_table(self, name: str = NEWS_TABLE) -> LoadedTable:
        """Open a table defined in `LOADED_TABLE_SCHEMAS`, creating it empty if it does not exist."""
        folder = self._current_folder(name)
        return self._open_loaded(name, folder) if folder else self.replace_table(name)

    def replace_table(self, name: str = NEWS_TABLE) -> LoadedTable:
        """Create or replace the table as a new, empty generation with no load history."""
        folder = self._next_folder(name)
        storage.make_folder(self.spark, storage.join_path(folder, "loads"))
        storage.mark_committed(self.spark, folder)
        return self._open_loaded(name, folder)

    @contextmanager
    def replacing(self, name: str) -> Iterator[LoadedTable]:
        """Yield an empty staging table that replaces `name` only if the block succeeds."""
        folder = self._next_folder(name)
        storage.make_folder(self.spark, storage.join_path(folder, "loads"))
        staging_table = self._open_loaded(name, folder, suffix="_next")
        try:
            yield staging_table
        finally:
            self.spark.sql(f"DROP TABLE {staging_table.name}")
        storage.mark_committed(self.spark, folder)
        self._open_loaded(name, folder)

    def drop_results(self) -> None:
        """Drop every result table by committing a tombstone generation for it."""
        for name in set(
            storage.list_matching_names(self.spark, self.location, "*")
        ) - set(LOADED_TABLE_SCHEMAS):
            if self._current_folder(name):
                folder = self._next_folder(name)
                storage.write_text(
                    self.spark, storage.join_path(folder, _DROPPED_MARKER), ""
                )
                self.spark.sql(f"DROP TABLE IF EXISTS {self._own_entry(name)[0]}")
                storage.mark_committed(self.spark, folder)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result table and read it back. Readers see the previous generation until commit."""
        if name in LOADED_TABLE_SCHEMAS:
            raise SetupError(f"{name} is filled by loads and cannot hold a result")
        folder = self._next_folder(name)
        df.write.parquet(folder, compression=PARQUET_CODEC)
        storage.mark_committed(self.spark, folder)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read any warehouse table by name."""
        if name in LOADED_TABLE_SCHEMAS:
            return self.table(name).rows()
        folder = self._require_folder(name)
        return self.spark.table(self._attach(name, folder, "USING parquet", folder))

    def _open_loaded(self, name: str, folder: str, suffix: str = "") -> LoadedTable:
        table_ddl = f"({LOADED_TABLE_SCHEMAS[name]}, load_id BIGINT) USING parquet PARTITIONED BY (load_id)"
        full_name = self._attach(
            name, folder, table_ddl, storage.join_path(folder, "loads"), suffix
        )
        load_history = BatchTable.create(
            self.spark, storage.join_path(folder, "ledger"), _LOAD_HISTORY_SCHEMA
        )
        table = LoadedTable(self.spark, full_name, folder, load_history)
        if (last_load_id := table.last_load()) >= 0:
            registered_count = self.spark.sql(f"SHOW PARTITIONS {full_name}").count()
            table.register_loads(range(registered_count, last_load_id + 1))
        return table

    def _attach(
        self, name: str, folder: str, table_ddl: str, data_path: str, suffix: str = ""
    ) -> str:
        """Register this generation of the table in the catalog and return its qualified name."""
        full_name, registered_folder = self._own_entry(name, suffix)
        if registered_folder == folder:
            return full_name
        if registered_folder is None:
            create_sql = (
                f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION :location"
            )
            self.spark.sql(create_sql, {"location": self.location})
        else:
            # The tables are external, so this removes only the older generation's catalog entry.
            self.spark.sql(f"DROP TABLE {full_name}")
        create_sql = (
            f"CREATE TABLE {full_name} {table_ddl} LOCATION :data COMMENT :folder"
        )
        self.spark.sql(create_sql, {"data": data_path, "folder": folder})
        return full_name

    def _own_entry(self, name: str, suffix: str = "") -> tuple[str, str | None]:
        """Return a table's qualified name and its registered folder, if any.

        Raise `SetupError` if the catalog entry does not belong to this warehouse.
        """
        full_name = f"`{self.namespace}`.`{name}{suffix}`"
        registered_folder = _get_table_location(self.spark, full_name)
        if registered_folder is not None and not registered_folder.startswith(
            storage.join_path(self.location, name, "")
        ):
            raise SetupError(
                f"{full_name} belongs to something else; choose another namespace"
            )
        return full_name, registered_folder

    def _generations(self, name: str) -> list[int]:
        folders = storage.list_matching_names(
            self.spark, storage.join_path(self.location, name), f"{_GENERATION_PREFIX}*"
        )
        return sorted(
            int(folder.removeprefix(_GENERATION_PREFIX)) for folder in folders
        )

    def _folder(self, name: str, generation: int) -> str:
        return storage.join_path(
            self.location, name, f"{_GENERATION_PREFIX}{generation}"
        )

    def _next_folder(self, name: str) -> str:
        self._own_entry(name)
        return self._folder(name, max(self._generations(name), default=0) + 1)

    def _current_folder(self, name: str) -> str | None:
        folders_desc = (
            self._folder(name, generation)
            for generation in reversed(self._generations(name))
        )
        folder = next(
            (f for f in folders_desc if storage.is_committed(self.spark, f)), None
        )
        is_dropped = folder and storage.exists(
            self.spark, storage.join_path(folder, _DROPPED_MARKER)
        )
        return None if is_dropped else folder

    def _require_folder(self, name: str) -> str:
        folder = self._current_folder(name)
        if folder is None:
            raise MissingInputError(f"table {name} not found at {self.location}")
        return folder


def _get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the folder recorded in the table comment, or None if the table is not in the catalog."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).description or ""


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that is deleted when the application exits."""
    return Warehouse(spark, storage.create_scratch_folder(spark, "warehouse"))
