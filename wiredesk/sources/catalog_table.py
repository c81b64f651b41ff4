"""Access by name to an existing table in the session catalog."""

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wiredesk.errors import BadInputError, MissingInputError, SetupError
from wiredesk.schemas import ARTICLE_COLUMNS
from wiredesk.sources import storage
from wiredesk.sources.warehouse import LoadedTable

_FILE_FORMATS = ("parquet", "orc", "json", "csv")


@dataclass(frozen=True)
class CatalogTable:
    """A readable catalog table or view. Only plain file-based tables support appends."""

    spark: SparkSession
    name: str

    def __post_init__(self):
        # This also rejects invalid identifiers, so the name is safe to interpolate into SQL.
        if not self.spark.catalog.tableExists(self.name):
            raise MissingInputError(f"table {self.name} not found in the catalog")

    def rows(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def catch_up(self, source: LoadedTable) -> None:
        """Append each load from `source` exactly once, even if interrupted and retried.

        A plain insert is not idempotent, so each load is first written to a hidden staging folder
        in the target table's layout. Its files are moved into the table once that write completes.
        """
        location = self._location()
        source_hash = hashlib.sha256(source.folder.encode()).hexdigest()[:16]
        staging_root = storage.join_path(location, "_drafts", source_hash)
        last_started_id = max(
            map(int, storage.list_matching_names(self.spark, staging_root, "[0-9]*")),
            default=0,
        )
        for load_id in range(last_started_id, source.last_load() + 1):
            folder = storage.join_path(staging_root, str(load_id))
            if not (staging_table := storage.read_commit_note(self.spark, folder)):
                staging_table = f"wiredesk_draft_{uuid.uuid4().hex}"
                self._write_draft(
                    source.rows(load_id),
                    staging_table,
                    storage.join_path(folder, staging_table),
                )
                storage.commit_with_note(self.spark, folder, staging_table)
            storage.move_part_files(
                self.spark, storage.join_path(folder, staging_table), location
            )
        if any(
            column.isPartition for column in self.spark.catalog.listColumns(self.name)
        ):
            self.spark.catalog.recoverPartitions(self.name)

    def _write_draft(self, df: DataFrame, staging_table: str, folder: str) -> None:
        columns = [name.lower() for name in self.spark.table(self.name).columns]
        if not set(ARTICLE_COLUMNS) <= set(columns):
            raise BadInputError(
                f"{self.name} needs the columns {', '.join(ARTICLE_COLUMNS)}"
            )
        aligned = df.select(
            *(name if name in df.columns else lit(None) for name in columns)
        )
        create_sql = f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION :folder"
        self.spark.sql(create_sql, {"folder": folder})
        try:
            aligned.write.insertInto(staging_table)
        finally:
            # The staging table is external, so dropping it preserves its files.
            self.spark.sql(f"DROP TABLE {staging_table}")

    def _location(self) -> str:
        description = self.spark.sql(f"DESCRIBE EXTENDED {self.name}")
        details = {row[0]: row[1] for row in description.collect()}
        if details.get("Provider", "").lower() not in _FILE_FORMATS:
            raise SetupError(
                f"{self.name} must be a table of {' or '.join(_FILE_FORMATS)} files"
            )
        return details["Location"]
