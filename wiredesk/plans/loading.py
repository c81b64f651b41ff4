"""Jobs that load staged files into typed warehouse tables.

Each file path is loaded once per table. Articles are not deduplicated across files.
"""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from wiredesk.functions.times import timestamp_ntz_literal, utc_now
from wiredesk.operators.articles import with_source_details
from wiredesk.operators.records import (
    summarize_by_file,
    is_accepted,
    validate_records,
    sum_file_results,
    get_loadable_records,
)
from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import repeat_rows
from wiredesk.schemas import ARTICLE_SCHEMA, ARTICLE_COLUMNS
from wiredesk.sources import storage
from wiredesk.sources.stage import (
    ArchivedStage,
    Stage,
    count_staged_files,
    filter_pending_files,
)
from wiredesk.sources.warehouse import NEWS_TABLE, WIDE_TABLE, LoadedTable, Warehouse
from wiredesk.streaming.running import start

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Summary counts for one load. The table's ledger records the same counts per file."""

    load_id: int
    files_processed: int
    rows_loaded: int
    errors: int


def load_records(
    records: DataFrame, table: LoadedTable, use_defaults: bool = False
) -> LoadResult:
    """Append the valid records from a stage scan to the table, in one pass with no shuffle.

    Rejected records are stored alongside the table and log a warning without failing the load.
    Columns other than the four in the files are set to null, or to their default if `use_defaults`.
    """
    return _commit_load(
        _write_load(_prepare_load_rows(records), table, use_defaults), table
    )


def load_pending(stage: Stage, table: LoadedTable) -> LoadResult:
    """Load the staged files that are not yet in the table's ledger."""
    return load_records(stage.scan(skipped=_read_loaded_paths(table)), table)


def load_if_pending(stage: Stage, table: LoadedTable) -> LoadResult | None:
    """Like `load_pending`, but return None without committing a load if there are no new files."""
    stage = stage.snapshot()
    if filter_pending_files(
        stage.paths(), stage.pattern, _read_loaded_paths(table)
    ).isEmpty():
        return None
    return load_pending(stage, table)


def run_scheduled_load(
    stage: Stage, warehouse: Warehouse, table_name: str = NEWS_TABLE
) -> DataFrame:
    """Check that the table exists and the stage has files, then load the pending files.

    Returns one row of totals: `files_staged`, `files_processed`, `rows_loaded` and `errors`.
    """
    table = warehouse.table(table_name)
    stage = stage.snapshot()
    staged_count = count_staged_files(stage)
    totals = sum_file_results(
        table.ledger.read_batch(load_pending(stage, table).load_id)
    )
    return totals.select(lit(staged_count).cast("long").alias("files_staged"), "*")


def start_loading(
    stage: ArchivedStage, table: LoadedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start loading an archived stage's `files` stream, committing one load per micro-batch.

    The checkpoint only avoids rereading files. The exactly-once guarantee comes from the ledger:
    a replayed batch skips the files listed there, even if the checkpoint has been lost.
    """
    table.require_current()

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_pending(replace(stage, files=batch_df), table)

    return start(
        stage.files.writeStream.foreachBatch(load_batch),
        table.checkpoint,
        trigger_interval,
    )


def rebuild_warehouse(stage: Stage, warehouse: Warehouse) -> list[LoadResult]:
    """Run a full refresh of both tables from the stage and drop the namespace's stored results.

    The stage is parsed once. The old tables stay readable until the new ones are populated.
    """
    with warehouse.replacing(NEWS_TABLE) as news, warehouse.replacing(
        WIDE_TABLE
    ) as wide:
        parsed_df = _write_load(_prepare_load_rows(stage.scan()), news)
        results = [
            _commit_load(parsed_df, news),
            _commit_load(_write_load(parsed_df, wide), wide),
        ]
    warehouse.drop_results()
    return results


def create_table_from_existing(
    warehouse: Warehouse,
    table_name: str,
    source: DataFrame | str,
    ledger: DataFrame | None = None,
) -> LoadedTable:
    """Bootstrap a table from previously loaded data, given as a DataFrame or a Parquet path.

    A Parquet folder is referenced in place and must not be moved. Other sources are copied.
    `ledger` (`file_path`, `target_table`, `loaded_at`) lists the files that must not be reloaded.
    """
    table = warehouse.replace_table(table_name)
    if ledger is not None:
        table_entries = ledger.where(col("target_table") == table_name)
        ledger = table_entries.groupBy("file_path").agg(
            F.max("loaded_at").alias("loaded_at")
        )
    if isinstance(source, DataFrame):
        table.write_next_load(source)
    elif storage.is_file(warehouse.spark, source):
        table.write_next_load(
            warehouse.spark.read.schema(ARTICLE_SCHEMA).parquet(source)
        )
    else:
        table.adopt_folder(source)
    table.commit_next_load(ledger)
    return table


def backfill_table(stage: Stage, table: LoadedTable) -> DataFrame:
    """Backfill missing rows from staged files that the ledger already marks as loaded.

    Returns each missing row with its `expected_copies`, `table_copies` and `added_copies`. The rows
    are committed as one load, so a retry neither drops nor duplicates them and a rerun is a no-op.
    """
    stage = stage.snapshot()
    pending_files = filter_pending_files(
        stage.paths(), stage.pattern, _read_loaded_paths(table)
    )
    expected_df, actual_df = (
        df.select(*ARTICLE_COLUMNS, lit(is_expected).alias("is_expected"))
        for df, is_expected in (
            (get_loadable_records(stage.scan(skipped=pending_files)), True),
            (table.rows(), False),
        )
    )
    counts = (
        expected_df.union(actual_df)
        .groupBy(*ARTICLE_COLUMNS)
        .agg(
            count_if("is_expected").alias("expected_copies"),
            count_if(~col("is_expected")).alias("table_copies"),
        )
    )
    missing_df = counts.withColumn(
        "added_copies", col("expected_copies") - col("table_copies")
    )
    missing_df = stored(missing_df.where(col("added_copies") > 0), "backfill")
    if not missing_df.isEmpty():
        table.write_next_load(
            repeat_rows(missing_df, "added_copies").select(*ARTICLE_COLUMNS)
        )
        table.commit_next_load()
    return missing_df


def populate_wide_table(
    articles: DataFrame,
    source_directory: DataFrame,
    table: LoadedTable,
    generated_at: datetime | None = None,
) -> None:
    """Append the articles with their source description and `generated_at` (default: now)."""
    enriched_df = with_source_details(
        articles.select(*ARTICLE_COLUMNS), source_directory, "source_description"
    )
    if generated_at is not None:
        enriched_df = enriched_df.withColumn(
            "report_generated_at", timestamp_ntz_literal(generated_at)
        )
    table.write_next_load(enriched_df)
    table.commit_next_load()


def _prepare_load_rows(records: DataFrame) -> DataFrame:
    """Validate records and parse their timestamps. Rejects keep the raw value in `time_text`."""
    time_columns = {
        "publishedat": col("published_time"),
        "time_text": when(~is_accepted(), col("publishedat")),
    }
    return validate_records(records).withColumns(time_columns).drop("published_time")


def _write_load(
    df: DataFrame, table: LoadedTable, use_defaults: bool = False
) -> DataFrame:
    if not use_defaults:
        missing_columns = [
            name for name in table.schema.names if name not in df.columns
        ]
        df = df.withColumns(dict.fromkeys(missing_columns, lit(None)))
    return table.write_next_load(df, is_accepted())


def _commit_load(written_df: DataFrame, table: LoadedTable) -> LoadResult:
    # Derive the ledger counts from the written data so that the two are always consistent.
    load_id = table.commit_next_load(
        summarize_by_file(written_df).withColumn("loaded_at", utc_now())
    )
    result = LoadResult(
        load_id, *sum_file_results(table.ledger.read_batch(load_id)).first()
    )
    logger.log(
        logging.WARNING if result.errors else logging.INFO,
        "load %d of %s: %d files, %d rows loaded, %d records rejected",
        result.load_id,
        table.name,
        result.files_processed,
        result.rows_loaded,
        result.errors,
    )
    return result


def _read_loaded_paths(table: LoadedTable) -> DataFrame:
    return table.ledger.read().select("file_path")
