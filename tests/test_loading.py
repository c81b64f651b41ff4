"""Test that each file is loaded exactly once across runs, failures and Spark applications."""

import logging
import os
from datetime import datetime, timedelta, timezone

import pytest

from tests.building import (
    CSV_HEADER,
    START_TIME,
    append_parquet_file,
    make_df,
    make_staged_files_df,
    write_files,
)
from tests.comparing import to_multiset
from tests.failures import delete_last_commit, stop_before_commit
from wiredesk.curation.versions import merge_articles
from wiredesk.errors import MissingInputError, SetupError
from wiredesk.plans import loading
from wiredesk.schemas import STAGED_FILE_SCHEMA
from wiredesk.sources.catalog_table import CatalogTable
from wiredesk.sources.files import stream_files
from wiredesk.sources.stage import ArchivedStage, FolderStage
from wiredesk.sources.warehouse import NEWS_TABLE, WIDE_TABLE, Warehouse
from wiredesk.streaming.running import await_queries


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the warehouse's folder"))


@pytest.fixture
def stage_with(spark, tmp_path):
    """Return a factory that stages a CSV (header and one article) per URL and returns the stage."""

    def stage_files(*urls):
        files = {
            f"{url}.csv": f"{CSV_HEADER}A title,Wire,2025-04-21,{url}\n" for url in urls
        }
        return FolderStage(spark, write_files(tmp_path / "stage", files))

    return stage_files


def collect_urls(df):
    return sorted(row.url for row in df.collect())


def test_scheduled_load_processes_only_pending_files_and_warns_on_rejects(
    warehouse, stage_with, caplog
):
    table = warehouse.create_table()
    with caplog.at_level(logging.WARNING):
        assert to_multiset(
            loading.run_scheduled_load(stage_with("a", "b"), warehouse)
        ) == to_multiset([(2, 2, 2, 2)])
    assert "2 records rejected" in caplog.text
    assert to_multiset(
        loading.run_scheduled_load(stage_with(), warehouse)
    ) == to_multiset([(2, 0, 0, 0)])
    assert to_multiset(
        loading.run_scheduled_load(stage_with("c"), warehouse)
    ) == to_multiset([(3, 1, 1, 1)])

    assert collect_urls(table.rows()) == ["a", "b", "c"]
    rejects = table.rejects().select("file_path", "reason", "load_id")
    assert to_multiset(rejects) == to_multiset(
        [("a.csv", "header", 0), ("b.csv", "header", 0), ("c.csv", "header", 2)]
    )


def test_scan_skips_loaded_files_even_if_pending_file_is_older(
    spark, stage_with, tmp_path
):
    stage = stage_with("loaded", "old").snapshot()
    os.utime(tmp_path / "stage" / "old.csv", (1e9, 1e9))
    (tmp_path / "stage" / "loaded.csv").unlink()
    records = stage.scan(skipped=make_df(spark, "file_path STRING", [("loaded.csv",)]))
    assert collect_urls(records) == ["old", "url"]


def test_scheduled_load_requires_table_and_non_empty_stage(
    spark, warehouse, stage_with, tmp_path
):
    with pytest.raises(MissingInputError, match="table"):
        loading.run_scheduled_load(stage_with("a"), warehouse)
    warehouse.create_table()
    other_stage = FolderStage(spark, str(tmp_path / "other"))
    with pytest.raises(MissingInputError, match="stage not found"):
        loading.run_scheduled_load(other_stage, warehouse)
    (tmp_path / "other").mkdir()
    with pytest.raises(MissingInputError, match="no file"):
        loading.run_scheduled_load(other_stage, warehouse)


def test_uncommitted_load_is_invisible_and_retried(warehouse, stage_with):
    table = warehouse.create_table()
    loading.load_pending(stage_with("a"), table)
    with stop_before_commit("ledger"):
        loading.load_pending(stage_with("b"), table)
    assert collect_urls(table.rows()) == ["a"]

    loading.load_pending(stage_with("c"), table)
    assert collect_urls(table.rows()) == ["a", "b", "c"]
    assert table.rejects().count() == table.ledger.read().count() == 3


def test_streaming_load_recovers_from_failures_and_loads_old_files(
    spark, warehouse, early_folds, tmp_path
):
    table = warehouse.create_table()
    input_dir = tmp_path / "inbox"

    def run_load(*urls):
        files = [
            (f"{url}.csv", START_TIME, f"{CSV_HEADER}A title,Wire,2025-04-21,{url}\n")
            for url in urls
        ]
        append_parquet_file(input_dir, "staged_files", files)
        if "c" in urls:
            os.utime(max(input_dir.iterdir()), (1e9, 1e9))
        stage = ArchivedStage(
            stream_files(spark, str(input_dir), "parquet", STAGED_FILE_SCHEMA)
        )
        await_queries(loading.start_loading(stage, table))

    run_load("a")
    with stop_before_commit("ledger"):
        run_load("b")
    run_load()
    delete_last_commit(table.checkpoint)
    run_load("c")
    run_load()

    assert collect_urls(table.rows()) == ["a", "b", "c"]
    counts = table.ledger.read().select(
        "status", "rows_parsed", "rows_loaded", "errors"
    )
    assert to_multiset(counts) == to_multiset([("partial", 2, 1, 1)] * 3)


def test_imported_ledger_skips_files_only_for_matching_table(
    spark, warehouse, stage_with
):
    ledger_entries = [("a.csv", NEWS_TABLE, START_TIME)] * 2 + [
        ("b.csv", WIDE_TABLE, START_TIME),
        ("gone.csv", NEWS_TABLE, START_TIME),
    ]
    existing_df = make_df(spark, "news_articles", [(None, None, None, "old")])
    table = loading.create_table_from_existing(
        warehouse,
        NEWS_TABLE,
        existing_df,
        make_df(spark, "load_ledger", ledger_entries),
    )
    loading.load_pending(stage_with("a", "b"), table)
    assert collect_urls(table.rows()) == ["b", "old"]


def test_rebuild_resets_rows_and_load_history(spark, warehouse, stage_with):
    loading.rebuild_warehouse(
        ArchivedStage(make_staged_files_df(spark, {"a.csv": ",,,old"})), warehouse
    )
    for _ in range(2):
        loading.rebuild_warehouse(stage_with("a"), warehouse)

    expected_row = ("A title", "Wire", START_TIME, "a")
    assert to_multiset(warehouse.read(NEWS_TABLE)) == to_multiset([expected_row])
    assert to_multiset(warehouse.read(WIDE_TABLE)) == to_multiset(
        [(*expected_row, None, None)]
    )
    assert collect_urls(
        spark.sql(f"SELECT url FROM {warehouse.namespace}.{NEWS_TABLE}")
    ) == ["a"]


def test_rebuild_drops_stored_results(spark, warehouse, stage_with):
    warehouse.store("final_report", spark.range(1))
    loading.rebuild_warehouse(stage_with("a"), warehouse)
    assert {table.name for table in spark.catalog.listTables(warehouse.namespace)} == {
        NEWS_TABLE,
        WIDE_TABLE,
    }
    with pytest.raises(MissingInputError):
        Warehouse(spark, warehouse.location, "after_rebuild").read("final_report")
    assert warehouse.store("final_report", spark.range(2)).count() == 2


def test_table_stays_readable_until_replacement_completes(spark, warehouse, stage_with):
    loading.load_pending(stage_with("old"), warehouse.create_table(WIDE_TABLE))
    new_stage = ArchivedStage(make_staged_files_df(spark, {"a.csv": ",,,new"}))
    with stop_before_commit("ledger"), warehouse.replacing(WIDE_TABLE) as table:
        loading.load_pending(new_stage, table)
    with warehouse.replacing(WIDE_TABLE) as table:
        loading.load_pending(new_stage, table)
        assert collect_urls(warehouse.read(WIDE_TABLE)) == ["old"]
    assert collect_urls(warehouse.read(WIDE_TABLE)) == ["new"]


def test_existing_directory_is_read_in_place(spark, warehouse, stage_with, tmp_path):
    existing_dir = append_parquet_file(
        tmp_path / "earlier", "news_articles", [(None, None, None, "old")]
    )
    loading.load_pending(
        stage_with("a"),
        loading.create_table_from_existing(warehouse, NEWS_TABLE, existing_dir),
    )
    assert not list(tmp_path.glob("**/load_id=0"))
    assert collect_urls(
        Warehouse(spark, warehouse.location, "adopter").read(NEWS_TABLE)
    ) == ["a", "old"]


def test_backfill_inserts_only_missing_rows_from_loaded_files(spark, warehouse):
    stage = ArchivedStage(
        make_staged_files_df(
            spark, {"a.csv": ",,,u\n" * 3 + ",,,v", "pending.csv": ",,,w"}
        )
    )
    existing_df = make_df(
        spark, "news_articles", [(None, None, None, url) for url in "uvv"]
    )
    ledger = make_df(spark, "load_ledger", [("a.csv", NEWS_TABLE, START_TIME)] * 2)
    table = loading.create_table_from_existing(
        warehouse, NEWS_TABLE, existing_df, ledger
    )
    with stop_before_commit("ledger"):
        loading.backfill_table(stage, table)
    assert to_multiset(loading.backfill_table(stage, table)) == to_multiset(
        [(None, None, None, "u", 3, 1, 2)]
    )
    assert loading.backfill_table(stage, table).isEmpty()
    assert collect_urls(table.rows()) == list("uuuvv")


@pytest.mark.parametrize("layout", ["parquet", "orc PARTITIONED BY (source)"])
def test_catalog_table_syncs_each_load_exactly_once(
    spark, warehouse, stage_with, layout
):
    table_name = f"their_{layout[:3]}"
    schema = "URL STRING, note STRING, title STRING, publishedAt TIMESTAMP_NTZ, source STRING"
    spark.sql(f"CREATE TABLE {table_name} ({schema}) USING {layout}")
    spark.sql(f"INSERT INTO {table_name} (url) VALUES ('old')")
    table = warehouse.create_table()
    target = CatalogTable(spark, table_name)
    for url in "ab":
        loading.load_pending(stage_with(url), table)
        with stop_before_commit("_drafts"):
            target.catch_up(table)
        target.catch_up(table)
    assert to_multiset(target.rows()) == to_multiset(
        [
            ("old", *[None] * 4),
            *((url, None, "A title", START_TIME, "Wire") for url in "ab"),
        ]
    )
    with pytest.raises(MissingInputError):
        CatalogTable(spark, "absent")


def test_report_timestamp_defaults_to_current_utc_time(spark, warehouse, stage_with):
    table = warehouse.create_table(WIDE_TABLE)
    loading.load_records(stage_with("a").scan(), table, use_defaults=True)
    articles = make_df(
        spark, "news_articles", [(None, "Wire", None, "b"), (None, "wire", None, "c")]
    )
    loading.populate_wide_table(
        articles,
        make_df(spark, "source_directory", [("Wire", "A wire", None, None)]),
        table,
    )

    rows = table.rows().orderBy("url").collect()
    assert [row.source_description for row in rows] == [None, "A wire", None]
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert all(
        abs(now - row.report_generated_at) < timedelta(minutes=10) for row in rows
    )


def test_tables_can_be_reopened_without_catalog_entries(spark, warehouse, stage_with):
    loading.load_pending(stage_with("a"), warehouse.create_table())
    warehouse.store("result", make_df(spark, "url STRING", [("first",)]))

    reopened = Warehouse(spark, warehouse.location, "later_application")
    loading.load_pending(stage_with("b"), reopened.table())
    assert collect_urls(reopened.read(NEWS_TABLE)) == ["a", "b"]
    assert collect_urls(reopened.read("result")) == ["first"]
    assert collect_urls(
        reopened.store("result", make_df(spark, "url STRING", [("second",)]))
    ) == ["second"]


def test_stored_result_is_overwritten_atomically(spark, warehouse):
    warehouse.store("result", spark.range(1))
    with stop_before_commit("result"):
        warehouse.store("result", spark.range(2))
    assert warehouse.read("result").count() == 1
    assert warehouse.store("result", spark.range(0)).count() == 0


def test_replaced_table_rejects_new_loads(warehouse, stage_with):
    stale_table = warehouse.create_table()
    warehouse.replace_table()
    with pytest.raises(MissingInputError, match="no longer"):
        loading.load_pending(stage_with("a"), stale_table)


def test_unrelated_table_with_same_name_is_not_replaced(spark, tmp_path):
    spark.sql("CREATE NAMESPACE shared_names")
    make_df(spark, "url STRING", [("theirs",)]).write.saveAsTable(
        f"shared_names.{NEWS_TABLE}"
    )
    with pytest.raises(SetupError):
        Warehouse(spark, str(tmp_path), "shared_names").replace_table()
    assert collect_urls(spark.table(f"shared_names.{NEWS_TABLE}")) == ["theirs"]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    location = str(tmp_path / "current")
    next_day = START_TIME + timedelta(days=1)
    existing = [
        ("old", "Wire", START_TIME, "later"),
        ("old", "Wire", START_TIME, "same"),
        ("old", "Wire", None, "undated"),
    ]
    incoming = [
        (None, None, next_day, "later"),
        ("new", "Wire", START_TIME, "same"),
        ("new", None, START_TIME, "undated"),
        ("new", None, None, "new"),
    ]
    merge_articles(make_df(spark, "news_articles", existing), location)
    with stop_before_commit("current"):
        merge_articles(make_df(spark, "news_articles", incoming), location)

    merged = merge_articles(make_df(spark, "news_articles", incoming), location).select(
        "url", "title", "outcome"
    )
    expected = [
        ("later", None, "updated"),
        ("same", "old", "kept"),
        ("undated", "new", "updated"),
        ("new", "new", "inserted"),
    ]
    assert to_multiset(merged) == to_multiset(expected)
    rerun_result = merge_articles(
        make_df(spark, "news_articles", incoming), location
    ).select("url", "title", "outcome")
    assert to_multiset(rerun_result) == to_multiset(
        (url, title, "kept") for url, title, _ in expected
    )
