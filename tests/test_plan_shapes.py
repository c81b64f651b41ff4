"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from wiredesk.catalog import QUERIES
from wiredesk.errors import SetupError
from wiredesk.operators.messages import decode_messages
from wiredesk.plans.reporting import build_report
from wiredesk.sources import storage
from wiredesk.sources.dataset import read_stage, read_table, read_tables
from wiredesk.sources.stage import FolderStage

UNSCALABLE_OPERATORS = re.compile(
    "EvalPython|CartesianProduct|NestedLoopJoin|Exchange SinglePartition"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "page_cap",
        "load_file_results",
        "delivery_reconciliation",
        "message_schema_drift",
        "topic_offset_gaps",
        "coverage_rollup",
        "syndicated_headlines",
        "source_fill_from_host",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition_exchange(
    spark, awkward_dir, plan_of, name
):
    assert not UNSCALABLE_OPERATORS.search(plan_of(QUERIES[name](spark, awkward_dir)))


def test_report_uses_equi_join(spark, awkward_dir, plan_of, many_tasks):
    plan = plan_of(
        build_report(*read_tables(spark, awkward_dir, "extract_lines", "news_articles"))
    )
    assert "SortMergeJoin" in plan and not UNSCALABLE_OPERATORS.search(plan)


def test_messages_are_parsed_once_regardless_of_downstream_filters(
    spark, awkward_dir, plan_of
):
    articles_df = decode_messages(read_table(spark, awkward_dir, "topic_messages"))
    # The second from_json belongs to the branch for values that Spark would otherwise reformat.
    for df in (articles_df, articles_df.where(col("url") != col("title"))):
        assert plan_of(df).count("from_json") == 2


def test_large_stage_is_parsed_without_shuffle(spark, awkward_dir, plan_of):
    assert "Exchange" not in plan_of(
        read_stage(spark, awkward_dir, for_parsing=False).scan()
    )


def test_folder_scan_shuffles_paths_but_not_records(
    spark, tmp_path, plan_of, many_tasks
):
    loaded_paths_df = spark.range(3).select(col("id").cast("string").alias("file_path"))
    plan = plan_of(FolderStage(spark, str(tmp_path)).scan(skipped=loaded_paths_df))
    downstream_plan, _, upstream_plan = plan.partition("MapInArrow")
    assert "Exchange" not in downstream_plan and "LeftAnti" in upstream_plan


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("topic_offset_gaps", "msg_value"),
        ("source_daily_volume", "title"),
        ("stage_file_count", "file_text"),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_dir, plan_of, name, unused):
    assert unused not in plan_of(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize("name", ["trending_words", "headline_search"])
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, awkward_dir, plan_of, name
):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, awkward_dir))
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get(storage.CHECKPOINT_DIR_KEY) in storage.create_scratch_folder(
        spark, "test"
    )


def test_cluster_without_shared_folder_raises_setup_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
