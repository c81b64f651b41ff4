"""Load monitoring: run totals, file backlog and end-to-end article reconciliation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    struct,
    to_date,
    when,
)

from wiredesk.functions.times import seconds_between, utc_time
from wiredesk.functions.values import lenient_integer, total
from wiredesk.operators.messages import extract_sent_urls
from wiredesk.operators.polls import polled_articles
from wiredesk.operators.records import validate_records, get_loadable_records
from wiredesk.operators.reuse import checkpoint_reliably, with_column_evaluated_once
from wiredesk.operators.skew import with_group_aggregates
from wiredesk.sources.stage import Stage
from wiredesk.sources.warehouse import LOADED_TABLE_SCHEMAS


def aggregate_load_results(load_results: DataFrame) -> DataFrame:
    """Aggregate positional load results (file, rows, errors) into totals per load.

    Rows with fewer than three fields are status messages and are not counted. Unparseable counters
    are treated as 0.
    """
    is_file_result = array_size("result_fields") >= 3

    def sum_field(index: int) -> Column:
        counter = lenient_integer(get("result_fields", index)).cast("decimal(28, 0)")
        return total(when(is_file_result, counter))

    return load_results.groupBy("load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        count_if(is_file_result).alias("files_processed"),
        sum_field(1).try_cast("long").alias("rows_loaded"),
        sum_field(2).try_cast("long").alias("errors"),
        (sum_field(2) > 0).alias("has_errors"),
    )


def get_file_load_status(stage: Stage, ledger: DataFrame) -> DataFrame:
    """Classify each file, per table, as `pending`, `loaded`, `reloaded` or `gone` from the stage."""
    files = stage.listing()
    expected_loads = files.where("matches_pattern").select(
        explode(lit(list(LOADED_TABLE_SCHEMAS))).alias("target_table"), "file_path"
    )
    history = (
        expected_loads.unionByName(ledger, allowMissingColumns=True)
        .groupBy("target_table", "file_path")
        .agg(
            count_distinct("loaded_at").alias("loads"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    state = (
        when(col("loads") == 0, "pending")
        .when(col("size_bytes").isNull(), "gone")
        .when(col("loads") > 1, "reloaded")
        .otherwise("loaded")
    )
    return history.join(
        files.select("file_path", "size_bytes"), "file_path", "left"
    ).select(
        "target_table",
        "file_path",
        state.alias("file_state"),
        "loads",
        "last_loaded_at",
        "size_bytes",
    )


def find_duplicate_files(stage: Stage) -> DataFrame:
    """Find files already staged under another path, and count the rows they would duplicate.

    Loads are tracked by path, so these files load again. Files with no loadable rows are excluded.
    """
    files = checkpoint_reliably(stage.listing().where("matches_pattern"))
    earliest_file = F.min, struct("modified_at", "file_path")
    duplicates = checkpoint_reliably(
        with_group_aggregates(files, "content_md5", ["file_path"], first=earliest_file)
        .select("file_path", col("first.file_path").alias("first_path"))
        .where(col("file_path") != col("first_path"))
    )
    originals = files.join(duplicates, "file_path", "anti").select("file_path")
    by_file = get_loadable_records(stage.scan(skipped=originals)).groupBy("file_path")
    return duplicates.join(by_file.agg(count("*").alias("doubled_rows")), "file_path")


def summarize_timezone_shifts(stage: Stage) -> DataFrame:
    """Summarize, per affected source, the shift from UTC caused by dropping time zones on load.

    `shifted` counts timestamped records with a non-zero UTC offset. `wrong_day` counts those whose
    loaded date differs from their UTC date as a result.
    """
    timestamped = validate_records(stage.scan()).dropna(subset="published_time")
    loaded_ts = col("published_time")
    utc_ts = col("utc")
    return (
        with_column_evaluated_once(timestamped, "utc", utc_time(col("publishedat")))
        .groupBy("source")
        .agg(
            count("*").alias("records"),
            count_if(loaded_ts != utc_ts).alias("shifted"),
            count_if(to_date(loaded_ts) != to_date(utc_ts)).alias("wrong_day"),
            F.max(F.abs(seconds_between(utc_ts, loaded_ts))).alias("largest_shift_s"),
        )
        .where(col("shifted") > 0)
    )


def reconcile_url_counts(
    responses: DataFrame, messages: DataFrame, stage: Stage, articles: DataFrame
) -> DataFrame:
    """Count each URL in the feed, topic, stage and table, and report the last hop it reached.

    The hops are unioned and counted in one aggregation, which needs one shuffle and no join.
    """
    hops = {
        "feed": polled_articles(responses),
        "topic": extract_sent_urls(messages),
        "stage": get_loadable_records(stage.scan()),
        "table": articles,
    }
    occurrences = reduce(
        DataFrame.unionAll,
        (df.select("url", lit(hop).alias("hop")) for hop, df in hops.items()),
    )
    counts = (
        occurrences.where(col("url").isNotNull())
        .groupBy("url")
        .agg(*(count_if(col("hop") == hop).alias(f"in_{hop}") for hop in hops))
    )
    last_hop = coalesce(*(when(col(f"in_{hop}") > 0, hop) for hop in reversed(hops)))
    return counts.withColumn("last_hop", last_hop)
