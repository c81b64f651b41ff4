"""Validate staged records and summarize load results.

A *scan* has the columns `file_path`, `is_record` and the four article fields as strings. A row with
`is_record` false is a placeholder that keeps a file with no records in the results.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    when,
)

from wiredesk.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    field_value,
    is_blank,
)
from wiredesk.functions.times import wall_clock
from wiredesk.functions.values import null_if_token, total
from wiredesk.operators.reuse import with_column_evaluated_once
from wiredesk.schemas import ARTICLE_COLUMNS


def split_raw_records(files: DataFrame, skip_header: bool = False) -> DataFrame:
    """Split files, given as rows of `file_path` and `file_text`, into one row per raw `record`.

    The optional `continues` column is true for every chunk of a file after the first.
    """
    records = split_csv_records(col("file_text"))
    if skip_header:
        non_blank = F.filter(records, lambda record: ~is_blank(record))
        is_continuation = (
            col("continues") if "continues" in files.columns else lit(False)
        )
        records = F.filter(non_blank, lambda _, index: is_continuation | (index > 0))
    lines = files.select("file_path", explode_outer(records).alias("record"))
    is_record = coalesce(~is_blank(col("record")), lit(False))
    return lines.withColumn("is_record", is_record)


def split_fields(lines: DataFrame) -> DataFrame:
    """Split `record` into its first four fields. Missing fields are null and extras are dropped."""
    fields, values = _build_field_columns()
    parsed = with_column_evaluated_once(lines, "_fields", fields).withColumns(values)
    return apply_null_tokens(parsed.drop("record", "_fields"))


def apply_null_tokens(records: DataFrame) -> DataFrame:
    """Convert null tokens in the four article fields to nulls."""
    return records.withColumns(
        {name: null_if_token(col(name)) for name in ARTICLE_COLUMNS}
    )


def validate_records(scan: DataFrame) -> DataFrame:
    """Add `published_time` and `reason`, which is null unless the record is rejected.

    A record is rejected only if its publication time is present but unparseable. Loads do not skip
    headers by default, so a header row fails the same check, with its own rejection reason.
    """
    raw_time = col("publishedat")
    parsed = with_column_evaluated_once(scan, "published_time", wall_clock(raw_time))
    reason = when(raw_time.rlike(r"(?i)\ApublishedAt\z"), "header").otherwise(
        "bad_time"
    )
    is_unparseable = raw_time.isNotNull() & col("published_time").isNull()
    return parsed.withColumn("reason", when(is_unparseable, reason))


def is_accepted() -> Column:
    """Return whether a row is a record that passed validation."""
    return col("is_record") & col("reason").isNull()


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the accepted records as typed columns, with their `file_path`."""
    return validated.where(is_accepted()).select(
        "file_path",
        "title",
        "source",
        col("published_time").alias("publishedat"),
        "url",
    )


def get_loadable_records(scan: DataFrame) -> DataFrame:
    """Validate a scan and return the records that a load would accept."""
    return get_accepted_records(validate_records(scan))


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected records as strings, with their `file_path` and `reason`."""
    return validated.where(col("reason").isNotNull()).select(
        "file_path", *ARTICLE_COLUMNS, "reason"
    )


def summarize_by_file(validated: DataFrame) -> DataFrame:
    """Count the parsed, loaded and rejected records per file.

    Each file gets a status of `loaded`, `partial` or `failed`.
    """
    counts = validated.groupBy("file_path").agg(
        count_if("is_record").alias("rows_parsed"),
        count_if(is_accepted()).alias("rows_loaded"),
        count("reason").alias("errors"),
    )
    status = (
        when(col("errors") == 0, "loaded")
        .when(col("rows_loaded") == 0, "failed")
        .otherwise("partial")
    )
    return counts.select(
        "file_path", status.alias("status"), "rows_parsed", "rows_loaded", "errors"
    )


def sum_file_results(results: DataFrame) -> DataFrame:
    """Sum per-file results into a single row. Empty input gives zeros."""
    return results.agg(
        count("*").alias("files_processed"),
        total("rows_loaded").alias("rows_loaded"),
        total("errors").alias("errors"),
    )


@cache
def _build_field_columns() -> tuple[Column, dict[str, Column]]:
    """Build the raw `_fields` and field value expressions. Cached to avoid rebuilding per load."""
    values = {
        name: field_value(get("_fields", i)) for i, name in enumerate(ARTICLE_COLUMNS)
    }
    return split_csv_fields(col("record")), values
