"""Repair rules for records rejected during a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    timestamp_seconds,
    when,
)

from wiredesk.functions.times import as_utc, wall_clock
from wiredesk.functions.urls import extract_host
from wiredesk.operators.records import validate_records, get_rejected_records
from wiredesk.operators.skew import salted_left_join
from wiredesk.schemas import ARTICLE_COLUMNS
from wiredesk.sources.stage import Stage

_MONTH_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})"
_RELATIVE_TIME_PATTERN = r"\A([0-9]{1,4}) (minute|hour|day)s? ago\z"
_MINUTES_PER_UNIT = {"minute": 1, "hour": 60, "day": 24 * 60}


def repair_rejects(stage: Stage) -> DataFrame:
    """Return rejected records with a recoverable timestamp as typed rows, tagged by `repair` type.

    - `epoch_seconds`: a ten-digit Unix timestamp, interpreted as UTC.
    - `month_first`: a date in MM/DD/YYYY format.
    - `age`: e.g. "7 hours ago", relative to the file's modification time, so only approximate.
    - `url_first`: the record's fields are in the order url, title, source, timestamp.
    """
    rejects = get_rejected_records(validate_records(stage.scan())).where(
        col("reason") == "bad_time"
    )
    file_mtimes = stage.listing().select("file_path", "modified_at")
    raw_ts = col("publishedat")

    def try_repair(
        repair_type: str,
        ts: Column,
        source_cols: tuple[str, str, str] = ("title", "source", "url"),
    ) -> Column:
        title, source, url = map(col, source_cols)
        fields = (
            value.alias(name)
            for value, name in zip((title, source, ts, url), ARTICLE_COLUMNS)
        )
        return when(ts.isNotNull(), struct(*fields, lit(repair_type).alias("repair")))

    epoch_seconds = when(raw_ts.rlike(r"\A[0-9]{10}\z"), raw_ts).cast("long")
    url_first_ts = when(extract_host(col("title")).isNotNull(), wall_clock(col("url")))
    repaired = coalesce(
        try_repair("epoch_seconds", as_utc(timestamp_seconds(epoch_seconds))),
        try_repair(
            "month_first",
            wall_clock(regexp_replace(raw_ts, _MONTH_FIRST_PATTERN, "$3-$1-$2")),
        ),
        try_repair("age", col("modified_at") - _parse_relative_time(raw_ts)),
        try_repair(
            "url_first", url_first_ts, source_cols=("source", "publishedat", "title")
        ),
    )
    rejects_with_mtime = salted_left_join(
        rejects, file_mtimes, "file_path", ARTICLE_COLUMNS
    )
    return rejects_with_mtime.select(
        "file_path", inline(array_compact(array(repaired)))
    )


def _parse_relative_time(text: Column) -> Column:
    amount, unit = (
        nullif(regexp_extract(text, _RELATIVE_TIME_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    unit_minutes = coalesce(
        *(when(unit == name, mins) for name, mins in _MINUTES_PER_UNIT.items())
    )
    return make_dt_interval(mins=amount.cast("int") * unit_minutes)
