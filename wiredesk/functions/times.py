"""Publication timestamp parsing and arithmetic, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    date_sub,
    expr,
    floor,
    lit,
    nullif,
    regexp_extract,
    unix_micros,
    weekday,
)

# ISO 8601: either a date, or a date and time with an optional UTC offset.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = rf"[T ]{_HOUR_MINUTE}(?::[0-5][0-9](?:\.[0-9]++)?)?"
_ISO_TIME = rf"\A({_DATE}(?:{_TIME}|\z))(?:Z|([+-]{_HOUR_MINUTE}))?\z"

_EPOCH = datetime(1970, 1, 1)


def wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 string as wall-clock time, ignoring any offset; null if invalid."""
    return nullif(regexp_extract(text, _ISO_TIME, 1), lit("")).try_cast("timestamp_ntz")


def utc_time(text: Column) -> Column:
    """Parse an ISO 8601 string as UTC, applying its offset if present; null if invalid."""
    offset = nullif(regexp_extract(text, _ISO_TIME, 2), lit(""))
    return wall_clock(text) - coalesce(
        offset.cast("interval hour to minute"), interval_literal(timedelta())
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; `lit` would interpret a datetime in the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal, truncated to whole seconds."""
    return expr(f"INTERVAL '{int(duration.total_seconds())}' SECOND")


def as_utc(zoned: Column) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(_EPOCH) + unix_micros(zoned) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def utc_now() -> Column:
    """Return the query start time as a TIMESTAMP_NTZ in UTC."""
    return as_utc(current_timestamp())


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(18, 6)")).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing `timestamp`, counted from the Unix epoch."""
    return floor(epoch_seconds(timestamp) / int(duration.total_seconds()))


def descending_time_key(timestamp: Column) -> Column:
    """Build an ascending sort key that puts the latest timestamp first, for use in sort structs."""
    return timestamp_ntz_literal(_EPOCH) - timestamp


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))
