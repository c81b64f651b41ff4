"""Recover articles from staged files that the loader skips or would parse incorrectly.

Corrupt files are parsed record by record. Well-formed records follow the loader's parsing rules.
If no well-formed record starts on a line, only that line is treated as malformed, so adjacent
records are unaffected. The fields of a malformed line are located relative to its publication
timestamp, the only field with a known format.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

from wiredesk.functions.csv_text import (
    split_csv_fields,
    field_value,
    has_valid_quoting,
    is_blank,
)
from wiredesk.operators.records import apply_null_tokens, validate_records
from wiredesk.operators.reuse import with_column_evaluated_once
from wiredesk.schemas import ARTICLE_COLUMNS
from wiredesk.sources.stage import CSV_PATTERN, matches

# An interrupted writer leaves its file under a temporary name.
UNFINISHED_PATTERN = r".*\.csv\.tmp"

_PAD = r"[ \t]*+"
_TIME = rf'{_PAD}"?[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[^,\n]*+'
_NO_TIME = rf'(?!.*,{_TIME}){_PAD}"?(?:NULL|\\N)?"?{_PAD}(?=,)'


def _field_pattern(content_pattern: str) -> str:
    return rf'{_PAD}(?:"(?:{content_pattern})*+"{_PAD}\r?+|(?!")[^,\n]*+)'


def _record_pattern(field: str) -> str:
    return rf"{field}(?:,{field})*+(?:\n|\z)"


_ONE_LINE_FIELD = _field_pattern(r'[^"\n]++|""')
# A multiline field containing a timestamp field indicates an unclosed quote spanning records.
_MULTI_LINE_FIELD = _field_pattern(rf'[^",]++|""|,(?!{_TIME})')
_BACKSLASH_FIELD = _field_pattern(rf'[^",\\]++|\\["\\]|,(?!{_TIME})')
_AFTER_TITLE = rf"{_PAD},{_ONE_LINE_FIELD},{_TIME}"
# The second line continues the first if its title ends with an unmatched closing quote.
_BROKEN_TWO_LINE_TITLE = (
    rf'{_PAD}"(?![^\n]*,{_TIME})[^\n]*+\n'
    rf'(?:[^"\n]*+"(?!{_AFTER_TITLE})[^"\n]*+")*+[^"\n]*+"{_AFTER_TITLE}[^\n]*+\n?'
)
_NEXT_RECORD = r"(?!\z)(?:{})".format(
    "|".join(
        [
            *map(
                _record_pattern, (_ONE_LINE_FIELD, _BACKSLASH_FIELD, _MULTI_LINE_FIELD)
            ),
            _BROKEN_TWO_LINE_TITLE,
            r"[^\n]*+\n?",
        ]
    )
)
# Matches a possibly truncated file in which all quotes inside fields are backslash-escaped.
_BACKSLASH_FILE = (
    rf'\A(?:{_BACKSLASH_FIELD}[,\n])*+(?:{_BACKSLASH_FIELD}|"(?:[^"\\]++|\\.?)*+)\z'
)
_TRAILING_FIELDS = rf',({_TIME}|{_NO_TIME})(?:,({_PAD}"[^"]*+"{_PAD}(?![^,])|[^,]*+))?'
_WELL_FORMED_TITLE = rf'(?s)\A({_ONE_LINE_FIELD}),({_PAD}".*?|[^,]*+){_TRAILING_FIELDS}'
_BROKEN_TITLE = rf"(?s)\A(.*?),({_ONE_LINE_FIELD}|[^,]*+){_TRAILING_FIELDS}"


def salvage_records(files: DataFrame) -> DataFrame:
    """Return every non-header record from corrupt files, with its `file_path` and `repair`.

    A file is corrupt if it was partially written or is a CSV file with invalid quoting. Recovered
    records have typed article columns and a `repair` of `none`, `backslash_quotes` or
    `stray_quotes`. Other records keep only their raw `lost_text`, and `repair` gives the reason:
    `cut_off` if truncated, `bad_time` if the loader would reject them anyway, or `beyond_repair`.
    """
    text, record = col("file_text"), col("record")
    is_corrupt = matches(UNFINISHED_PATTERN) | (
        matches(CSV_PATTERN) & ~has_valid_quoting(text)
    )
    corrupt_files = with_column_evaluated_once(files, "is_damaged", is_corrupt).where(
        "is_damaged"
    )
    uses_backslash_escapes = text.rlike(r'\\"[^",\r\n]') & text.rlike(_BACKSLASH_FILE)
    records = with_column_evaluated_once(
        corrupt_files, "escapes", uses_backslash_escapes
    ).select(
        "file_path",
        "escapes",
        explode(regexp_extract_all(text, lit(_NEXT_RECORD), 0)).alias("record"),
    )
    classified = with_column_evaluated_once(
        records.where(~is_blank(record)), "repair", _classify_repair(record)
    )
    parsed = with_column_evaluated_once(
        classified, "fields", _extract_fields(record, col("repair"))
    )
    fields = {name: get("fields", index) for index, name in enumerate(ARTICLE_COLUMNS)}
    validated = validate_records(apply_null_tokens(parsed.withColumns(fields)))

    is_recovered = col("fields").isNotNull() & col("reason").isNull()
    typed_records = validated.where(~col("reason").eqNullSafe("header")).withColumn(
        "publishedat", col("published_time")
    )
    return typed_records.select(
        "file_path",
        *(when(is_recovered, col(name)).alias(name) for name in ARTICLE_COLUMNS),
        coalesce("reason", "repair").alias("repair"),
        when(~is_recovered, record).alias("lost_text"),
    )


def salvage_articles(files: DataFrame) -> DataFrame:
    """Return only the records that `salvage_records` successfully recovers."""
    return salvage_records(files).where(col("lost_text").isNull()).drop("lost_text")


def _classify_repair(record: Column) -> Column:
    is_well_formed = has_valid_quoting(record)
    is_escaped = record.contains("\\") & record.rlike(
        rf"\A{_record_pattern(_BACKSLASH_FIELD)}\z"
    )
    has_escape = record.rlike(r'\\["\\]')
    has_unclosed_quote = ~is_well_formed & record.rlike(
        rf'(?:\A|,){_PAD}"(?:[^"]++|"")*+\z'
    )
    is_truncated = ~record.endswith("\n") & (
        matches(UNFINISHED_PATTERN) | has_unclosed_quote
    )
    return (
        when(is_truncated, "cut_off")
        .when(
            is_escaped & has_escape & (col("escapes") | ~is_well_formed),
            "backslash_quotes",
        )
        .when(is_well_formed, "none")
        .when(record.rlike(_BROKEN_TITLE), "stray_quotes")
        .otherwise("beyond_repair")
    )


def _extract_fields(record: Column, repair_type: Column) -> Column:
    """Return a record's field values, or null if it cannot be recovered."""
    line = regexp_replace(record, r"\r?\n\z", "")
    escaped = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_BACKSLASH_FIELD}),"), 1
    )

    def extract_groups(pattern: str) -> Column:
        return array(*(regexp_extract(line, pattern, group) for group in (1, 2, 3, 4)))

    misquoted = when(line.rlike(_WELL_FORMED_TITLE), extract_groups(_WELL_FORMED_TITLE))
    misquoted = misquoted.otherwise(extract_groups(_BROKEN_TITLE))
    return (
        when(repair_type == "none", transform(split_csv_fields(line), field_value))
        .when(repair_type == "backslash_quotes", transform(escaped, _unescape_field))
        .when(repair_type == "stray_quotes", transform(misquoted, _unquote_field))
    )


def _unescape_field(field: Column) -> Column:
    trimmed = btrim(field, lit(" \t"))
    unescaped = regexp_replace(trimmed, r'\\(["\\])|"', "$1")
    return when(trimmed.startswith('"'), unescaped).otherwise(trimmed)


def _unquote_field(field: Column) -> Column:
    """Strip a field's opening quote, and its closing quote if present and not doubled."""
    trimmed = btrim(field, lit(" \t"))
    rest = substr(trimmed, lit(2))
    is_unclosed = rest.rlike(r'\A(?:[^"]++|"")*+\z')
    unquoted = when(is_unclosed, rest).otherwise(
        regexp_replace(rest, r'"(?=[^"]*+\z)', "")
    )
    return when(
        trimmed.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(trimmed)
