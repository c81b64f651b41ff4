"""Parse records and fields from CSV text stored in a column.

Spark's CSV reader takes files and `from_csv` takes single records, so neither can parse a column
of whole file contents. These expressions apply the stage's dialect to such a column: comma
delimiters, optional double quotes escaped by doubling, no other escapes, and ignored padding.
All quantifiers are possessive, which keeps matching linear in time and constant in stack depth.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_PADDING = " \t"
_QUOTED_VALUE = r'"(?:[^"]++|"")*+"'
# An unclosed quote, or text after a closing quote, is treated as literal text.
_FIELD = rf"[ \t]*+(?:{_QUOTED_VALUE})?+[^,\n]*+"
_WELL_FORMED_FIELD = rf'[ \t]*+(?:{_QUOTED_VALUE}[ \t]*+\r?+|(?!")[^,\n]*+)'

# Match records whose quoted fields are all closed, so further input cannot change their boundaries.
_CLOSED_FIELD = rf'[ \t]*+(?:{_QUOTED_VALUE}|(?!"))[^,\n]*+'
_COMPLETE_RECORDS = re.compile(
    rf"(?>{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\n)*+".encode()
)

# Several representations of a chunk are in memory at once, and text uses up to 4 bytes per character.
CHUNK_BYTES = 128 << 10


def iter_csv_chunks(file: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield one or more chunks of roughly `chunk_bytes`, split at record boundaries."""
    buffer = file.read(chunk_bytes)
    while block := file.read(max(chunk_bytes, len(buffer) // 2)):
        end = _COMPLETE_RECORDS.match(buffer).end()
        if buffer[:end].strip(b" \t\r\n"):
            yield buffer[:end]
            buffer = buffer[end:]
        buffer += block
    yield buffer


def split_csv_records(text: Column) -> Column:
    """Split CSV text into raw records, including blank ones. Quoted newlines do not end a record."""
    return regexp_extract_all(text, lit(rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)\n?"), 1)


def is_blank(record: Column) -> Column:
    """Check whether a raw record is a blank line."""
    return record.rlike(r"\A[ \t]*+\r?\z")


def split_csv_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving padding and quotes."""
    line = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(line, ","))


def field_value(field: Column) -> Column:
    """Return a raw field's value with padding and enclosing quotes removed."""
    trimmed = btrim(field, lit(_PADDING))
    is_quoted = field.contains('"') & trimmed.like('"%"')
    unquoted = replace(
        substr(trimmed, lit(2), length(trimmed) - 2), lit('""'), lit('"')
    )
    return when(is_quoted, unquoted).otherwise(trimmed)


def has_valid_quoting(text: Column) -> Column:
    """Check whether every quoted field is closed, with only padding after its closing quote."""
    return text.rlike(rf"\A{_WELL_FORMED_FIELD}(?:[,\n]{_WELL_FORMED_FIELD})*+\z")
