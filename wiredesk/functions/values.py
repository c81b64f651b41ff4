"""Column helpers for cleaning string values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    left,
    lit,
    nullif,
    regexp_extract,
    sha2,
    to_json,
    transform,
    unhex,
    when,
)

# Case-sensitive strings that are treated as null on load.
NULL_TOKENS = ("\\N", "NULL", "")

_PADDING_CHARS = "".join(map(chr, range(0x21)))
_INTEGER = r"\A\s*+([+-]?[0-9]{1,18})\s*+\z"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_if_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*tokens), text)


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing characters up to U+0020, matching the landing sink."""
    return btrim(text, lit(_PADDING_CHARS))


def lenient_integer(text: Column) -> Column:
    """Parse an integer with an optional sign and surrounding whitespace, defaulting to 0."""
    return coalesce(
        nullif(regexp_extract(text, _INTEGER, 1), lit("")).cast("long"), lit(0)
    )


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def digest(*values: Column | str) -> Column:
    """Hash the values into a 16-byte key that can be shuffled in place of long strings.

    The key is SHA-256 truncated to 128 bits, so collisions are negligible at any realistic scale.
    """
    serialized = to_json(array(*(col(v) if isinstance(v, str) else v for v in values)))
    return unhex(left(sha2(serialized, 256), lit(32)))


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
