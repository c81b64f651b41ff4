"""Join two tables that describe the same entities and have overlapping column names."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from wiredesk.errors import BadInputError
from wiredesk.functions.values import quoted_col
from wiredesk.operators.tiled_join import ROWS_PER_TILE, tiled_join

# The (left, right) suffixes appended to column names present on both sides.
SUFFIXES = ("_x", "_y")


def require_unique_names(names: Iterable[str], error_message: str) -> None:
    """Raise `BadInputError` if `names` contains duplicates."""
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise BadInputError(f"{error_message}: {', '.join(duplicates)}")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names, leaving the values unchanged."""
    names = [name.lower() for name in df.columns]
    require_unique_names(names, "column names collide in lower case")
    return df.toDF(*names)


def suffix_shared_columns(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to the columns present in both tables, except the join key."""
    shared = (set(left.columns) & set(right.columns)) - {key}
    left, right = (
        df.toDF(*(name + suffix if name in shared else name for name in df.columns))
        for df, suffix in zip((left, right), SUFFIXES)
    )
    names = [name for name in left.columns + right.columns if name != key]
    require_unique_names(names, "column names collide once suffixed")
    return left, right


def align_join_columns(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Lowercase column names, check that both tables have `key`, and suffix shared columns."""
    left = lowercase_columns(left)
    right = lowercase_columns(right)
    for side, df in (("left", left), ("right", right)):
        if key not in df.columns:
            raise BadInputError(
                f"the {side} side has no {key} column, only {df.columns}"
            )
    return suffix_shared_columns(left, right, key)


def merge_tables(
    left: DataFrame,
    right: DataFrame,
    key: str = "url",
    null_keys_match: bool = True,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner join on exact `key` equality; duplicate keys produce one row per matching pair.

    The join is null-safe by default. Every unparseable message yields a null URL, so on large, dirty
    inputs null-key pairs can outnumber real matches. Pass `null_keys_match=False` to exclude them.
    """
    left, right = align_join_columns(left, right, key)
    if not null_keys_match:
        left, right = (df.where(quoted_col(key).isNotNull()) for df in (left, right))
    return tiled_join(left, right, key, rows_per_tile)
