"""Salted joins and group aggregates that stay parallel when keys are skewed.

Salts are always derived from the row's content, never random, so a task retried after executor
loss sends each row to the same partition as before.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from wiredesk.functions.values import total

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
MergeableAggregate = tuple[Callable[[Column | str], Column], Column | str]

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_COPIES_PER_PART = 100_000
_DIMENSION_REPLICATION_FACTOR = 32
_MIN_ROWS_PER_PART = 100
_SALT = "_salt"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(salt_cols: Sequence[Column | str], num_salts: Column | int) -> Column:
    """Hash `salt_cols` to a deterministic salt in [0, `num_salts`)."""
    return pmod(xxhash64(*salt_cols), lit(num_salts)).cast("int")


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to `count` - 1."""
    return explode(sequence(lit(0), count - 1))


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its `count_col`, which must be positive. Large counts span many tasks."""
    chunks = rows.withColumn(
        _SALT, explode_range(ceil(col(count_col) / _COPIES_PER_PART))
    )
    num_copies = least(
        col(count_col) - col(_SALT) * _COPIES_PER_PART, lit(_COPIES_PER_PART)
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(rows), *chunks.columns)
    return repartitioned.withColumn(_SALT, explode_range(num_copies)).drop(_SALT)


def fits_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Measure the rows' uncompressed size and return whether it is within the broadcast limit."""
    size_bytes = total(octet_length(to_json(struct("*"))))
    return rows.agg(size_bytes).first()[0] <= limit_bytes


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    salt_cols: Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a table or stream with a lookup table that is expected, but not guaranteed, to be small.

    A dimension within the limit is broadcast. A larger one is replicated for a salted sort-merge
    join, in which `salt_cols` distributes each key's rows across the replicas.
    """
    if fits_broadcast(dimension, limit_bytes):
        return rows.join(broadcast(dimension), key, how)
    replicated = dimension.withColumn(
        _SALT, explode_range(lit(_DIMENSION_REPLICATION_FACTOR))
    )
    salted = rows.withColumn(_SALT, salt(salt_cols, _DIMENSION_REPLICATION_FACTOR))
    return salted.join(replicated.hint("merge"), [key, _SALT], how).drop(_SALT)


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join potentially skewed `rows` to a large lookup table with one row per key.

    Each lookup row is replicated only for the salts that occur, so rare keys cost nothing extra.
    """
    salted = rows.withColumn(_SALT, salt(salt_cols, _get_num_salts(rows)))
    replicated = salted.select(key, _SALT).distinct().join(lookup, key)
    return salted.join(replicated, [key, _SALT], "left").drop(_SALT)


class SkewedKeys:
    """Detects hot keys and provides joins that salt only those keys.

    `counts` is a materialized table with each `key`'s row count in `members`. A hot key holds more
    than a quarter of an average partition, so there are at most four per partition. Their hashes
    are inlined in the plan as literals, so computing a row's salt needs no lookup table.
    """

    def __init__(self, counts: DataFrame, key: str):
        rows_per_salt = counts.agg(total("members")).scalar() / _get_num_salts(counts)
        skew_ratio = col("members") / greatest(rows_per_salt, lit(_MIN_ROWS_PER_PART))
        hot_keys = counts.where(skew_ratio > 1).select(
            xxhash64(key), ceil(log2(skew_ratio))
        )
        self._hashes_by_parts = defaultdict(list)
        for key_hash, log2_num_salts in sorted(hot_keys.collect()):
            self._hashes_by_parts[1 << log2_num_salts].append(f"{key_hash}L")

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: str,
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Inner- or left-join a lookup with one row per key, salting hot keys by `salt_cols`."""
        cases = (
            f"WHEN xxhash64(`{key}`) IN ({', '.join(hashes)}) THEN {num_salts}"
            for num_salts, hashes in self._hashes_by_parts.items()
        )
        num_salts = expr(
            f"CASE WHEN `{key}` IS NULL THEN 1 {' '.join(cases)} ELSE 1 END"
        )
        salted = rows.withColumn(_SALT, salt(salt_cols, num_salts))
        replicated = lookup.withColumn(_SALT, explode_range(num_salts))
        return salted.join(replicated, [key, _SALT], how).drop(_SALT)


def join_key_counts(
    rows: DataFrame,
    counts: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to their materialized per-key aggregate, whose `members` column is the row count."""
    return SkewedKeys(counts, key).join(rows, counts, key, salt_cols, how)


def with_group_aggregates(
    rows: DataFrame, key: str, salt_cols: Sequence[str], **aggs: MergeableAggregate
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by the non-null `key`.

    A plain window would process a whole group in one task. Here the window sees only one partial
    aggregate per salt, and the results are joined back on key and salt.
    """
    salted = rows.withColumn(_SALT, salt(salt_cols, _get_num_salts(rows)))
    partial_aggs = salted.groupBy(key, _SALT).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggs.items())
    )
    group_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggs.items()
        }
    )
    return salted.join(final_aggs, [key, _SALT]).drop(_SALT)


def _get_num_salts(rows: DataFrame) -> int:
    """Return the salt count: several per partition, so a hot key spreads evenly across them."""
    return 4 * get_shuffle_partitions(rows)
