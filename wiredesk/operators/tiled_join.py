"""A skew-aware many-to-many join that spreads each hot key's output across multiple tasks.

Adaptive query execution splits partitions by input size, so it misses a key with thousands of rows
on each side and billions in the output. This join first counts rows per key on both sides, then
splits each hot key's cross product (its grid) into tiles of bounded size. Other keys use a regular
join.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from wiredesk.operators.skew import explode_range, get_shuffle_partitions

ROWS_PER_TILE = 250_000

# Tile only the top N keys to bound the broadcast size. Any other key accounts for less than 1/N of
# the work and goes through the regular join.
_MAX_HOT_KEYS = 10_000
_GRID_SCHEMA = "hash BIGINT, left_strips BIGINT, right_strips BIGINT"


def tiled_join(
    left: DataFrame, right: DataFrame, join_key: str, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Null-safe inner join on `join_key`. Returns the left columns, then the non-key right ones."""
    output_names = left.columns + [name for name in right.columns if name != join_key]
    # Column names may come from the data, so rename them to avoid collisions with helper columns.
    left, right = _prefix_columns(left, join_key, "l"), _prefix_columns(
        right, join_key, "r"
    )
    columns = left.columns + [name for name in right.columns if name != "key"]

    grids = _plan_hot_key_grids(left, right, rows_per_tile)
    if not grids:
        return _null_safe_join(left, right).select(*columns).toDF(*output_names)
    hot_keys = broadcast(left.sparkSession.createDataFrame(grids, _GRID_SCHEMA))
    is_hot = xxhash64("key") == col("hash")
    unskewed = _null_safe_join(
        left.join(hot_keys, is_hot, "anti"), right.join(hot_keys, is_hot, "anti")
    )

    matched_keys = hot_keys.where((col("left_strips") > 0) & (col("right_strips") > 0))
    left_tiles = _replicate_to_tiles(left.join(matched_keys, is_hot), "left", "right")
    right_tiles = _replicate_to_tiles(right.join(matched_keys, is_hot), "right", "left")
    tiled = left_tiles.join(right_tiles.drop("key").hint("merge"), ["tile", "grid"])
    for side in ("left", "right"):
        tiled = tiled.withColumn("copy", explode_range(col(f"{side}_copies")))
    return (
        unskewed.select(*columns).unionAll(tiled.select(*columns)).toDF(*output_names)
    )


def _prefix_columns(df: DataFrame, join_key: str, prefix: str) -> DataFrame:
    names = (
        "key" if name == join_key else f"{prefix}{i}"
        for i, name in enumerate(df.columns)
    )
    return df.toDF(*names)


def _null_safe_join(left: DataFrame, right: DataFrame) -> DataFrame:
    # Put the hashes first so that sorts compare integers rather than URLs with a common prefix.
    condition = (xxhash64("key") == xxhash64("other")) & col("key").eqNullSafe(
        col("other")
    )
    return left.join(right.withColumnRenamed("key", "other"), condition)


def _plan_hot_key_grids(
    left: DataFrame, right: DataFrame, rows_per_tile: int
) -> list[tuple[int, int, int]]:
    """Return each hot key's hash and its number of left and right strips (salt buckets)."""
    key_hashes = left.select(xxhash64("key").alias("hash"), lit(True).alias("is_left"))
    key_hashes = key_hashes.unionAll(right.select(xxhash64("key"), lit(False)))
    key_counts = key_hashes.groupBy("hash").agg(
        count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
    )
    cost = greatest("left", lit(1.0)) * greatest("right", lit(1.0))
    hot_keys = (
        key_counts.where(cost > rows_per_tile).orderBy(cost.desc()).limit(_MAX_HOT_KEYS)
    )

    def count_strips(row_count: int, other_row_count: int) -> int:
        rows_per_strip = max(
            math.isqrt(rows_per_tile), rows_per_tile // max(other_row_count, 1)
        )
        return math.ceil(row_count / rows_per_strip)

    return [
        (row.hash, count_strips(row.left, row.right), count_strips(row.right, row.left))
        for row in hot_keys.collect()
    ]


def _replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Assign each row to one strip of its key's grid and replicate it to every tile in that strip.

    The strip is derived from a hash of the row, so it is deterministic across task retries.
    Duplicates would all hash to one strip, so they are counted and the count is split over strips.
    """
    count = col("count")
    num_strips = col(f"{side}_strips")
    split_id = col("share")
    num_splits = least(count, num_strips)
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("share", explode_range(num_splits))
        .withColumn(f"{side}_copies", floor((count + split_id) / num_splits))
        .withColumn(
            f"{side}_strip",
            (pmod(xxhash64(*df.columns), num_strips) + split_id) % num_strips,
        )
        .withColumn(f"{other_side}_strip", explode_range(col(f"{other_side}_strips")))
        .withColumn(
            "tile", col("left_strip") * col("right_strips") + col("right_strip")
        )
        # Encode a null key as an empty array so that a regular equi-join can match it.
        .withColumn("grid", array_compact(array("key")))
        # An explicit partition count stops AQE from coalescing this small input into one task.
        .repartition(get_shuffle_partitions(df), "tile", "grid")
    )
