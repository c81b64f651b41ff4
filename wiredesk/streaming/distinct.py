"""Exact deduplication and distinct counts for streaming DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    Streaming deduplication has no map-side step, so all duplicates of a row would be shuffled to
    one task. Each task therefore deduplicates within its own Arrow batches first.
    """

    # Nested, with no references to this package, so executors do not need it installed.
    def deduplicate_arrow_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates()


def compute_running_counts(
    stream: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count total `rows`, `missing` (null) values and `distinct` non-null values per key.

    Streaming does not support distinct aggregates, and a set per key would grow without bound.
    Instead, the first occurrence of each key-value pair increments a counter.
    """
    has_value = col(value_col).isNotNull()
    distinct_pairs = deduplicate_stream(
        stream.where(has_value).select(*keys, value_col)
    )
    tag = when(has_value, "row").otherwise("missing").alias("mark")
    tagged = stream.select(*keys, tag).unionAll(
        distinct_pairs.select(*keys, lit("first"))
    )
    return tagged.groupBy(*keys).agg(
        count_if(col("mark") != "first").alias("rows"),
        count_if(col("mark") == "missing").alias("missing"),
        count_if(col("mark") == "first").alias("distinct"),
    )
