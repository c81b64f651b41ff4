"""Helpers for applying vectorized functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from wiredesk.llm.ragged import bounded_slices
from wiredesk.workers import ship_package

# Vectorized code uses tens of bytes of memory per byte of text, so this bounds per-task memory.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield (rows, texts) slices containing about `limit` bytes of `text` each.

    Individual texts are never split. Nulls in the texts array are replaced with empty strings.
    """
    for batch in batches:
        texts = batch["text"].fill_null("")
        for row_slice in bounded_slices(pc.binary_length(texts).to_numpy(), limit):
            yield batch[row_slice], texts[row_slice]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, treating nulls as empty strings."""
    prepare(spark)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts})], limit)
        return pa.concat_arrays([func(text_slice) for _, text_slice in slices])

    return arrow_udf(apply_to_slices, return_type)(col("text").cast("string"))
