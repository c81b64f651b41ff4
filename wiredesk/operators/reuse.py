"""Caching, checkpointing and materialization helpers that avoid recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from wiredesk.sources import storage


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter, which would parse each string
    twice. The optimizer does not push the filter through a generator.
    """
    return rows.withColumn(name, explode(array(expr)))


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder, so they survive executor loss."""
    storage.get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet and read them back.

    Unlike a checkpoint, the result has accurate size statistics rather than the original plan's
    estimate. Iterative algorithms need this, because estimates multiply with every join.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows as Parquet in a new scratch folder under the shared folder."""
    return materialize_to_parquet(
        rows,
        storage.join_path(
            storage.create_scratch_folder(rows.sparkSession, label), "rows"
        ),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
