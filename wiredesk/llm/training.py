"""Classifier training helpers: fold assignment, label cleaning, bounded sampling and sigmoid."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32, xxhash64


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string maps to `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by a hash of `doc_id`."""
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so that each task does not send `max_rows` rows to the task applying the limit.
    candidates_df = df.where(sample_key <= (2 * max_rows + 100) / max(df.count(), 1))
    return candidates_df.orderBy(sample_key, *df.columns).limit(max_rows)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return a 0/1 `label` per `doc_id` from `label_col`, dropping ids with conflicting labels."""
    valid_df = labels.where(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    return (
        valid_df.groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .where("label IN (0, 1)")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
