"""Helpers for comparing Spark results with expected rows and reference SQL."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from wiredesk.schemas import DATASET_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(sql: str, data_dir):
    """Run DuckDB SQL over the tables in `data_dir`; return (name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in DATASET_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
        columns = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return columns, connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    """Assert that the DataFrame matches the SQL query's schema and rows, ignoring row order."""
    columns, expected = run_sql(sql, data_dir)
    assert expected, "two empty results prove nothing"
    assert result_df.dtypes == columns
    double_indices = [
        index for index, (_, dtype) in enumerate(columns) if dtype == "double"
    ]

    def get_row_key(row):
        return tuple(
            value for index, value in enumerate(row) if index not in double_indices
        )

    actual = result_df.collect()
    actual_keys = Counter(map(get_row_key, actual))
    expected_keys = Counter(map(get_row_key, expected))
    assert (
        list(actual_keys - expected_keys)[:3],
        list(expected_keys - actual_keys)[:3],
    ) == ([], [])
    for index in double_indices:
        values_by_key = [
            {get_row_key(row): row[index] for row in rows}
            for rows in (actual, expected)
        ]
        assert values_by_key[0] == pytest.approx(values_by_key[1], rel=1e-9)
