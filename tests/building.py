"""Builders for small test inputs. All headlines, sources and URLs are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiredesk.schemas import DATASET_TABLES

START_TIME = datetime(2025, 4, 21)
CSV_HEADER = "title,source,publishedAt,url\n"


def minutes_after_start(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of a dataset table."""
    schema = DATASET_TABLES.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(table_dir: Path, table_name: str, rows) -> str:
    """Write rows of a dataset table to a new Parquet file in `table_dir`; return the directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and then rename, since a stream may be watching the directory.
    pq.write_table(
        make_arrow_table(DATASET_TABLES[table_name], rows), table_dir / f"_{filename}"
    )
    (table_dir / f"_{filename}").rename(table_dir / filename)
    return str(table_dir)


def write_files(base_dir: Path, text_by_path: dict[str, str]) -> str:
    """Write text files under `base_dir` and return the directory."""
    for path, text in text_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(text.encode())
    return str(base_dir)


def evaluate(spark, column_fn, values, value_type="STRING") -> list:
    """Apply a column function to each value, in order."""
    df = make_df(spark, f"value {value_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(df.value)).collect()]


def make_feed_response(
    poll_id, body, status=200, at=0, feed_id=1, country="us"
) -> tuple:
    """Build a `feed_responses` row. A list of articles is wrapped in a valid response body."""
    if isinstance(body, list):
        body = json.dumps({"status": "ok", "articles": body})
    return (poll_id, feed_id, minutes_after_start(at), country, 10, status, body)


def article(url, title="A title", source="Wire", time="2025-04-20T09:30:00Z") -> dict:
    return {
        "source": {"id": None, "name": source},
        "title": title,
        "url": url,
        "publishedAt": time,
    }


def message(offset, value, at=0, partition=0) -> tuple:
    """Build a `topic_messages` row. The value may be a dict, a string or bytes."""
    if isinstance(value, dict):
        value = json.dumps(value)
    return (
        offset,
        partition,
        minutes_after_start(at),
        None,
        value.encode() if isinstance(value, str) else value,
    )


def make_staged_files_df(spark, text_by_path: dict[str, str]) -> DataFrame:
    return make_df(
        spark,
        "staged_files",
        [(path, START_TIME, text) for path, text in text_by_path.items()],
    )


def extract(spark, *lines) -> DataFrame:
    """Create an `extract_lines` DataFrame, numbered from 1. Dicts are serialized as JSON."""
    texts = [json.dumps(line) if isinstance(line, dict) else line for line in lines]
    return make_df(spark, "extract_lines", list(enumerate(texts, 1)))
