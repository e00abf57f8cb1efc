"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import time
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamgauge.schemas import MESSAGE_SCHEMA
from streamgauge.sources.topics import FileTopic

START = datetime(2025, 3, 1)
START_MS = int(START.replace(tzinfo=UTC).timestamp()) * 1000
SMALL_BLOCK_SIZE = 7


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after ``START``."""
    return START + timedelta(seconds=seconds)


def make_message(offset: int, payload, read_seconds: float = 0, **columns) -> dict:
    """Build a message whose record time and read time are ``read_seconds`` after ``START``."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    return {
        "partition_id": 0,
        "msg_offset": offset,
        "topic": "sales",
        "msg_key": None,
        "payload": payload.encode() if isinstance(payload, str) else payload,
        "record_time": at(read_seconds),
        "timestamp_type": 0,
        "producer_id": 1,
        "read_time": at(read_seconds),
    } | columns


def make_sale_message(
    offset: int,
    read_seconds: float,
    latency_ms=0,
    region="north",
    amount=200,
    **columns,
) -> dict:
    """Build a well-formed sales message with the given latency."""
    event_time = START_MS + round(read_seconds * 1000) - latency_ms
    fields = {"region": region, "amount": amount, "event_time": event_time}
    return make_message(offset, fields, read_seconds, **columns)


def make_result_line(
    start_seconds: int, records=10, mean=100.0, p99=200, prefix=""
) -> str:
    """Build a result log line for the window that starts ``start_seconds`` after ``START``."""
    return (
        f"{prefix}window_start={at(start_seconds)}, window_end={at(start_seconds + 5)}, records={records}, "
        f"avg_latency_ms={mean:.2f}, p50_ms={p99 // 2}, p95_ms={p99 * 9 // 10}, p99_ms={p99}"
    )


def create_arrow_table(rows: list, schema: str) -> pa.Table:
    """Create an Arrow table from dicts or tuples using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows: list, schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from dicts or tuples."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema).repartition(
        3
    )


def append_file(directory: str, rows: list, schema: str = MESSAGE_SCHEMA) -> str:
    """Add a Parquet file to a directory, with a later modification time than existing files."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(directory))
    temp_path = Path(directory, f"_delivery-{file_index}.parquet")
    pq.write_table(create_arrow_table(rows, schema), temp_path)
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))
    return directory


def create_topic(base_dir: str, *batches: list[dict]) -> FileTopic:
    """Create a file-backed topic that delivers each list of messages as one micro-batch."""
    for batch in batches:
        append_file(f"{base_dir}/topic", batch)
    return FileTopic(f"{base_dir}/topic", files_per_batch=1)


def remove_last_commit(job_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a failure right after the batch write."""
    commits_dir = Path(job_dir, "_checkpoint", "query", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(result_df.collect(), cursor.fetchall())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""

    def sort_key(row) -> str:
        exact_values = [value for value in row if not isinstance(value, float)]
        return repr(
            exact_values + [f"{value:.5g}" for value in row if isinstance(value, float)]
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right and type(left) is type(right)

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)
