"""Test helpers for building small input tables and comparing results against DuckDB."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ATTRIBUTE_TYPES = {
    "gender": pa.int32(),
    "age": pa.int32(),
    "os": pa.string(),
    "country": pa.string(),
    "source": pa.string(),
}
EXPORT_COLUMN_TYPES = {
    "export_id": pa.int64(),
    "fetched_at": UTC_TIMESTAMP_TYPE,
    "body": pa.string(),
}
SEGMENT_COUNT_COLUMNS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
TABLE_COLUMN_TYPES = {
    "feed_actions": {
        "ts": UTC_TIMESTAMP_TYPE,
        "user_id": pa.int64(),
        "post_id": pa.int64(),
        "action": pa.string(),
        **ATTRIBUTE_TYPES,
        "arrived_at": UTC_TIMESTAMP_TYPE,
    },
    "message_actions": {
        "ts": UTC_TIMESTAMP_TYPE,
        "user_id": pa.int64(),
        "receiver_id": pa.int64(),
        **ATTRIBUTE_TYPES,
        "arrived_at": UTC_TIMESTAMP_TYPE,
    },
    "feed_exports": EXPORT_COLUMN_TYPES,
    "message_exports": EXPORT_COLUMN_TYPES,
    "segment_history": {
        "event_date": pa.date32(),
        "dimension": pa.string(),
        "dimension_value": pa.string(),
        **dict.fromkeys(SEGMENT_COUNT_COLUMNS, pa.int64()),
    },
    "incidents": {
        "incident_id": pa.int64(),
        "product": pa.string(),
        "started_at": UTC_TIMESTAMP_TYPE,
        "ended_at": UTC_TIMESTAMP_TYPE,
        "note": pa.string(),
    },
}
DEFAULT_PROFILE = {
    "gender": 0,
    "age": 20,
    "os": "iOS",
    "country": "Russia",
    "source": "organic",
}
YESTERDAY_NOON = "2024-01-25 12:00"


def at(moment: str | datetime) -> datetime:
    """Parse an ISO timestamp, or return a datetime unchanged. Timestamps are expected to be timezone-naive UTC."""
    return datetime.fromisoformat(moment) if isinstance(moment, str) else moment


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def _event(
    user_id: int, ts: str | datetime, arrived_at: str | datetime | None = None, **fields
) -> dict:
    return {
        "ts": at(ts),
        "user_id": user_id,
        **DEFAULT_PROFILE,
        "arrived_at": at(arrived_at or ts),
        **fields,
    }


def view(user_id: int, ts: str | datetime = YESTERDAY_NOON, **fields) -> dict:
    return _event(user_id, ts, **{"post_id": 1, "action": "view", **fields})


def like(user_id: int, ts: str | datetime = YESTERDAY_NOON, **fields) -> dict:
    return view(user_id, ts, action="like", **fields)


def message(
    user_id: int, receiver_id: int | None, ts: str | datetime = YESTERDAY_NOON, **fields
) -> dict:
    return _event(user_id, ts, receiver_id=receiver_id, **fields)


def append_input_files(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given table, and create any other missing tables as empty."""
    for name, columns in TABLE_COLUMN_TYPES.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                list(tables.get(name, [])), pa.schema(columns)
            )
            # Write to a hidden file and rename it so that a running stream never reads a partial file.
            pq.write_table(arrow_table, table_dir / ".landing")
            (table_dir / ".landing").rename(
                table_dir / f"part-{len(list_data_files(table_dir)):04d}.parquet"
            )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_COLUMN_TYPES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "**" / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', hive_partitioning = false)"
            )
        return conn.sql(query).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(pa.schema(_normalized_column_types(table))).to_pylist()


def values(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples of the given columns (all by default), sorted with nulls last."""
    rows = [tuple(row[name] for name in columns or row) for row in to_records(result)]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignore: Sequence[str] = ("text",),
) -> None:
    """Assert that columns, types and rows match, ignoring order. Doubles are compared with a small tolerance."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    actual_types, expected_types = (
        {k: v for k, v in _normalized_column_types(table).items() if k not in ignore}
        for table in tables
    )
    assert actual_types == expected_types
    sort_columns = sorted(
        actual_types, key=lambda name: actual_types[name] == pa.float64()
    )
    actual_rows, expected_rows = (values(table, *sort_columns) for table in tables)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_estimates_within_tolerance(actual: DataFrame, exact: pa.Table) -> None:
    """Assert that each `approx_<name>` column is within 5% or +/-2 of the exact `<name>` and all other columns match."""
    approx_columns = [name for name in actual.columns if name.startswith("approx_")]
    exact_columns = [name for name in actual.columns if name not in approx_columns]
    actual_rows = values(actual, *exact_columns, *approx_columns)
    exact_rows = values(
        exact,
        *exact_columns,
        *(name.removeprefix("approx_") for name in approx_columns),
    )
    for actual_row, exact_row in zip(actual_rows, exact_rows, strict=True):
        assert actual_row[: len(exact_columns)] == exact_row[: len(exact_columns)]
        assert actual_row == exact_row or actual_row[
            len(exact_columns) :
        ] == pytest.approx(exact_row[len(exact_columns) :], rel=0.05, abs=2)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject a crash just before invocation number `call` of a method, and assert that the enclosed job fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, crash_or_delegate), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def delete_last_commits(output: str) -> None:
    """Delete each stream's latest checkpoint commit to force a replay of its last batch.

    This simulates a crash between writing a batch and committing it.
    """
    for commits_dir in Path(output).glob("**/checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files, preserving size and modification time, so that a job fails if it reads any."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}

    def overwrite_files(transform):
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(transform(content))
            os.utime(file, ns=(mtime_ns, mtime_ns))

    overwrite_files(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        overwrite_files(bytes)


def list_data_files(folder: str | Path) -> set[Path]:
    """List data files recursively. Every write uses new file names, so comparing listings shows what was rewritten."""
    return set(Path(folder).rglob("part-*"))


def _normalized_column_types(table: pa.Table) -> dict[str, pa.DataType]:
    naive_timestamp_type = pa.timestamp("us")
    return {
        field.name: (
            naive_timestamp_type if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
