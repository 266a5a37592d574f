"""Test helpers for comparing results and building small streaming inputs and jobs."""

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb

from millrace import AVAILABLE_NOW, Job
from millrace.sinks import FileSink
from millrace.sources import FileSource

NOON = datetime(2025, 3, 3, 12)

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def at(minutes=0, microseconds=0):
    return NOON + timedelta(minutes=minutes, microseconds=microseconds)


def _comparable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_comparable, value))
    if isinstance(value, float):
        return float(f"{round(value, 7):.7g}")
    return value


def as_multiset(rows):
    """Return the rows of a DataFrame or list as a Counter for order-insensitive comparison."""
    return Counter(
        map(_comparable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def values(df, column):
    """Collect a column's values, sorted with nulls first."""
    column_values = [row[0] for row in df.select(column).collect()]
    return sorted(column_values, key=lambda value: (value is not None, value))


def query_archive(archive, sql):
    connection = duckdb.connect()
    for table in Path(archive).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection.execute(sql)


def assert_matches_sql(result, archive, sql):
    expected = query_archive(archive, sql)
    types = [(name, str(dtype)) for name, dtype, *_ in expected.description]
    assert result.dtypes == [
        (name, DUCKDB_TYPES.get(dtype, dtype.lower())) for name, dtype in types
    ]
    assert as_multiset(result) == as_multiset(expected.fetchall()), archive


class Feed:
    """A streaming source directory that tests populate one JSON file at a time."""

    def __init__(self, folder, schema):
        self.folder, self.schema = folder, schema
        self.source = FileSource(str(folder), "json", schema)
        folder.mkdir(parents=True)

    def add(self, *rows):
        columns = [field.split()[0] for field in self.schema.split(", ")]
        lines = [json.dumps(dict(zip(columns, row)), default=str) for row in rows]
        staging_file = self.folder / ".arriving"
        staging_file.write_text("\n".join(lines))
        staging_file.rename(self.folder / f"{len(list(self.folder.iterdir()))}.json")
        return self


def make_job(folder, source, steps=(), sink=None, **overrides):
    """Build a job, defaulting to an available-now trigger with checkpoint and output in `folder`."""
    defaults = {
        "name": "test",
        "checkpoint": str(folder / "checkpoint"),
        "trigger": AVAILABLE_NOW,
    }
    sink = sink or FileSink(str(folder / "output"))
    return Job(source=source, steps=steps, sink=sink, **{**defaults, **overrides})
