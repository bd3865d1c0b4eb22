"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from heliospark import schemas
from heliospark.plans.staging import stage
from heliospark.schemas import RawTable, Table

INPUT_TABLES = (
    *schemas.RAW_TABLES,
    schemas.FEED_RESPONSES,
    schemas.BACKFILL_RESPONSES,
    schemas.ARCHIVE_EVENTS,
    schemas.ARCHIVE_FILES,
    schemas.LIVE_POLLS,
)

_JSON_TEXT_COLUMNS = {*schemas.JSON_COLUMNS, "document"}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given table's schema. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the given table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def from_arrow(spark: SparkSession, arrow_table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping naive timestamps as TIMESTAMP_NTZ."""
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def make_staged_df(
    spark: SparkSession, table: RawTable, rows: Iterable[Mapping]
) -> DataFrame:
    """Build the staging view over the given raw rows."""
    return stage(make_df(spark, table, rows), table)


def write_tables(folder: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def make_response(
    response_id: int,
    feed: str,
    body: list | str | None,
    status: int | None = 200,
    day: date = date(2024, 3, 1),
) -> dict:
    """Build a feed response row for the landing zone. A list body is serialized as JSON."""
    return {
        "response_id": response_id,
        "feed": feed,
        "fetched_at": datetime(day.year, day.month, day.day, 6),
        "start_date": day - timedelta(days=7),
        "end_date": day,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def march_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a datetime in March 2024."""
    return datetime(2024, 3, day, hour, minute)


def march_feed_time(day: int, hour: int = 0, minute: int = 0) -> str:
    """Return a March 2024 timestamp string in the format used by the feeds."""
    return f"{march_datetime(day, hour, minute):%Y-%m-%dT%H:%MZ}"


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and tuples. Omitted trailing values load as null."""
    return [dict(zip(columns.split(), row)) for row in rows]


def links(*activity_ids: str) -> str:
    """Serialize activity IDs in the JSON format used to store linked events."""
    return json.dumps([{"activityID": activity_id} for activity_id in activity_ids])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def indexed_files(index_path: Path) -> list[Path]:
    """Return the file paths listed in a published index, in order."""
    return [
        index_path.parent / name for name in json.loads(index_path.read_text())["files"]
    ]


def published_events(site_dir: Path) -> list[dict]:
    """Read the published events as the frontend would, loading each file listed in the index."""
    paths = indexed_files(site_dir / "timeline.index.json")
    return [event for path in paths for event in json.loads(path.read_bytes())]


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(df: DataFrame) -> int:
    """Run a query and return its total shuffle data size in bytes."""
    return sum(size for _, size in collect_shuffle_stats(df))


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Run a query and return each shuffle's column names and data size in bytes."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffle_stats = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            size = node.metrics().apply("dataSize").value()
            shuffle_stats.append((list(node.schema().fieldNames()), size))
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return shuffle_stats


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in filter(Path.is_file, Path(data_dir).glob("*.parquet")):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order, float rounding and JSON formatting."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _comparable_rows(actual), _comparable_rows(expected)
    ):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _comparable_rows(table: pa.Table) -> list[Sequence]:
    def sort_key(row: Sequence) -> list[str]:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values + [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    rows = ([_comparable(*field) for field in row.items()] for row in table.to_pylist())
    return sorted(rows, key=sort_key)


def _comparable(column: str, value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    if column in _JSON_TEXT_COLUMNS and value:
        try:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        except ValueError:
            return value
    return value


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
