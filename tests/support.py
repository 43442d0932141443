"""Helpers for building small test inputs and comparing results."""

import io
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratolake.sources.schemas import READINGS_SCHEMA
from stratolake.sources.table import Table

NAN, INF = math.nan, math.inf


class DataFolder:
    """A directory of Parquet tables, each registered as a DuckDB view named after its file."""

    def __init__(self, path: Path):
        self.path = str(path)
        self.database = duckdb.connect()
        for file in path.glob("*.parquet"):
            self.database.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")

    def table(self, query: str) -> pa.Table:
        return self.database.sql(query).to_arrow_table()

    def rows(self, query: str) -> list[dict]:
        return self.table(query).to_pylist()


def make_reading(
    row_id: int, city: str | None, timestamp: str | None, **values
) -> dict:
    """Build a weather reading with valid defaults, overridden by ``values``."""
    return {
        "id": row_id,
        "city": city,
        "country": "AU",
        "temperature": 20.0,
        "feels_like": 19.0,
        "humidity": 50.0,
        "description": "open sky",
        "wind_speed": 3.0,
        "wind_direction": 90.0,
        "pressure": 1010.0,
        "visibility": 10000.0,
        "weather_category": "Clear",
        "timestamp": timestamp and datetime.fromisoformat(timestamp),
        **values,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str = READINGS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_values(df: DataFrame, *columns) -> list:
    """Collect one column as scalars, or several as tuples, preserving row order."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def list_files_by_partition(table: Table) -> dict[str, set[str]]:
    """Return the table's current data files, grouped by partition value."""
    partitions = grouped(
        table.read().inputFiles(), lambda file: file.split("=")[-1].split("/")[0]
    )
    return {partition: set(files) for partition, files in partitions.items()}


def grouped(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def place_of(row: dict) -> tuple:
    return row["city"], row["country"]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows (DataFrames, dicts or tuples) match in any order, treating NaNs as equal."""
    actual = _to_sorted_tuples(actual)
    expected = _to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            matches = [
                _is_close(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            ]
            assert all(matches), f"got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_sorted_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = collect_rows(rows)
    tuples = (tuple(row.values() if isinstance(row, dict) else row) for row in rows)
    return sorted(tuples, key=_rank)


def _rank(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{round(value, 7) + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
