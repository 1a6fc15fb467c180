"""Test helpers for writing small tables and comparing results regardless of row order."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from offerchef.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from offerchef.sources.tables import SCHEMAS

# Forces small inputs to use the query plans intended for large, skewed tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BROADCAST_BYTES_CONF: "0",
    HOT_KEY_ROWS_CONF: "4",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(
    data_dir: str, table: str, columns: list[str] | None = None
) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet", columns=columns))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual = collect_rows(result)
    if any(isinstance(value, float) for row in expected for value in row):
        assert len(actual) == len(expected)
        for actual_row, expected_row in zip(
            sorted(actual, key=_non_float_sort_key),
            sorted(expected, key=_non_float_sort_key),
        ):
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    else:
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (
            not extra and not missing
        ), f"surplus {[*extra][:3]}, missing {[*missing][:3]}"


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual = _as_arrow(result)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, collect_rows(expected))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class Outcome(NamedTuple):
    plan: str
    table: pa.Table


@contextmanager
def running_queries(request: pytest.FixtureRequest, spark: SparkSession, data_dir: str):
    """Submit each ``query`` of a test class and yield a function that waits for a query's result.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def run_query(query) -> Outcome:
        df = query(spark, data_dir)
        return Outcome(get_physical_plan(df), df.toArrow())

    tests = [test for test in request.session.items if test.cls is request.cls]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(6)
    try:
        futures = {query: pool.submit(run_query, query) for query in queries}
        yield lambda query: futures[query].result()
    finally:
        pool.shutdown(cancel_futures=True)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
