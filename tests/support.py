"""Test helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from junctionflow import schemas
from junctionflow.config import CONGESTION_THRESHOLD, WINDOW_DURATION, TIME_ZONE
from junctionflow.schemas import TableSpec

INPUT_TABLES = (
    schemas.MESSAGES,
    *schemas.HISTORY_TABLES,
    schemas.JUNCTIONS,
    schemas.EXPORT_LINES,
)

# Simulate a large cluster in another time zone: broadcast joins and partition coalescing are
# disabled, and a DST transition falls within the test data.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(5,2)": pa.decimal128(5, 2),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def local(text: str) -> datetime:
    """Parse a local timestamp. The date defaults to 2025-03-14 if omitted."""
    parsed = datetime.fromisoformat(text if "-" in text else f"2025-03-14 {text}")
    return parsed.replace(tzinfo=ZoneInfo(TIME_ZONE))


def reading(
    id: int, sensor_id: str, time: datetime, count: int = 10, speed=40, **overrides
) -> dict:
    """Build a row compatible with both the readings and alerts schemas."""
    return {
        "id": id,
        "sensor_id": sensor_id,
        "event_time": time,
        "processing_time": time,
        "vehicle_count": count,
        "avg_speed": Decimal(str(speed)).quantize(Decimal("0.01")),
        "ingested_at": time,
        "alert_type": "SPEED_BELOW_10",
        "alerted_at": time,
        **overrides,
    }


def window(
    id: int, sensor_id: str, start: datetime, total: int = 10, speed=40, index=0
) -> dict:
    """Build a row for the congestion window log."""
    return {
        "id": id,
        "sensor_id": sensor_id,
        "window_start": start,
        "window_end": start + WINDOW_DURATION,
        "total_vehicle_count": total,
        "avg_speed_window": Decimal(str(speed)).quantize(Decimal("0.01")),
        "congestion_index": Decimal(str(index)).quantize(Decimal("0.0001")),
        "is_congested": Decimal(str(index)) > CONGESTION_THRESHOLD,
        "computed_at": start + WINDOW_DURATION,
    }


def payload(sensor_id, time: datetime, count=10, speed=40.0) -> bytes:
    fields = {
        "sensor_id": sensor_id,
        "timestamp": time.isoformat(),
        "vehicle_count": count,
        "avg_speed_kmh": speed,
    }
    return json.dumps(fields).encode()


def message(
    offset: int, value: bytes | None, time: datetime | None = None, **overrides
) -> dict:
    metadata = {"msg_partition": 0, "msg_offset": offset}
    return {
        **metadata,
        "msg_value": value,
        "msg_time": time or local("12:00"),
        **overrides,
    }


def to_arrow_table(table: TableSpec, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema({column: _ARROW_TYPES[t] for column, t in table.types.items()})
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(
    spark: SparkSession, table: TableSpec, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def append_parquet_file(folder: Path, table: TableSpec, rows: Iterable[dict]) -> Path:
    """Append rows to a table under `folder` as a new Parquet part file."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(table, rows), path)
    return path


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. Any omitted from `tables` are written empty."""
    for table in INPUT_TABLES:
        append_parquet_file(folder, table, tables.get(table.name, []))
    return str(folder)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'").fetchall()
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table.name} AS FROM '{files}'").fetchall()
        return conn.sql(statement).to_arrow_table()


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(result)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        *(sorted(collect_tuples(t), key=_sort_key) for t in (actual, expected))
    ):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _get_column_types(table: pa.Table) -> list:
    return [[t.value_type] if pa.types.is_list(t) else t for t in table.schema.types]


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)] + [
        (False, value) for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def list_part_files(dataset_dir: str | Path) -> list[Path]:
    return sorted(Path(dataset_dir).glob("part-*"))


def plan_of(result: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return result._jdf.queryExecution().executedPlan().toString()


def create_isolated_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a separate session so that `conf` does not leak into other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, work: Callable
) -> Iterator[dict[object, Future]]:
    """Submit `work(case)` for the `case` of every selected test that uses the calling fixture.

    A query on small tables leaves most cores idle, so running several concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = dict.fromkeys(test.callspec.params["case"] for test in tests)
    pool = ThreadPoolExecutor(5)
    try:
        yield {case: pool.submit(work, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
