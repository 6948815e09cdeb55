"""Test creating, purging, merging into and restoring the stored tables."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from junctionflow.operators import repair
from junctionflow.operators.congestion import current_windows
from junctionflow.plans.storage import queries
from junctionflow.schemas import HISTORY_TABLES, READINGS
from junctionflow.sources import scratch
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.snapshots import SnapshotTable
from junctionflow.sources.store import TrafficStore
from tests.support import assert_same_rows, create_dataframe, local, reading

NOW = local("19:00")

# Synthetic micro-batches around the retention cutoff, 2025-02-12 19:00.
BATCHES = {
    "old_day": {1: "2025-02-11 23:00", 2: "2000-01-01 00:00"},
    "all_expired": {3: "2025-02-12 08:00"},
    "straddling": {
        4: "2025-02-12 18:59:59.999999",
        5: "2025-02-12 19:00",
        6: "2025-02-11 12:00",
    },
    "fresh": {7: "2025-02-12 23:00", 8: "2025-04-01 00:00"},
}


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def create_streamed_store(spark, location: str) -> TrafficStore:
    store = TrafficStore(spark, location).create()
    for batch_id, times in BATCHES.items():
        rows = [reading(row_id, "J1", local(time)) for row_id, time in times.items()]
        store.readings.append(create_dataframe(spark, READINGS, rows), batch_id)
    return store


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def inject_write_failure(df):
    return df.filter(F.assert_true(F.col("id") < 0, "disk full").isNull())


def test_create_and_load_are_idempotent(spark, history, tmp_path):
    store = TrafficStore(spark, str(tmp_path / "city's store"))
    for _ in range(2):
        store.create().load(history)
        store.register("city")
    for table in HISTORY_TABLES:
        catalog_df = spark.table(f"city.{table.name}").select(*table.columns)
        assert_same_rows(catalog_df, history.read(table))


def test_store_rejects_time_zone_mismatch(spark, tmp_path):
    TrafficStore(spark, str(tmp_path)).create()
    utc_store = TrafficStore(spark, str(tmp_path), zone="UTC")
    with pytest.raises(ValueError, match="Asia/Colombo"):
        utc_store.create()
    with pytest.raises(ValueError, match="Asia/Colombo"):
        utc_store.read(READINGS)


def test_store_rejects_loading_into_itself(spark, tmp_path):
    with pytest.raises(ValueError, match="into itself"):
        TrafficStore(spark, str(tmp_path)).load(
            TrafficStore(spark, f"file://{tmp_path}/")
        )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), READINGS)
    assert table.read().isEmpty()
    for i in range(3):
        table.replace(
            create_dataframe(spark, READINGS, [reading(i, "J1", NOW)]), f"batch_{i}"
        )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(inject_write_failure(table.read()), "batch_3")
    assert collect_sorted_ids(table.read()) == [2]
    assert table.includes("batch_2") and not table.includes("batch_3")


def create_readings_with_counts(spark, counts: dict[int, int]):
    rows = [reading(0, f"J{sensor}", NOW, count) for sensor, count in counts.items()]
    return create_dataframe(spark, READINGS, rows)


def read_counts_by_sensor(table) -> dict[int, int]:
    return {int(row.sensor_id[1:]): row.vehicle_count for row in table.read().collect()}


def test_deduplication_can_be_rerun_with_same_output_dir(spark, awkward_dir, tmp_path):
    runs = [
        queries.deduplicate_readings(spark, awkward_dir, str(tmp_path)).toArrow()
        for _ in "12"
    ]
    assert_same_rows(*runs)


def test_deduplicating_twice_removes_no_additional_rows(history):
    deduped = repair.deduplicate(history.read(READINGS))
    assert_same_rows(
        repair.deduplicate(deduped), deduped.withColumn("copies", F.lit(1).cast("long"))
    )


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    folder = scratch.create_scratch_folder(spark, "trial")
    assert root in folder
    assert scratch.is_scratch(spark, folder)
    assert not any(
        scratch.is_scratch(spark, path) for path in (root, f"{folder}/../../other")
    )
