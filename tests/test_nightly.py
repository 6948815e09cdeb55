"""Test export, archival and retention across repeated nightly runs on a persistent store."""

import pyarrow.parquet as pq
import pytest

from junctionflow.jobs import exports, nightly
from junctionflow.schemas import READINGS
from junctionflow.sources.store import TrafficStore
from tests.support import create_dataframe, local, list_part_files, reading

NOW = local("19:00")


@pytest.fixture
def store(spark, tmp_path):
    return TrafficStore(spark, str(tmp_path / "store")).create()


def add(store: TrafficStore, batch_id: str, times: dict[int, str]) -> None:
    rows = [
        reading(row_id, f"J{row_id % 2}", local(time)) for row_id, time in times.items()
    ]
    store.readings.append(create_dataframe(store.spark, READINGS, rows), batch_id)


def read_exported_ids(folder, day: str) -> list[int]:
    files = list_part_files(folder / f"sensor_readings_{day}.csv")
    return [
        int(line.split(",")[0])
        for file in files
        for line in file.read_text().splitlines()[1:]
    ]


def test_exports_retain_expired_rows_across_updates_and_crashes(
    store, tmp_path, monkeypatch
):
    out_dir = tmp_path / "out"
    add(
        store,
        "first",
        {1: "2025-02-12 08:00", 2: "2025-02-12 22:00", 3: "2025-03-01 08:00"},
    )
    nightly.export_and_expire(store, str(out_dir), NOW)
    unchanged_files = list_part_files(out_dir / "sensor_readings_2025-03-01.csv")
    add(store, "late", {4: "2025-02-12 09:00", 5: "2000-01-01 00:00"})

    def fail_during_overwrite(df, *args):
        original_write_csv(df.limit(0), *args)
        raise OSError("power cut")

    original_write_csv = exports.write_csv
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(exports._DailyExporter, "_write_together", lambda *_: {})
        patch.setattr(exports, "write_csv", fail_during_overwrite)
        nightly.export_and_expire(store, str(out_dir), NOW)
    assert read_exported_ids(out_dir, "2025-02-12") == []

    expired = nightly.export_and_expire(store, str(out_dir), NOW)
    assert read_exported_ids(out_dir, "2025-02-12") == [2, 4, 1]
    assert read_exported_ids(out_dir, "2000-01-01") == [5]
    assert (
        list_part_files(out_dir / "sensor_readings_2025-03-01.csv") == unchanged_files
    )
    assert sorted(row.id for row in store.read(READINGS).collect()) == [2, 3]

    files = sorted(out_dir.glob("*.csv/*"))
    assert nightly.export_and_expire(store, str(out_dir), NOW) == expired != []
    assert sorted(out_dir.glob("*.csv/*")) == files


def count_shuffle_write_rows(spark, job_group: str) -> int:
    """Return the total number of shuffle records written by a job group."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stages
    )


def test_new_days_are_exported_without_shuffling_or_copying_rows(
    spark, store, tmp_path
):
    add(store, "first", {n: f"2025-03-1{n % 2} 08:00" for n in range(400)})
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "exporting")
    try:
        nightly.export_and_expire(store, str(tmp_path / "out"), NOW)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert read_exported_ids(tmp_path / "out", "2025-03-11") == list(range(399, 0, -2))
    assert 0 < count_shuffle_write_rows(spark, "exporting") < 40
    assert not any(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("out/**/*.parquet")
    )


@pytest.mark.parametrize(
    ("rows_in_one_task", "files"), [(1000, 1), (30, 3), (4, None), (2, None)]
)
def test_daily_export_is_sorted_and_deduplicated_for_any_task_size(
    store, tmp_path, monkeypatch, rows_in_one_task, files
):
    monkeypatch.setattr(exports, "_ROWS_IN_ONE_TASK", rows_in_one_task)
    times = {n: f"2025-03-13 {n // 2:02}:00" for n in range(48)}
    add(store, "first", {n: time for n, time in times.items() if n % 2})
    nightly.export_and_expire(store, str(tmp_path), NOW)
    add(store, "overlapping", times)
    nightly.export_and_expire(store, str(tmp_path), NOW)
    assert read_exported_ids(tmp_path, "2025-03-13") == sorted(times, reverse=True)
    if files:
        assert (
            len(list_part_files(tmp_path / "sensor_readings_2025-03-13.csv")) == files
        )


def test_archives_late_rows_exactly_once_without_modifying_store(
    store, tmp_path, monkeypatch
):
    for i in range(4):
        add(store, f"batch{i}", {i: f"2025-03-13 0{9 - i}:00", 10 + i: "08:00"})
    live_files = sorted(tmp_path.glob("store/**/*"))
    archive_dir = str(tmp_path / "archive")
    nightly.archive_finished_days(store, archive_dir, NOW)
    (file,) = tmp_path.glob("archive/**/*.parquet")
    assert pq.ParquetFile(file).read()["id"].to_pylist() == [2, 0, 3, 1]
    assert sorted(tmp_path.glob("store/**/*")) == live_files

    add(store, "late", {4: "2025-03-13 23:59:59.999999", 5: "00:00"})
    with monkeypatch.context() as patch:
        patch.setattr(nightly._BatchTracker, "note", lambda _: None)
        nightly.archive_finished_days(store, archive_dir, NOW)
    for _ in range(2):
        archive = nightly.archive_finished_days(store, archive_dir, NOW)
        assert sorted(row.id for row in archive.read(READINGS).collect()) == [
            0,
            1,
            2,
            3,
            4,
        ]
    with pytest.raises(ValueError, match="into itself"):
        nightly.archive_finished_days(store, store.location, NOW)
