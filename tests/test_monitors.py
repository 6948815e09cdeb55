"""Test chunking, ordering and window finalization in streams with table-backed state."""

import pytest
from pyspark.errors import StreamingQueryException

from junctionflow.plans.alerts.queries import jam_state_stream
from junctionflow.plans.quality.queries import silent_sensor_stream
from junctionflow.schemas import MESSAGES, READINGS
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.snapshots import SnapshotTable
from junctionflow.streaming import ordered
from junctionflow.streaming.drill import CrashingRunner, await_crash
from junctionflow.streaming.guarded import OPEN_WINDOWS, GuardedWindows
from junctionflow.streaming.runner import Runner, await_all
from tests.support import (
    append_parquet_file,
    local,
    message,
    payload,
    reading,
    collect_tuples,
    write_dataset,
)

SPEEDS = {"13:00": 5, "08:00": 5, "12:29": 15, "08:10": 14.99}
ROWS = [
    reading(n, "J1", local(time), speed=SPEEDS[time]) for n, time in enumerate(SPEEDS)
]


@pytest.mark.parametrize(
    ("query", "columns", "wanted"),
    [
        (
            jam_state_stream,
            ["event_time", "previous_change"],
            [("08:00", None), ("12:29", "08:00"), ("13:00", "12:29")],
        ),
        (
            silent_sensor_stream,
            ["silent_from", "resumed_at"],
            [("08:10", "12:29"), ("13:00", None)],
        ),
    ],
)
def test_processes_backlog_in_hourly_chunks_and_rejects_out_of_order_rows(
    spark, tmp_path, monkeypatch, query, columns, wanted
):
    data_dir = write_dataset(tmp_path, sensor_readings=ROWS)
    out_dir = str(tmp_path / "out")
    attempts = []
    original_replace = SnapshotTable.replace

    def fail_once(table, df, chunk_id):
        attempts.append(chunk_id)
        if len(attempts) == 2:
            raise OSError("power cut")
        original_replace(table, df, chunk_id)

    monkeypatch.setattr(ordered, "_PORTION_ROWS_PER_CORE", 0)
    monkeypatch.setattr(SnapshotTable, "replace", fail_once)
    with pytest.raises(StreamingQueryException, match="power cut"):
        query(spark, data_dir, out_dir=out_dir)
    actual = collect_tuples(query(spark, data_dir, out_dir=out_dir).select(*columns))
    assert sorted(actual) == [
        tuple(time and local(time) for time in row) for row in wanted
    ]
    assert len(attempts) == 4 and len(set(attempts)) == 3

    append_parquet_file(
        tmp_path, READINGS, [reading(9, "J1", local("12:59:59"), speed=12)]
    )
    with pytest.raises(StreamingQueryException, match="J1 are not in order"):
        query(spark, data_dir, out_dir=out_dir)


def test_future_dated_reading_is_aggregated_without_closing_other_windows(
    spark, tmp_path
):
    batches = [
        [("12:01", 1), ("2025-03-17 12:00", 2), ("12:16:00.000001", 4)],
        [("12:02", 8), ("12:15", 16)],
        [("12:04:59", 32), ("12:05", 64), ("12:16", 128)],
    ]
    out_dir = str(tmp_path / "out")
    checkpoint_dir = str(tmp_path / "checkpoints")
    for batch in batches:
        messages = [
            message(n, payload("J1", local(time), n), local("12:15"))
            for time, n in batch
        ]
        append_parquet_file(tmp_path, MESSAGES, messages)
        windows = GuardedWindows(spark, out_dir)
        stream = Dataset(spark, str(tmp_path)).stream(MESSAGES)
        await_crash(windows.start(stream, CrashingRunner(checkpoint_dir)))
        await_all(windows.start(stream, Runner(checkpoint_dir)))

    totals_df = windows.read().select(
        "window_start", "total_vehicle_count", "ahead_readings"
    )
    assert sorted(collect_tuples(totals_df)) == [
        (local("12:00"), 1 + 8, 0),
        (local("12:05"), 64, 0),
        (local("12:15"), 4 + 16 + 128, 1),
        (local("2025-03-17 12:00"), 2, 1),
    ]
    assert SnapshotTable(spark, out_dir, OPEN_WINDOWS).read().count() == 3
