"""End-to-end tests for the CLI."""

import os
import re

import pytest

from junctionflow.cli import main
from junctionflow.schemas import MESSAGES, READINGS
from junctionflow.sources.store import TrafficStore
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    local,
    message,
    list_part_files,
    payload,
    reading,
    write_dataset,
)

NOW = "2025-03-14T19:00+05:30"


@pytest.fixture
def data(tmp_path):
    rows = [
        reading(1, "J1", local("2025-01-01 08:00")),
        reading(2, "J1", local("08:00"), count=120, speed=5),
        reading(3, "J2", local("09:00")),
    ]
    return write_dataset(tmp_path / "data", sensor_readings=rows)


def run(*args, **flags) -> None:
    main(
        [
            *args,
            *[
                str(part)
                for flag, value in flags.items()
                for part in (f"--{flag}", value)
            ],
        ]
    )


def test_end_to_end_from_publish_to_purge(spark, data, tmp_path, capsys):
    topics, store, out, archive = map(
        tmp_path.joinpath, ("topics", "store", "out", "archive")
    )
    run("publish", data=data, topics=topics)
    run(
        "stream",
        "--from-earliest",
        topics=topics,
        store=store,
        checkpoints=tmp_path / "progress",
    )
    run("export", store=store, day="2025-03-14", out=out)
    assert capsys.readouterr().out.splitlines() == [
        "sensor_readings_2025-03-14.csv: 2 rows",
        "congestion_windows_2025-03-14.csv: 2 rows",
        "critical_alerts_2025-03-14.csv: 1 rows",
    ]

    run("report", store=store, day="2025-03-14", out=out)
    (ranking_file,) = list_part_files(out / "deployment_ranking_2025-03-14.csv")
    assert ranking_file.read_text().splitlines()[1:] == [
        "J1,08:00,120,5.0,1,48.00,DEPLOY POLICE",
        "J2,09:00,10,40.0,0,0.25,MONITOR",
    ]
    run("dashboard", store=store, now=NOW, out=out)
    assert spark.read.json(str(out / "deployment_ranking.json")).count() == 2

    run("archive", store=store, now=NOW, out=archive)
    run("purge", store=store, now=NOW)
    assert TrafficStore(spark, str(archive)).read(READINGS).count() == 1
    assert capsys.readouterr().out == f"{store}/sensor_readings/local_day=2025-01-01\n"


def test_replay_produces_same_windows_in_one_or_four_micro_batches(
    spark, tmp_path, monkeypatch
):
    for hour in range(4):
        msg = message(hour, payload("J1", local(f"{15 - hour}:00")))
        os.utime(append_parquet_file(tmp_path, MESSAGES, [msg]), (hour, hour))
    for num_batches in (1, 4):
        store = TrafficStore(spark, str(tmp_path / f"store{num_batches}"))
        run(
            "stream",
            data=tmp_path,
            store=store.location,
            checkpoints=tmp_path / str(num_batches),
        )
        assert store.windows.scan().select("batch").distinct().count() == num_batches
        assert [row.total_vehicle_count for row in store.windows.read().collect()] == [
            10
        ] * 4
        monkeypatch.setattr("junctionflow.sources.dataset._PORTION_BYTES_PER_CORE", 1)


def test_live_traffic_from_streaming_table_matches_batch(spark, data, tmp_path):
    topics, latest, checkpoints = map(
        tmp_path.joinpath, ("topics", "latest", "progress")
    )
    run("publish", data=data, topics=topics)
    run(
        "latest",
        "--from-earliest",
        topics=topics,
        latest=latest,
        checkpoints=checkpoints,
    )
    run("dashboard", data=data, now=NOW, out=tmp_path / "searched")
    run("dashboard", data=data, now=NOW, out=tmp_path / "streamed", latest=latest)
    batch_df, streamed_df = (
        spark.read.json(str(tmp_path / subdir / "live_traffic.json"))
        for subdir in ("searched", "streamed")
    )
    assert_same_rows(streamed_df, batch_df)


def test_init_loads_history_and_registers_tables(spark, data, tmp_path):
    run("init", store=tmp_path / "store", data=data, register="command_line")
    assert spark.table("command_line.sensor_readings").count() == 3


def test_query_reads_parameters_from_flags(spark, data, tmp_path):
    run(
        "query",
        "active_sensors",
        data=data,
        now="2025-03-15T00:00+05:30",
        out=tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).isEmpty()
    with pytest.raises(SystemExit, match="takes no day"):
        run("query", "active_sensors", data=data, day="2025-03-14")


def test_rejects_timestamp_without_utc_offset(capsys):
    with pytest.raises(SystemExit):
        run("purge", store="anywhere", now="2025-03-14T19:00")
    assert "needs an offset" in capsys.readouterr().err
