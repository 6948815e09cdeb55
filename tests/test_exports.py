"""Tests for export and dashboard output files: content, sort order and overwrite behavior."""

import csv
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from junctionflow.jobs import exports, publishing
from junctionflow.plans.catalog import render_sql
from junctionflow.plans.planning.queries import public_district_release
from junctionflow.plans.storage.queries import daily_csv_export
from junctionflow.schemas import HISTORY_TABLES, READINGS, TableSpec
from junctionflow.sources.dataset import Dataset
from tests.awkward import to_csv_record
from tests.support import (
    NON_DEFAULT_SPARK_CONF,
    local,
    list_part_files,
    reading,
    collect_dicts,
    run_sql,
    create_isolated_session,
    collect_tuples,
    write_dataset,
)

DAY = date(2025, 3, 13)


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return Dataset(create_isolated_session(spark, NON_DEFAULT_SPARK_CONF), awkward_dir)


def read_csv_body(dataset_dir: Path, table: TableSpec) -> str:
    """Concatenate a dataset's part files in order, checking and stripping each file's header."""
    header = ",".join(table.columns) + "\n"
    texts = [part.read_bytes().decode() for part in list_part_files(dataset_dir)]
    assert texts and all(text.startswith(header) for text in texts)
    return "".join(text.removeprefix(header) for text in texts)


def build_expected_csv_body(rows: list[dict], table: TableSpec, day: date) -> str:
    day_rows = [row for row in rows if row[table.time_column].date() == day]
    day_rows.sort(key=lambda row: (row[table.time_column], row["id"]), reverse=True)
    return "".join(to_csv_record(row, table.columns) + "\n" for row in day_rows)


def read_csv_rows(dataset_dir: Path) -> list[dict]:
    texts = [part.read_text(encoding="utf-8") for part in list_part_files(dataset_dir)]
    return [
        row for text in texts for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def read_json_rows(dataset_dir: Path) -> list[dict]:
    texts = [part.read_text(encoding="utf-8") for part in list_part_files(dataset_dir)]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def is_in_rank_order(ranking: list[dict]) -> bool:
    keys = [
        (-Decimal(row["deployment_score"] or "Infinity"), row["junction"])
        for row in ranking
    ]
    return keys == sorted(keys)


def test_daily_export_writes_csv_newest_first(history, awkward, awkward_dir, tmp_path):
    lines_df = daily_csv_export(history.spark, awkward_dir, DAY, str(tmp_path))
    for table in HISTORY_TABLES:
        actual = read_csv_body(tmp_path / f"{table.name}_{DAY}.csv", table)
        assert actual == build_expected_csv_body(awkward[table.name], table, DAY) != ""
    assert sorted(collect_tuples(lines_df)) == sorted(
        (table.name, row["id"], to_csv_record(row, table.columns))
        for table in HISTORY_TABLES
        for row in awkward[table.name]
        if row[table.time_column].date() == DAY
    )


def test_csv_export_uses_minimal_quoting(spark, tmp_path):
    names = [
        " J1 ",
        "\tJ1",
        "#1",
        "J\r1",
        "J\r\n1",
        '"',
        '""',
        "\\",
        'J\\"1',
        "J'1",
        "\ufeffJ1",
    ]
    rows = [reading(n, name, local("2025-03-13 08:00")) for n, name in enumerate(names)]
    data_dir = write_dataset(tmp_path, sensor_readings=rows)
    lines_df = daily_csv_export(spark, data_dir, DAY, data_dir).drop("table_name")
    actual = read_csv_body(tmp_path / f"sensor_readings_{DAY}.csv", READINGS)
    assert actual == build_expected_csv_body(rows, READINGS, DAY)
    assert dict(lines_df.collect()) == {
        row["id"]: to_csv_record(row, READINGS.columns) for row in rows
    }


def test_backfill_matches_daily_export_for_each_day(history, awkward, tmp_path):
    days = [date(2025, 3, 11), date(2025, 3, 12), DAY]
    exports.backfill(history, days[0], days[-1], str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 9
    for table in HISTORY_TABLES:
        actual = [
            read_csv_body(tmp_path / f"{table.name}_{day}.csv", table) for day in days
        ]
        assert actual == [
            build_expected_csv_body(awkward[table.name], table, day) for day in days
        ]
        assert actual[0] == ""


def test_rerun_overwrites_only_requested_days(spark, history, tmp_path):
    out = tmp_path / "out"
    exports.backfill(history, date(2025, 3, 12), date(2025, 3, 14), str(out))
    other_day_files = list_part_files(out / "sensor_readings_2025-03-14.csv")

    corrected_rows = [reading(1, "J1", local("2025-03-13 08:00"))]
    corrected_source = Dataset(
        spark, write_dataset(tmp_path / "data", sensor_readings=corrected_rows)
    )
    manifest_df = exports.backfill(corrected_source, date(2025, 3, 12), DAY, str(out))

    assert [row.row_count for row in manifest_df.collect()] == [0, 1, 0, 0, 0, 0]
    assert read_csv_body(out / "sensor_readings_2025-03-12.csv", READINGS) == ""
    actual = read_csv_body(out / f"sensor_readings_{DAY}.csv", READINGS)
    assert actual == build_expected_csv_body(corrected_rows, READINGS, DAY)
    assert list_part_files(out / "sensor_readings_2025-03-14.csv") == other_day_files


def test_rerun_scan_count_is_independent_of_day_count(spark, tmp_path, monkeypatch):
    rows = [reading(day, "J1", local(f"2025-03-0{day} 08:00")) for day in range(1, 7)]
    source = Dataset(spark, write_dataset(tmp_path, sensor_readings=rows))
    days = [str(row["event_time"].date()) for row in rows]
    exports.export_days(source, READINGS, days, str(tmp_path))
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    instrumented_df = source.read(READINGS).mapInArrow(count_scans, READINGS.ddl)
    monkeypatch.setattr(Dataset, "read", lambda *_: instrumented_df)
    exports.export_days(source, READINGS, days[:2], str(tmp_path))
    two_day_scan_count = scan_count.value
    exports.export_days(source, READINGS, days, str(tmp_path))
    assert scan_count.value == 2 * two_day_scan_count > 0


def test_reports_are_sorted_and_overwritten_on_rerun(history, awkward_dir, tmp_path):
    for _ in range(2):
        exports.export_reports(history, DAY, str(tmp_path))
    hourly_rows = read_csv_rows(tmp_path / f"hourly_volume_{DAY}.csv")
    expected = collect_dicts(run_sql(awkward_dir, render_sql("daily_report_export")))
    assert [(int(row["hour"]), row["sensor_id"]) for row in hourly_rows] == sorted(
        (row["hour"], row["sensor_id"]) for row in expected
    )
    assert is_in_rank_order(read_csv_rows(tmp_path / f"deployment_ranking_{DAY}.csv"))


def test_exports_ranking_for_each_day_with_readings(history, awkward, tmp_path):
    exports.export_daily_rankings(history, str(tmp_path))
    rankings = {path.stem[-10:]: read_csv_rows(path) for path in tmp_path.glob("*.csv")}
    assert {
        (day, row["junction"]) for day, rows in rankings.items() for row in rows
    } == {
        (str(row["event_time"].date()), row["sensor_id"])
        for row in awkward["sensor_readings"]
    }
    assert all(map(is_in_rank_order, rankings.values()))
    assert rankings["2025-03-14"][0]["deployment_score"] == ""


def test_dashboard_files_preserve_order_and_null_scores(history, tmp_path):
    publishing.publish_dashboard(history, local("19:00"), str(tmp_path))
    views = {path.stem: read_json_rows(path) for path in tmp_path.glob("*.json")}
    for ranked_rows in (views["deployment_ranking"], views["recent_alerts"]):
        assert [row["place"] for row in ranked_rows] == list(
            range(1, len(ranked_rows) + 1)
        )
    assert views["deployment_ranking"][0]["deployment_score"] is None
    hourly_keys = [(row["hour"], row["sensor_id"]) for row in views["hourly_analytics"]]
    assert hourly_keys == sorted(hourly_keys)
    sensor_ids = {sensor_id for _, sensor_id in hourly_keys}
    for view in ("live_traffic", "active_sensors", "volume_profile"):
        assert sorted(row["sensor_id"] for row in views[view]) == sorted(sensor_ids)


def test_public_release_omits_sensor_ids(spark, awkward_dir, tmp_path):
    public_district_release(spark, awkward_dir, str(tmp_path))
    rows = read_csv_rows(tmp_path / "district_traffic.csv")
    assert ",".join(rows[0]) == "district,local_day,hour,suppressed,vehicles,mean_speed"
    actual = {
        (row["suppressed"], bool(row["vehicles"] or row["mean_speed"])) for row in rows
    }
    assert actual == {("True", False), ("False", True)}
