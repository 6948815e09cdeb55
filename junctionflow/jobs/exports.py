"""The nightly CSV export, its backfill, and the reports for planners.

Every export is a dataset named `<name>_<date>.csv` in the output folder. Each part file has a
header, and reading the part files in name order yields the rows in sorted order.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from junctionflow.distributed.concurrency import run_concurrently
from junctionflow.functions.clock import days_between, local_day, floor_timestamp
from junctionflow.operators import dashboard, deployment
from junctionflow.schemas import ALERTS, HISTORY_TABLES, READINGS, TableSpec
from junctionflow.sources.files import Location
from junctionflow.sources.formats import read_csv, write_csv
from junctionflow.sources.history import History
from junctionflow.sources.scratch import materialize, split

_ROWS_IN_ONE_TASK = 1_000_000
# Each time range rescans its day's files. With more ranges than this, one shuffle is cheaper.
_MAX_TIME_RANGES = 16
_MANIFEST_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "local_day": pa.date32(),
        "file_name": pa.string(),
        "row_count": pa.int64(),
    }
)


class Reports(NamedTuple):
    """The two daily reports, read back from their exported files."""

    hourly: DataFrame
    ranking: DataFrame


def export_name(name: str, day: date | str) -> str:
    return f"{name}_{day}"


def export_day(history: History, day: date, folder: str) -> DataFrame:
    """Export one local day of each history table, newest rows first, and return the manifest."""

    def export_table(table: TableSpec) -> dict[str, int]:
        return {
            str(day): _create_table_exporter(history, table, folder).write_day(str(day))
        }

    return _export_tables(history.spark, export_table)


def backfill(
    history: History, first_day: date, last_day: date, folder: str
) -> DataFrame:
    """Run the nightly export for every day in a date range, and return the manifest."""
    days = [str(day) for day in days_between(first_day, last_day)]

    def export_table(table: TableSpec) -> dict[str, int]:
        return _create_table_exporter(history, table, folder).write_days(days)

    return _export_tables(history.spark, export_table)


def export_days(
    history: History, table: TableSpec, days: list[str], folder: str
) -> None:
    """Export one table for the given ISO dates, which need not be consecutive."""
    _create_table_exporter(history, table, folder).write_days(days)


def export_stored_days(
    history: History, table: TableSpec, days: list[str], folder: str
) -> None:
    """Like `export_days`, but deduplicate the rows and expect a source partitioned by day.

    The rows are already grouped by day, so each task reads a time range directly from that day's
    files. A day is shuffled only if it is too large or too skewed for that.
    """
    exporter = _create_table_exporter(history, table, folder)
    time_column = table.time_column
    span_start = F.unix_micros(floor_timestamp(time_column))
    span_counts = defaultdict(dict)
    counts = (
        exporter.rows_on(days).groupBy(F.col("day").cast("string"), span_start).count()
    )
    for day, start, count in counts.collect():
        span_counts[day][start] = count

    def read_sorted_day(day: str) -> DataFrame:
        df = history.read_days(table, [day])
        boundaries = _compute_range_boundaries(span_counts[day])
        if (
            len(boundaries) >= _MAX_TIME_RANGES
            or max(span_counts[day].values(), default=0) > _ROWS_IN_ONE_TASK
        ):
            repartitioned_df = df.repartitionByRange(*exporter.order)
            return repartitioned_df.distinct().sortWithinPartitions(*exporter.order)
        range_dfs = [
            df.filter(_in_time_range(time_column, start, end)).coalesce(1).distinct()
            for end, start in pairwise([None, *boundaries, None])
        ]
        # Use coalesce(2): a union of DataFrames known to be single-partition would run as one task.
        sorted_dfs = [
            range_df.sortWithinPartitions(*exporter.order).coalesce(2)
            for range_df in range_dfs
        ]
        return reduce(DataFrame.union, sorted_dfs)

    exporter.write_ordered(days, read_sorted_day)


def _compute_range_boundaries(spans: dict[int, int]) -> list[int]:
    """Return task-sized time range boundaries, newest first, from row counts by span start."""
    boundaries = []
    range_size = 0
    previous_start = None
    for start, count in sorted(spans.items(), reverse=True):
        if range_size and range_size + count > _ROWS_IN_ONE_TASK:
            boundaries.append(previous_start)
            range_size = 0
        range_size = range_size + count
        previous_start = start
    return boundaries


def _in_time_range(time_column: str, start: int | None, end: int | None) -> Column:
    """Check that a timestamp is in `[start, end)`, in epoch microseconds. None means unbounded."""
    lower_bound = (
        F.lit(True)
        if start is None
        else F.col(time_column) >= F.timestamp_micros(F.lit(start))
    )
    return (
        lower_bound
        if end is None
        else lower_bound & (F.col(time_column) < F.timestamp_micros(F.lit(end)))
    )


def list_exported_days(spark: SparkSession, table: TableSpec, folder: str) -> list[str]:
    """List the days for which `folder` contains an export of `table`."""
    pattern = re.compile(rf"{export_name(table.name, '(.+)')}\.csv")
    names = Location(spark, folder).children()
    return [match[1] for match in map(pattern.fullmatch, names) if match]


def read_exports(
    spark: SparkSession, table: TableSpec, days: list[str], folder: str
) -> DataFrame:
    """Read a table's exports for the given days, skipping days that have no export."""
    exported_days = sorted(set(days) & set(list_exported_days(spark, table, folder)))
    paths = [f"{folder}/{export_name(table.name, day)}.csv" for day in exported_days]
    return read_csv(spark, paths, table.ddl)


def export_reports(history: History, day: date, folder: str) -> Reports:
    """Export one local day's hourly volumes and police deployment ranking."""
    readings = history.read(READINGS, day, day)
    alerts = history.read(ALERTS, day, day)
    reports = {
        "hourly_volume": dashboard.hourly_analytics(readings, history.zone),
        "deployment_ranking": _format_ranking(
            deployment.scores(readings, alerts, zone=history.zone)
        ),
    }

    def export_report(name: str) -> DataFrame:
        path = write_csv(reports[name], folder, export_name(name, day))
        return read_csv(history.spark, path, reports[name].schema)

    return Reports(
        *run_concurrently(
            history.spark, [partial(export_report, name) for name in reports]
        )
    )


def export_daily_rankings(history: History, folder: str) -> DataFrame:
    """Export the deployment ranking of every day with readings, and return all the scores."""
    scores = materialize(
        deployment.scores(
            history.read(READINGS), history.read(ALERTS), zone=history.zone
        )
    )
    day = F.col("local_day").cast("string")

    def get_scores_for_days(days: list[str]) -> DataFrame:
        labelled_df = deployment.with_hour_label(scores).filter(day.isin(days))
        return labelled_df.withColumn("day", day).drop("local_day")

    exporter = _DailyExporter(
        folder,
        "deployment_ranking",
        get_scores_for_days,
        deployment.rank_order(),
        history,
    )
    exporter.write_days(
        sorted(iso_date for (iso_date,) in scores.select(day).distinct().collect())
    )
    return scores


def _format_ranking(scores: DataFrame) -> DataFrame:
    return (
        deployment.with_hour_label(scores)
        .drop("local_day")
        .orderBy(*deployment.rank_order())
    )


@dataclass(frozen=True)
class _DailyExporter:
    """Writes one CSV dataset per day for a named export.

    `rows_on` returns the rows for a list of ISO dates, with an added `day` column.
    """

    folder: str
    name: str
    rows_on: Callable[[list[str]], DataFrame]
    order: list[Column]
    history: History

    def write_day(self, day: str, rows: DataFrame | None = None) -> int:
        """Write or overwrite one day's dataset, and return its row count."""
        observation = Observation()
        rows = (
            (self.rows_on([day]) if rows is None else rows)
            .drop("day")
            .orderBy(*self.order)
        )
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        write_csv(
            observed_df, self.folder, export_name(self.name, day), self.history.zone
        )
        return observation.get["rows"]

    def write_days(self, days: list[str]) -> dict[str, int]:
        """Write or overwrite many days' datasets in a few passes, and return row counts by day."""
        existing_names = set(Location(self.history.spark, self.folder).children())
        new_days = [day for day in days if self._file_name(day) not in existing_names]
        counts = self._write_together(new_days) if new_days else {}
        remaining_days = [day for day in days if day not in counts]
        return counts | (self._replace_each(remaining_days) if remaining_days else {})

    def write_ordered(
        self, days: list[str], read_sorted_day: Callable[[str], DataFrame]
    ) -> None:
        """Write or overwrite each day's dataset from pre-sorted rows.

        New datasets are staged and then moved into place, so they never appear partially written.
        """
        spark = self.history.spark
        existing_names = set(Location(spark, self.folder).children())
        staging_folder = f"{self.folder}/_staging-{uuid4().hex}"
        Location(spark, staging_folder).make_temporary_folder()

        def write_dataset(day: str) -> None:
            is_new = self._file_name(day) not in existing_names
            folder = staging_folder if is_new else self.folder
            path = write_csv(
                read_sorted_day(day),
                folder,
                export_name(self.name, day),
                self.history.zone,
            )
            if is_new:
                target = Location(spark, f"{self.folder}/{self._file_name(day)}")
                Location(spark, path).move_to(target)

        run_concurrently(spark, [partial(write_dataset, day) for day in days])

    def _replace_each(self, days: list[str]) -> dict[str, int]:
        """Partition the rows by day once, and overwrite each dataset from its partition."""
        df = self.rows_on(days)
        counts = dict(df.groupBy(F.col("day").cast("string")).count().collect())
        dfs_by_day = split(df, F.col("day"), counts)

        def overwrite_dataset(day: str) -> None:
            if counts.get(day, 0) > _ROWS_IN_ONE_TASK:
                self.write_day(day, dfs_by_day[day])
                return
            day_df = dfs_by_day.get(day, df.limit(0)).drop("day")
            sorted_df = day_df.coalesce(1).sortWithinPartitions(*self.order)
            write_csv(
                sorted_df, self.folder, export_name(self.name, day), self.history.zone
            )

        run_concurrently(
            self.history.spark, [partial(overwrite_dataset, day) for day in days]
        )
        return dict.fromkeys(days, 0) | counts

    def _write_together(self, days: list[str]) -> dict[str, int]:
        spark, df = self.history.spark, self.rows_on(days)
        staging_folder = f"{self.folder}/_staging-{uuid4().hex}"
        Location(spark, staging_folder).make_temporary_folder()
        sorted_df = df.orderBy("day", *self.order)
        staged_path = write_csv(
            sorted_df, staging_folder, self.name, self.history.zone, split_by="day"
        )
        counts = dict(df.groupBy(F.col("day").cast("string")).count().collect())
        for day in counts:
            target = Location(spark, f"{self.folder}/{self._file_name(day)}")
            Location(spark, f"{staged_path}/day={day}").move_to(target)

        empty_days = [day for day in days if day not in counts]
        write_header = partial(write_csv, df.drop("day").limit(0), self.folder)
        run_concurrently(
            spark,
            [partial(write_header, export_name(self.name, day)) for day in empty_days],
        )
        return counts | dict.fromkeys(empty_days, 0)

    def _file_name(self, day: str) -> str:
        return f"{export_name(self.name, day)}.csv"


def _create_table_exporter(
    history: History, table: TableSpec, folder: str
) -> _DailyExporter:
    def read_days(days: list[str]) -> DataFrame:
        day = local_day(table.time_column, history.zone)
        return history.read_days(table, days).withColumn("day", day)

    newest_first = [F.desc(table.time_column), F.desc("id")]
    return _DailyExporter(folder, table.name, read_days, newest_first, history)


def _export_tables(
    spark: SparkSession, export: Callable[[TableSpec], dict[str, int]]
) -> DataFrame:
    """Export the history tables concurrently, and return a manifest of their daily row counts."""
    table_counts = run_concurrently(
        spark, [partial(export, table) for table in HISTORY_TABLES]
    )
    entries = [
        {
            "table_name": table.name,
            "local_day": date.fromisoformat(day),
            "file_name": f"{export_name(table.name, day)}.csv",
            "row_count": row_count,
        }
        for table, counts in zip(HISTORY_TABLES, table_counts)
        for day, row_count in sorted(counts.items())
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries, _MANIFEST_SCHEMA))
