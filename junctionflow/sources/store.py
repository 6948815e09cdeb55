"""The traffic store: readings, congestion windows, alerts and quarantined messages."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from junctionflow.config import TIME_ZONE
from junctionflow.distributed.concurrency import run_concurrently
from junctionflow.schemas import (
    ALERTS,
    HISTORY_TABLES,
    READINGS,
    REJECTS,
    WINDOWS,
    TableSpec,
)
from junctionflow.sources.files import Location
from junctionflow.sources.history import History
from junctionflow.sources.tables import LogTable, to_sql_literal


class TrafficStore(History):
    """The tables written by the streaming application and read by the dashboard and exports."""

    def __init__(self, spark: SparkSession, location: str, zone: str = TIME_ZONE):
        self.spark = spark
        self.location = location
        self.zone = zone
        self.readings = self.table(READINGS)
        self.windows = self.table(WINDOWS)
        self.alerts = self.table(ALERTS)
        self.rejects = self.table(REJECTS)

    def table(self, spec: TableSpec) -> LogTable:
        return LogTable(self.spark, self.location, spec, self.zone)

    def create(self) -> Self:
        """Create any missing tables, leaving existing ones unchanged."""
        for table in (self.readings, self.windows, self.alerts, self.rejects):
            table.create()
        return self

    def register(self, database: str) -> None:
        """Register the tables in the catalog as `<database>.<table>`. Rerun to pick up new data."""
        location = to_sql_literal(self.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}"
        )
        tables = (self.readings, self.windows, self.alerts)
        run_concurrently(
            self.spark, [partial(table.register, database) for table in tables]
        )

    def load(
        self, source: History, tables: tuple[TableSpec, ...] = HISTORY_TABLES
    ) -> None:
        """Idempotently backfill history into a few sorted files per day, preserving its ids."""
        if isinstance(source, TrafficStore) and source.is_at(self.location):
            raise ValueError(
                f"loading {self.location} into itself would double its rows"
            )
        tasks = [
            partial(self.table(spec).load, source.read(spec), "history")
            for spec in tables
        ]
        run_concurrently(self.spark, tasks)

    def read(
        self,
        table: TableSpec,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        log_table = self.table(table).verified()
        return log_table.read(
            log_table.days(first_day, last_day) if first_day or last_day else None
        )

    def read_days(self, table: TableSpec, days: Sequence[str]) -> DataFrame:
        return self.table(table).verified().read(days)

    def is_at(self, location: str) -> bool:
        return str(Location(self.spark, location)) == str(
            Location(self.spark, self.location)
        )
