"""Parquet tables partitioned by local day, with idempotent batch writes."""

import json
import re
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from functools import cached_property, partial
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from junctionflow.config import TIME_ZONE
from junctionflow.distributed.concurrency import run_concurrently
from junctionflow.functions.clock import to_local_date, local_day, to_micros
from junctionflow.schemas import ORIGIN_FIELDS, TableSpec
from junctionflow.sources.files import Location
from junctionflow.sources.scratch import is_scratch

_DAY_PREFIX = "local_day="
_BATCH_PREFIX = "batch="
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class LogTable:
    """An append-only table stored under `<root>/<name>/local_day=<date>/batch=<name>/`.

    In addition to the declared columns, each row records the `batch` that wrote it and the
    partition and offset of its source message, if any. Concurrent writers are not supported.
    """

    partitions = ("local_day", "batch")

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, zone: str = TIME_ZONE
    ):
        self.spark = spark
        self.spec = spec
        self.zone = zone
        self.path = f"{root}/{spec.name}"
        self._cutoffs = f"{self.path}.cutoffs"
        metadata_fields = {**ORIGIN_FIELDS, "local_day": "date", "batch": "string"}
        self._stored = TableSpec(spec.name, {**spec.types, **metadata_fields})
        self._declared = f"{spec.ddl}\ndays of {spec.time_column} in {zone}\n"

    def create(self) -> None:
        """Create the table if missing; raise if it exists with a different schema or time zone."""
        if not self._definition.exists():
            self._definition.create_text(self._declared)
        self.verified()

    def verified(self) -> Self:
        """Validate that the table exists with the expected schema and time zone, and return it."""
        if not self._definition.exists():
            raise FileNotFoundError(f"no table was created at {self.path}")
        if (actual := self._definition.read_text()) != self._declared:
            raise ValueError(
                f"{self.path} was created as {actual!r}, not as {self._declared!r}"
            )
        return self

    def days(self, first: date | None = None, last: date | None = None) -> list[str]:
        """List the day partitions as ISO dates, optionally within an inclusive range."""
        days = self._named(self.path, _DAY_PREFIX)
        # Years after 9999 have a leading "+", which would otherwise sort before the digits.
        sort_keys = {day: day.replace("+", "~") for day in days}
        return [
            d
            for d, key in sort_keys.items()
            if str(first or key) <= key <= str(last or key)
        ]

    def batches(self, day: str) -> list[str]:
        """List the batch partitions for a day."""
        return self._named(self.folder(day), _BATCH_PREFIX)

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct local days in a DataFrame with this table's schema."""
        days_df = df.select(self.day().alias("day")).distinct()
        return [day for (day,) in days_df.select(F.col("day").cast("string")).collect()]

    def scan(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read unexpired rows with metadata columns, listing only the partitions for `days`."""
        return self._unexpired(self._scan_days(days))

    def scan_batches(
        self, batches: Mapping[str, Iterable[str]], with_expired: bool = False
    ) -> DataFrame:
        """Scan the given batches for each day, optionally including expired rows still on disk."""
        df = self._scan(
            [self.folder(day, batch) for day in batches for batch in batches[day]]
        )
        return df if with_expired else self._unexpired(df)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read unexpired rows with only the declared columns."""
        return self.scan(days).select(*self.spec.columns)

    def id_ceiling(self, batch_hints: list[str]) -> int:
        """Return an upper bound on the stored ids, or 0 for a new table.

        Uses the high-water mark recorded by the last write, so a stream can start without listing
        the table. Otherwise computes the maximum id. The batches likely to contain it,
        `batch_hints`, give a lower bound that lets Parquet statistics prune the full scan.
        """
        if self._ceiling.exists() and re.fullmatch(
            r"\d+\n", text := self._ceiling.read_text()
        ):
            return int(text)
        if not self.days():
            return 0
        df = self._scan_days(None)
        lower_bound = (
            df.filter(F.col("batch").isin(batch_hints)).agg(F.max("id")).first()[0] or 0
        )
        return (
            df.filter(F.col("id") > lower_bound).agg(F.max("id")).first()[0]
            or lower_bound
        )

    def append(self, df: DataFrame, batch: str, id_ceiling: int | None = None) -> None:
        """Append rows without repartitioning. Retrying a batch overwrites its previous attempt.

        If `id_ceiling` is given, the caller guarantees that no id exceeds it after the write.
        """
        self._note_ceiling(id_ceiling)
        self._replace_partitions(self._to_stored(df, batch))

    def load(self, df: DataFrame, batch: str | Mapping[str, str]) -> None:
        """Bulk-load rows like `append`, but as evenly sized files sorted for data skipping.

        `batch` is either a single batch name or a mapping from ISO date to batch name.
        """
        self._note_ceiling(None)
        self._replace_partitions(self._clustered(self._to_stored(df, batch)))

    def expire(
        self, cutoff: datetime, scope: Mapping[str, list[str]] | None = None
    ) -> list[str]:
        """Permanently expire rows older than `cutoff` for all readers.

        Partially expired partitions are rewritten. Their retained rows are staged first, so a
        failed job loses no data. The cutoff is then recorded and applied as a filter on read.
        Fully expired folders are returned for the table's owner to delete, unless the table is in
        this application's scratch storage, in which case they are cleared here.

        If `scope` maps days to batches, only those batches are rewritten, cleared or returned.
        """
        expired = F.col(self.spec.time_column) < F.lit(cutoff)
        candidate_days = self.verified().days(last=to_local_date(cutoff, self.zone))
        batches = {day: self.batches(day) for day in candidate_days}
        target_batches = (
            batches if scope is None else {day: scope.get(day, []) for day in batches}
        )
        affected_partitions = (
            self.scan_batches(target_batches, with_expired=True)
            .groupBy(F.col("local_day").cast("string").alias("day"), "batch")
            .agg(
                F.bool_or(expired).alias("is_affected"),
                F.bool_and(expired).alias("is_emptied"),
            )
            .filter("is_affected")
            .collect()
        )
        if partitions_to_rewrite := [
            p for p in affected_partitions if not p.is_emptied
        ]:
            df = self._scan(
                [self.folder(p.day, p.batch) for p in partitions_to_rewrite]
            )
            self._replace_partitions(self._clustered(df.filter(~expired)))
        cutoff_micros = to_micros(cutoff - _EPOCH)
        if not (
            marker := Location(self.spark, f"{self._cutoffs}/{cutoff_micros}")
        ).exists():
            marker.create_text(str(cutoff_micros))

        expired_folders = []
        for day, partitions in groupby(sorted(affected_partitions), lambda p: p.day):
            paths = [self.folder(day, p.batch) for p in partitions if p.is_emptied]
            expired_folders += (
                [self.folder(day)] if len(paths) == len(batches[day]) else paths
            )
        if not is_scratch(self.spark, self.path):
            return expired_folders
        run_concurrently(
            self.spark, [partial(self._clear, folder) for folder in expired_folders]
        )
        return []

    def register(self, database: str) -> None:
        """Register the table and its current partitions in the SQL catalog.

        The table is exposed as a view over `<name>_files` that reads the retention cutoff on
        every query.
        """
        table_name = f"`{database}`.{self.spec.name}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name}_files "
            f"({self.spec.ddl}, local_day date, batch string) "
            f"USING parquet PARTITIONED BY (local_day, batch) LOCATION {to_sql_literal(self.path)}"
        )
        self.spark.sql(f"MSCK REPAIR TABLE {table_name}_files SYNC PARTITIONS")
        (cutoffs_dir := Location(self.spark, self._cutoffs)).make_folder()
        cutoff_sql = f"SELECT max(bigint(value)) FROM text.`{str(cutoffs_dir).replace('`', '``')}`"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {table_name} AS SELECT * FROM {table_name}_files "
            f"WHERE (unix_micros({self.spec.time_column}) < ({cutoff_sql})) IS NOT TRUE"
        )

    def day(self) -> Column:
        """Return an expression that derives the local day from the table's time column."""
        column = self.spec.time_column
        return (
            F.col(column)
            if self.spec.types[column] == "date"
            else local_day(column, self.zone)
        )

    def folder(self, day: str, batch: str | None = None) -> str:
        return f"{self.path}/{_DAY_PREFIX}{day}" + (
            f"/{_BATCH_PREFIX}{batch}" if batch else ""
        )

    @cached_property
    def _definition(self) -> Location:
        return Location(self.spark, f"{self.path}/_definition")

    @cached_property
    def _ceiling(self) -> Location:
        return Location(self.spark, f"{self.path}/_id_ceiling")

    def _note_ceiling(self, id_ceiling: int | None) -> None:
        """Set or invalidate the id ceiling before a write, so a crash cannot leave it too low."""
        self.create()
        if id_ceiling is not None:
            self._ceiling.rewrite_text(f"{id_ceiling}\n")
        elif self._ceiling.exists():
            self._ceiling.rewrite_text("unknown\n")

    def _named(self, folder: str, prefix: str) -> list[str]:
        names = Location(self.spark, folder).children()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _scan_days(self, days: Iterable[str] | None) -> DataFrame:
        if days is None:
            return self._scan(
                [self.path] if Location(self.spark, self.path).exists() else []
            )
        return self._scan(
            [self.folder(day) for day in sorted(set(days) & set(self.days()))]
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored.ddl)
        return (reader.option("basePath", self.path) if folders else reader).parquet(
            *folders
        )

    def _unexpired(self, df: DataFrame) -> DataFrame:
        names = Location(self.spark, self._cutoffs).children()
        if not (
            cutoffs := [int(name) for name in names if name.lstrip("-").isdecimal()]
        ):
            return df
        cutoff = F.timestamp_micros(F.lit(max(cutoffs)))
        pruned_df = df.filter(F.col("local_day") >= local_day(cutoff, self.zone))
        return pruned_df.filter(F.col(self.spec.time_column) >= cutoff)

    def _to_stored(self, df: DataFrame, batch: str | Mapping[str, str]) -> DataFrame:
        types = {
            **self.spec.types,
            **{c: t for c, t in ORIGIN_FIELDS.items() if c in df.columns},
        }
        typed_df = df.select(
            *[F.col(name).cast(dtype) for name, dtype in types.items()]
        )
        batch_col = (
            F.lit(batch)
            if isinstance(batch, str)
            else _lookup_by_day(batch, self.day())
        )
        return typed_df.withColumns({"local_day": self.day(), "batch": batch_col})

    def _replace_partitions(self, df: DataFrame) -> None:
        """Stage the files and replace only the partitions in `df` (dynamic partition overwrite)."""
        writer = df.write.partitionBy(*self.partitions).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _clear(self, folder: str) -> None:
        self.scan([]).write.partitionBy("batch").parquet(folder, mode="overwrite")

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by day and sort. Small days stay in one task, while AQE splits large ones."""
        sensor_cols = [column for column in self.spec.columns if column == "sensor_id"]
        rebalanced = df.hint("rebalance", "local_day")
        return rebalanced.sortWithinPartitions(
            *self.partitions, *sensor_cols, self.spec.time_column
        )


def _lookup_by_day(values_by_day: Mapping[str, str], day: Column) -> Column:
    """Look up each row's day in a mapping keyed by ISO date."""
    return F.from_json(F.lit(json.dumps(values_by_day)), "map<string,string>")[
        day.cast("string")
    ]


def to_sql_literal(text: str) -> str:
    """Quote text as a SQL string literal, for clauses that do not support bind parameters."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
