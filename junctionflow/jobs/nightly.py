"""Nightly export, archival and retention for a persistent store.

Exports and archives record which of the store's batches they contain. Runs are therefore
incremental and idempotent: only days with new rows are processed, and rerunning after a success
or a failure adds no duplicates.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.config import RETENTION_DAYS
from junctionflow.distributed.concurrency import run_concurrently
from junctionflow.functions.clock import DAY, to_local_date
from junctionflow.jobs import exports, upkeep
from junctionflow.schemas import HISTORY_TABLES, READINGS, TableSpec
from junctionflow.sources.files import Location
from junctionflow.sources.history import History
from junctionflow.sources.snapshots import SnapshotTable
from junctionflow.sources.store import TrafficStore
from junctionflow.sources.tables import LogTable

_BATCH_MARKER_PREFIX = "_batches."


def export_and_expire(
    store: TrafficStore,
    folder: str,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
) -> list[str]:
    """Update the export of every day with new rows, and only then apply retention.

    Returns the fully expired folders for the store's owner to delete. A batch that a live stream
    writes during the run is excluded, and stays intact until the next run has exported it.
    """
    tables = [store.table(spec).verified() for spec in HISTORY_TABLES]
    exported = run_concurrently(
        store.spark, [partial(_update_exports, t, folder) for t in tables]
    )
    return upkeep.apply_retention(
        store, now, retention_days, exported[HISTORY_TABLES.index(READINGS)]
    )


def archive_finished_days(
    live_store: TrafficStore, location: str, now: datetime
) -> TrafficStore:
    """Copy the days before today to the store at `location`, compacted to a few sorted files each.

    Late-arriving rows for an archived day are appended by the next run as one additional part.
    The live store is not modified.
    """
    if live_store.is_at(location):
        raise ValueError(f"archiving {location} into itself would double its rows")
    archive = TrafficStore(live_store.spark, location, live_store.zone).create()

    def archive_table(spec: TableSpec) -> None:
        source = live_store.table(spec).verified()
        target = archive.table(spec)
        days = source.days(last=to_local_date(now, live_store.zone) - DAY)
        tracker = _BatchTracker(source, {day: target.folder(day) for day in days})
        if tracker.new:
            target.load(source.scan_batches(tracker.new), tracker.turns)
            tracker.note()

    run_concurrently(
        live_store.spark, [partial(archive_table, spec) for spec in HISTORY_TABLES]
    )
    return archive


class _BatchTracker:
    """Tracks a table's `new` batches per day: those missing from the target's marker files."""

    def __init__(self, table: LogTable, target_folders: dict[str, str]):
        self._spark = table.spark
        self._copies = target_folders
        self.new: dict[str, list[str]] = {}
        self.turns: dict[str, str] = {}
        self.batches = {day: table.batches(day) for day in target_folders}
        for day, folder in target_folders.items():
            markers = [
                name
                for name in self._at(folder).children()
                if name.startswith(_BATCH_MARKER_PREFIX)
            ]
            marker_text = "\n".join(
                self._at(f"{folder}/{name}").read_text() for name in markers
            )
            if new_batches := sorted(
                set(self.batches[day]) - set(marker_text.split("\n"))
            ):
                self.new[day], self.turns[day] = new_batches, f"run{len(markers)}"

    def note(self) -> None:
        """For each day with new batches, write a marker recording all its `batches` as copied."""
        for day, run_id in self.turns.items():
            marker = self._at(f"{self._copies[day]}/{_BATCH_MARKER_PREFIX}{run_id}")
            marker.create_text("\n".join(self.batches[day]))

    def _at(self, path: str) -> Location:
        return Location(self._spark, path)


class _PendingExport(History):
    """Source for a table's pending exports: its new batches plus previously exported rows."""

    def __init__(self, table: LogTable, folder: str, new_batches: dict[str, list[str]]):
        self.spark, self.zone = table.spark, table.zone
        self._table = table
        self._folder = folder
        self._new = new_batches
        backup_spec = TableSpec(
            table.spec.name, {**table.spec.types, "local_day": "string"}
        )
        self._earlier = SnapshotTable(table.spark, f"{folder}/_editions", backup_spec)
        self._saved = self._earlier.read()

    def save_earlier_rows(self) -> None:
        """Back up the pending days' existing exports, merged with any earlier backup of them."""
        spec = self._table.spec
        pending_days = list(self._new)
        backup_df = self._saved_on(pending_days)
        backed_up_days = self._table.days_of(backup_df)
        read_exported = partial(
            exports.read_exports, self.spark, spec, folder=self._folder
        )
        other_days = [day for day in pending_days if day not in backed_up_days]
        merged_df = (
            read_exported(backed_up_days)
            .union(backup_df)
            .distinct()
            .union(read_exported(other_days))
        )
        snapshot_df = merged_df.withColumn(
            "local_day", self._table.day().cast("string")
        )
        self._earlier.replace(snapshot_df, uuid4().hex, partitions=["local_day"])
        self._saved = self._earlier.read()

    def read(
        self,
        table: TableSpec,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        return self.read_days(table, self._table.days(first_day, last_day))

    def read_days(self, table: TableSpec, days: Sequence[str]) -> DataFrame:
        batches = {day: self._new.get(day, []) for day in days}
        new_df = self._table.scan_batches(batches, with_expired=True)
        return new_df.select(*table.columns).union(self._saved_on(days))

    def _saved_on(self, days: Sequence[str]) -> DataFrame:
        # Backups written by an earlier release are unpartitioned and need a full scan.
        day = F.col("local_day")
        pruned_df = self._saved.filter(day.isin(list(days)) | day.isNull())
        filtered_df = pruned_df.filter(
            self._table.day().cast("string").isin(list(days))
        )
        return filtered_df.drop("local_day")


def _update_exports(table: LogTable, folder: str) -> dict[str, list[str]]:
    """Merge each pending day's stored rows into its export, and return all exported batches.

    An export is the only copy of its expired rows, and overwriting it is not atomic, so its rows
    are first saved to a backup table. If a crash destroys an export, its batch marker is lost
    too. That makes the day pending again, and its rows are recovered from the backup.
    """
    spec = table.spec
    export_paths = {
        day: f"{folder}/{exports.export_name(spec.name, day)}.csv"
        for day in table.days()
    }
    tracker = _BatchTracker(table, export_paths)
    if not (pending_days := list(tracker.new)):
        return tracker.batches
    pending_export = _PendingExport(table, folder, tracker.new)
    pending_export.save_earlier_rows()
    exports.export_stored_days(pending_export, spec, pending_days, folder)
    tracker.note()
    return tracker.batches
