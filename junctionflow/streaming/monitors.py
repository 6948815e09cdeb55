"""Streaming monitors that detect jams, outages, incidents and unusually slow traffic.

Spark's per-key state, session windows and stream-stream joins all send a sensor's whole batch to
one task. To avoid that skew, these monitors store their state in tables and apply the operators in
`operators.incidents` to each micro-batch, which distributes a hot sensor across the cluster.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from junctionflow import config
from junctionflow.functions.clock import local_day
from junctionflow.operators import incidents
from junctionflow.operators.dashboard import get_latest_per_sensor
from junctionflow.operators.messages import parse_measurements
from junctionflow.schemas import ORIGIN_FIELDS, TableSpec
from junctionflow.sources.keyed import KeyedTable
from junctionflow.sources.scratch import cached
from junctionflow.sources.snapshots import SnapshotTable
from junctionflow.sources.tables import LogTable
from junctionflow.streaming.ordered import make_time_ordered_sink, require_in_order
from junctionflow.streaming.runner import Batch, Runner
from junctionflow.streaming.sinks import caching

_EVENT_FIELDS = {"sensor_id": "string", "event_time": "timestamp"}

JAM_CHANGES = TableSpec(
    "jam_changes",
    {
        "id": "bigint",
        **_EVENT_FIELDS,
        "avg_speed": "decimal(5,2)",
        "state": "string",
        "previous_change": "timestamp",
    },
    "event_time",
)
# Each sensor's latest state change, plus its latest reading stored with a null state.
JAM_STATES = TableSpec("jam_states", JAM_CHANGES.types)

OUTAGES = TableSpec(
    "outages",
    {"sensor_id": "string", "silent_from": "timestamp", "resumed_at": "timestamp"},
    "resumed_at",
)
LAST_SEEN = TableSpec("last_seen", _EVENT_FIELDS)

INCIDENTS = TableSpec(
    "incidents",
    {
        "sensor_id": "string",
        "first_alert": "timestamp",
        "last_alert": "timestamp",
        "alerts": "bigint",
        "min_speed": "decimal(5,2)",
        "max_count": "int",
    },
    "first_alert",
)

CONFIRMATIONS = TableSpec(
    "confirmations",
    {
        "alert_id": "bigint",
        **_EVENT_FIELDS,
        "window_start": "timestamp",
        "confirmed_at": "timestamp",
    },
    "window_start",
)

BASELINE_SPEEDS = TableSpec(
    "usual_speeds",
    {
        "sensor_id": "string",
        "hour": "int",
        "readings": "bigint",
        "speed_sum": "decimal(18,2)",
    },
)
SLOWNESS_WARNINGS = TableSpec(
    "slowness_warnings",
    {**ORIGIN_FIELDS, **_EVENT_FIELDS, "avg_speed": "double", "usual_speed": "double"},
    "event_time",
)


class JamMonitor:
    """Logs when a junction becomes jammed or clears. Fails on out-of-order batches."""

    def __init__(self, spark: SparkSession, root: str, zone: str = config.TIME_ZONE):
        self._changes = LogTable(spark, root, JAM_CHANGES, zone)
        self._states = SnapshotTable(spark, root, JAM_STATES)

    def start(self, readings: DataFrame, runner: Runner) -> StreamingQuery:
        """Start monitoring a stream of stored readings."""
        speeds = readings.select("id", *_EVENT_FIELDS, "avg_speed")
        sink = make_time_ordered_sink(self._advance, self._states)
        return runner.start_batches(JAM_CHANGES.name, speeds, sink)

    def read(self) -> DataFrame:
        """Return all state changes, each with the time of the sensor's previous change."""
        return self._changes.read()

    def _advance(self, readings: DataFrame, chunk_id: str) -> None:
        snapshot = self._states.read()
        states = snapshot.filter("state IS NOT NULL")
        last_seen = snapshot.filter("state IS NULL")
        require_in_order(readings, last_seen, ["event_time", "id"])
        latest = get_latest_per_sensor(
            readings.unionByName(last_seen, allowMissingColumns=True)
        )
        with cached(incidents.jam_changes(readings, states)) as changes:
            self._changes.load(changes, chunk_id)
            states = get_latest_per_sensor(changes.unionByName(states))
            self._states.replace(states.unionByName(latest), chunk_id)


class SilenceMonitor:
    """Logs sensor outages. Fails on out-of-order batches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        outage_threshold: timedelta = incidents.OUTAGE_THRESHOLD,
        zone: str = config.TIME_ZONE,
    ):
        self._longest = outage_threshold
        self._ended = LogTable(spark, root, OUTAGES, zone)
        self._last_seen = SnapshotTable(spark, root, LAST_SEEN)

    def start(self, readings: DataFrame, runner: Runner) -> StreamingQuery:
        """Start monitoring a stream of readings or measurements."""
        sink = make_time_ordered_sink(self._advance, self._last_seen)
        return runner.start_batches(OUTAGES.name, readings.select(*_EVENT_FIELDS), sink)

    def read(self, now: datetime) -> DataFrame:
        """Return ended outages and those still open as of `now`."""
        open_outages = incidents.find_open_outages(
            self._last_seen.read(), now, self._longest
        )
        return self._ended.read().unionByName(open_outages)

    def _advance(self, readings: DataFrame, chunk_id: str) -> None:
        last_seen = self._last_seen.read()
        require_in_order(readings, last_seen, ["event_time"])
        self._ended.load(
            incidents.find_ended_outages(readings, last_seen, self._longest), chunk_id
        )
        max_event_time = F.max("event_time").alias("event_time")
        latest = (
            readings.unionByName(last_seen).groupBy("sensor_id").agg(max_event_time)
        )
        self._last_seen.replace(latest, chunk_id)


class IncidentMonitor:
    """Groups alerts into incidents, regardless of arrival order.

    A late alert can extend an incident or merge two. Stored incidents are split at midnight, so a
    batch only updates the days its alerts fall on; `read` merges the partial incidents.
    """

    def __init__(self, spark: SparkSession, root: str, zone: str = config.TIME_ZONE):
        self._table = KeyedTable(spark, root, INCIDENTS, self._join_within_days, zone)

    def start(self, alerts: DataFrame, runner: Runner) -> StreamingQuery:
        """Start monitoring a stream of alerts."""
        return runner.start_batches(
            INCIDENTS.name, alerts, self._add, every=config.WINDOW_TRIGGER
        )

    def read(self) -> DataFrame:
        """Return all incidents, including those that may still be ongoing."""
        return incidents.merge_incidents(self._table.read())

    def _add(self, alerts: DataFrame, batch: Batch) -> None:
        self._table.fold(incidents.build_partial_incidents(alerts), str(batch))

    def _join_within_days(self, partials: DataFrame) -> DataFrame:
        return incidents.merge_incidents(
            partials, within=[local_day("first_alert", self._table.zone)]
        )


class AlertConfirmer:
    """Confirms alerts that fall in a congested window, whichever of the two arrives first."""

    def __init__(self, spark: SparkSession, root: str, zone: str = config.TIME_ZONE):
        self._table = KeyedTable(
            spark, root, CONFIRMATIONS, incidents.confirm_alerts, zone
        )

    def start(
        self, alerts: DataFrame, change_log: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Start matching a stream of alerts against a stream of window updates."""
        events = incidents.union_alerts_and_congestion(alerts, change_log)
        interval = config.WINDOW_TRIGGER
        return runner.start_batches(
            CONFIRMATIONS.name, events, self._match, every=interval
        )

    def read(self) -> DataFrame:
        """Return confirmed alerts, each with the time its window was first flagged as congested."""
        return self._table.read().dropna(subset=["alert_id", "confirmed_at"])

    def _match(self, events: DataFrame, batch: Batch) -> None:
        self._table.fold(events, str(batch))


class SlownessMonitor:
    """Flags readings below half the baseline speed for their junction and hour."""

    def __init__(self, spark: SparkSession, root: str, zone: str = config.TIME_ZONE):
        self._zone = zone
        self._usual = SnapshotTable(spark, root, BASELINE_SPEEDS)
        self._warnings = LogTable(spark, root, SLOWNESS_WARNINGS, zone)

    def has_learnt(self) -> bool:
        return self._usual.last_batch() is not None

    def learn(self, history: DataFrame) -> None:
        """Compute baseline speeds from stored readings. They stay fixed until the next call."""
        self._usual.replace(incidents.usual_speeds(history, zone=self._zone), "history")

    def start(self, messages: DataFrame, runner: Runner) -> StreamingQuery:
        """Start monitoring a stream of raw messages."""
        sink = caching(self._warn)
        return runner.start_batches(
            SLOWNESS_WARNINGS.name, parse_measurements(messages), sink
        )

    def read(self) -> DataFrame:
        """Return all warnings, each with the baseline speed it was compared against."""
        return self._warnings.read()

    def _warn(self, readings: DataFrame, batch: Batch) -> None:
        warnings = incidents.filter_unusually_slow(
            readings, self._usual.read(), self._zone
        )
        self._warnings.load(warnings, str(batch))
