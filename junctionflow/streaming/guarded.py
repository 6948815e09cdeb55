"""Congestion windows with a watermark that is robust to clock skew.

Spark's watermark follows the maximum event time across all aggregated rows. Here a future-dated
reading must count toward its own window without closing any other, so the state of open windows
is stored in a separate table.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from junctionflow import config
from junctionflow.functions.clock import to_micros, micros_between
from junctionflow.operators import congestion
from junctionflow.operators.messages import parse_measurements
from junctionflow.schemas import WINDOWS, TableSpec
from junctionflow.sources.scratch import cached
from junctionflow.sources.snapshots import SnapshotTable
from junctionflow.sources.tables import LogTable
from junctionflow.streaming.runner import Batch, Runner
from junctionflow.streaming.sinks import SerialAppender, caching

_KEY_FIELDS = {
    "sensor_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
}
_COUNT_FIELDS = {
    "readings": "bigint",
    "ahead_readings": "bigint",
    "total_vehicle_count": "bigint",
}
_SUM_FIELDS = {
    **_COUNT_FIELDS,
    "speed_sum": "decimal(25,12)",
    "speed_rest": "decimal(38,0)",
}

OPEN_WINDOWS = TableSpec(
    "open_windows", {**_KEY_FIELDS, **_SUM_FIELDS, "newest_trusted": "timestamp"}
)
GUARDED_WINDOWS = replace(
    WINDOWS, name="guarded_windows", types={**WINDOWS.types, **_COUNT_FIELDS}
)


class GuardedWindows:
    """Appends the running totals of the windows updated by each batch to a log table.

    A reading is trusted unless its event time exceeds its ingestion time by more than `tolerance`.
    The watermark is the latest trusted event time from previous batches minus `lateness`. A window
    closes once the watermark reaches its end.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lateness: timedelta = config.WATERMARK_DELAY,
        tolerance: timedelta = config.CLOCK_SKEW_TOLERANCE,
        rule: congestion.WindowRule = congestion.DEFAULT_WINDOW_RULE,
        zone: str = config.TIME_ZONE,
    ):
        self._lateness = lateness
        self._tolerance = tolerance
        self._rule = rule
        self._open = SnapshotTable(spark, root, OPEN_WINDOWS)
        self._log = LogTable(spark, root, GUARDED_WINDOWS, zone)
        self._append = caching(SerialAppender(self._log))

    def start(
        self,
        messages: DataFrame,
        runner: Runner,
        every: timedelta = config.WINDOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the windowed aggregation over a stream of raw messages."""
        readings = parse_measurements(messages)
        return runner.start_batches(
            GUARDED_WINDOWS.name, readings, self._advance, every=every
        )

    def read(self) -> DataFrame:
        """Return the latest version of each window, with its count of future-dated readings."""
        return congestion.current_windows(self._log.read())

    def _advance(self, readings: DataFrame, batch: Batch) -> None:
        if self._open.includes(str(batch)):
            return
        is_future_dated = micros_between("ingested_at", "event_time") > to_micros(
            self._tolerance
        )
        batch_totals = congestion.aggregate_window_totals(
            readings,
            self._rule,
            F.count_if(is_future_dated).alias("ahead_readings"),
            F.max(F.when(~is_future_dated, F.col("event_time"))).alias(
                "newest_trusted"
            ),
            F.lit(True).alias("is_changed"),
        )
        previous_state = self._open.read().withColumn("is_changed", F.lit(False))
        totals = (
            batch_totals.filter(self._is_open_after(previous_state))
            .unionByName(previous_state)
            .groupBy(*_KEY_FIELDS)
            .agg(
                *[
                    F.sum(name).cast(dtype).alias(name)
                    for name, dtype in _SUM_FIELDS.items()
                ],
                *[F.max(name).alias(name) for name in ("newest_trusted", "is_changed")],
            )
        )
        with cached(totals):
            updated_df = congestion.compute_congestion_index(
                totals.filter("is_changed"), self._rule
            )
            self._append(
                updated_df.withColumn("computed_at", F.current_timestamp()), batch
            )
            self._open.replace(totals.filter(self._is_open_after(totals)), str(batch))

    def _is_open_after(self, windows: DataFrame) -> Column:
        """Return a predicate for windows that end after the watermark derived from `windows`.

        The window with the latest trusted event time always stays open, so state eviction never
        loses the watermark.
        """
        (max_trusted_micros,) = windows.agg(
            F.unix_micros(F.max("newest_trusted"))
        ).first()
        if max_trusted_micros is None:
            return F.lit(True)
        return F.unix_micros("window_end") > max_trusted_micros - to_micros(
            self._lateness
        )
