"""Materialized views maintained by streaming queries, so the dashboard need not scan history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from junctionflow import config
from junctionflow.functions.traffic import is_slow
from junctionflow.operators import deployment
from junctionflow.operators.dashboard import get_latest_per_sensor
from junctionflow.operators.ingest import ARRIVAL_ORDER, to_readings
from junctionflow.operators.messages import MEASUREMENT_COLUMNS, parse_measurements
from junctionflow.schemas import ORIGIN_FIELDS, READINGS, TableSpec
from junctionflow.sources.keyed import Combine, KeyedTable
from junctionflow.sources.snapshots import SnapshotTable
from junctionflow.sources.tables import LogTable
from junctionflow.streaming.runner import Batch, Runner
from junctionflow.streaming.sinks import Appender, caching

_MEASUREMENT_FIELDS = {column: READINGS.types[column] for column in MEASUREMENT_COLUMNS}

LATEST_READINGS = TableSpec(
    "latest_readings",
    {**_MEASUREMENT_FIELDS, "ingested_at": "timestamp", **ORIGIN_FIELDS},
)

DISTINCT_READINGS = TableSpec(
    "distinct_readings", {**_MEASUREMENT_FIELDS, "avg_speed": "double"}, "event_time"
)

HOURLY_TOTALS = TableSpec(
    "hourly_totals",
    {
        "junction": "string",
        "local_day": "date",
        "hour": "int",
        "readings": "bigint",
        "vehicles": "bigint",
        "speed_sum": "decimal(18,2)",
    },
    "local_day",
)

ALERT_COUNTS = TableSpec(
    "alert_counts",
    {"junction": "string", "local_day": "date", "critical_alert_count": "bigint"},
    "local_day",
)


class LiveTraffic:
    """Maintains the latest reading per junction. A late message never overwrites a newer one."""

    def __init__(self, spark: SparkSession, root: str):
        self._latest = SnapshotTable(spark, root, LATEST_READINGS)

    def start(self, messages: DataFrame, runner: Runner) -> StreamingQuery:
        """Start upserting readings from a stream of raw messages."""
        readings = to_readings(parse_measurements(messages)).select(
            *LATEST_READINGS.columns
        )
        return runner.start_batches(LATEST_READINGS.name, readings, self._upsert)

    def read(self) -> DataFrame:
        """Return the latest reading per junction, with an `is_slow` flag."""
        slow_flag = is_slow(F.col("avg_speed")).alias("is_slow")
        return self._latest.read().select(*MEASUREMENT_COLUMNS, slow_flag)

    def _upsert(self, readings: DataFrame, batch: Batch) -> None:
        candidates = readings.unionByName(self._latest.read())
        self._latest.replace(
            get_latest_per_sensor(candidates, ARRIVAL_ORDER), str(batch)
        )


class DistinctReadings:
    """Deduplicates parsed readings, no matter how many duplicates arrive or how late."""

    def __init__(self, spark: SparkSession, root: str, zone: str = config.TIME_ZONE):
        self._table = LogTable(spark, root, DISTINCT_READINGS, zone)

    def start(self, messages: DataFrame, runner: Runner) -> StreamingQuery:
        """Start deduplicating. With no watermark, state holds one entry per distinct reading.

        `dropDuplicates` would shuffle every duplicate in a retry storm to one task. An aggregation
        combines them map-side, and a reading is new if it was first and last seen in one batch.
        """
        aggregated = (
            parse_measurements(messages)
            .withColumn("seen_at", F.current_timestamp())
            .groupBy(*MEASUREMENT_COLUMNS)
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        )
        new_readings = aggregated.filter("is_new")
        sink = caching(Appender(self._table))
        return runner.start_batches(
            DISTINCT_READINGS.name, new_readings, sink, mode="update"
        )

    def read(self) -> DataFrame:
        """Return the distinct readings with their original, unrounded speeds."""
        return self._table.read()


def _sum_by(*keys: str) -> Combine:
    def combine(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(column).alias(column) for column in df.columns if column not in keys
        ]
        return df.groupBy(*keys).agg(*sums)

    return combine


class DeploymentBoard:
    """Computes daily deployment scores per junction from totals maintained by two streams.

    The totals are stored in tables rather than Spark's state store, so memory use stays bounded and
    late readings are always counted. The two streams run independently.
    """

    def __init__(self, spark: SparkSession, root: str, zone: str = config.TIME_ZONE):
        keys = deployment.JUNCTION_DAY_KEY
        self._zone = zone
        self._hourly = KeyedTable(
            spark, root, HOURLY_TOTALS, _sum_by(*keys, "hour"), zone
        )
        self._alerts = KeyedTable(spark, root, ALERT_COUNTS, _sum_by(*keys), zone)

    def start(
        self, readings: DataFrame, alerts: DataFrame, runner: Runner
    ) -> list[StreamingQuery]:
        """Start one query for a stream of stored readings and one for a stream of alerts."""
        interval = config.WINDOW_TRIGGER
        return [
            runner.start_batches(
                HOURLY_TOTALS.name, readings, self._add_readings, every=interval
            ),
            runner.start_batches(
                ALERT_COUNTS.name, alerts, self._add_alerts, every=interval
            ),
        ]

    def read(self, days: list[str] | None = None) -> DataFrame:
        """Return the scores for the given ISO dates, or for all days by default."""
        hourly_totals = self._hourly.read(days)
        alert_counts = self._alerts.read(days)
        return deployment.score_totals(
            hourly_totals, alert_counts, deployment.JUNCTION_DAY_KEY
        )

    def _add_readings(self, readings: DataFrame, batch: Batch) -> None:
        totals = deployment.hourly_totals(
            readings, deployment.JUNCTION_DAY_KEY, self._zone
        )
        self._hourly.fold(totals, str(batch))

    def _add_alerts(self, alerts: DataFrame, batch: Batch) -> None:
        counts = deployment.alert_counts(
            alerts, deployment.JUNCTION_DAY_KEY, self._zone
        )
        self._alerts.fold(counts, str(batch))
