"""Repair historical data: deduplicate readings, upsert corrections and parse old exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.config import MAX_ID_LENGTH
from junctionflow.distributed.joins import broadcast_or_salted_join
from junctionflow.functions.clock import floor_timestamp
from junctionflow.operators.congestion import WINDOW_KEY, congestion_windows
from junctionflow.operators.ingest import ARRIVAL_ORDER
from junctionflow.operators.messages import MEASUREMENT_COLUMNS
from junctionflow.schemas import READINGS
from junctionflow.sources.formats import CSV_DIALECT
from junctionflow.sources.scratch import materialize

READING_KEY = ("sensor_id", "event_time")

_VALUES = ("vehicle_count", "avg_speed")

# Regex for the exported format of each column type in the readings table.
_FIELD_PATTERNS = {
    "bigint": r"-?\d+",
    "int": r"-?\d+",
    "decimal(5,2)": r"-?\d{1,3}\.\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?[+-]\d\d:\d\d",
}
_TEXT_PATTERN = rf'(?:[^",]{{1,{MAX_ID_LENGTH}}}|"(?:[^"]|""){{1,{MAX_ID_LENGTH}}}")'


def deduplicate(readings: DataFrame) -> DataFrame:
    """Deduplicate identical readings, keeping the lowest id and counting occurrences as `copies`.

    Readings with the same sensor and event time but different values are all kept and flagged as
    `conflicting`.
    """
    deduplicated = materialize(
        readings.groupBy(*MEASUREMENT_COLUMNS).agg(
            F.min("id").alias("id"),
            F.min_by("ingested_at", "id").alias("ingested_at"),
            F.count("*").alias("copies"),
        )
    )
    conflicts = materialize(
        deduplicated.groupBy(*READING_KEY).count().filter("count > 1")
    )
    return broadcast_or_salted_join(
        deduplicated, conflicts, READING_KEY, "id", "left"
    ).select(
        "id",
        *MEASUREMENT_COLUMNS,
        "ingested_at",
        "copies",
        F.isnotnull("count").alias("conflicting"),
    )


def get_latest_per_key(readings: DataFrame) -> DataFrame:
    """Return the reading with the highest id for each sensor and event time."""
    return readings.groupBy(*READING_KEY).agg(
        *[F.max_by(c, "id").alias(c) for c in _VALUES]
    )


def compute_reading_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the rows to upsert into a readings table keyed by sensor and event time.

    The latest incoming reading per key is used, with an `outcome` of `inserted` or `updated`. It
    is omitted if its values match the stored row.
    """
    latest_values = F.max_by(F.struct(*_VALUES), F.struct(*ARRIVAL_ORDER)).alias("new")
    existing = stored.select(*READING_KEY, F.struct(*_VALUES).alias("old"))
    outcome = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    return (
        incoming.groupBy(*READING_KEY)
        .agg(latest_values)
        .join(existing, list(READING_KEY), "left")
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(*READING_KEY, "new.*", outcome.alias("outcome"))
    )


def recompute_affected_windows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Recompute affected windows from the deduplicated union of stored and incoming readings."""
    affected = filter_to_affected_windows(stored, incoming).select(*MEASUREMENT_COLUMNS)
    return congestion_windows(
        affected.union(incoming.select(*MEASUREMENT_COLUMNS)).distinct()
    )


def filter_to_affected_windows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep stored readings that share a window with an incoming reading.

    The join spreads heavily duplicated readings across tasks to avoid skew.
    """
    window_start = floor_timestamp("event_time").alias("window_start")
    affected_windows = materialize(
        incoming.select("sensor_id", window_start).distinct()
    )
    readings = stored.select("id", *MEASUREMENT_COLUMNS, window_start)
    return broadcast_or_salted_join(readings, affected_windows, WINDOW_KEY, "id")


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse exported lines into the readings columns and `is_good`, skipping headers and blanks.

    Spark's CSV parser would accept `2025-02-03 08:58:0` as a timestamp, so each line is first
    matched against the exact export format to detect truncation.
    """

    def field_pattern(sql_type: str) -> str:
        unquoted = _FIELD_PATTERNS.get(sql_type)
        return f'(?:{unquoted}|"{unquoted}")' if unquoted else _TEXT_PATTERN

    line = F.col("line_text")
    is_well_formed = line.rlike(
        rf"\A{','.join(map(field_pattern, READINGS.types.values()))}\z"
    )
    fields = F.when(is_well_formed, F.from_csv(line, READINGS.text_ddl, CSV_DIALECT))
    return (
        lines.filter((F.trim(line) != "") & (line != ",".join(READINGS.columns)))
        .select("*", F.inline_outer(F.array(fields)))
        .withColumns(
            {c: F.col(c).try_cast(sql_type) for c, sql_type in READINGS.types.items()}
        )
        .withColumn(
            "is_good", F.least(*[F.isnotnull(column) for column in READINGS.columns])
        )
    )


def find_missing_readings(parsed_lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Find exported readings whose id is not in `stored`, using the first valid line per id.

    Ids increase over time, so filtering on the exported id range lets the scan skip most of the
    stored table. `parsed_lines` is read twice.
    """
    valid_lines = parsed_lines.filter("is_good")
    stored_in_range = stored.filter(
        F.col("id").between(*valid_lines.agg(F.min("id"), F.max("id")).first())
    )
    first_reading = F.min_by(
        F.struct(*READINGS.columns[1:]), F.struct("file_path", "line_no")
    )
    return (
        valid_lines.groupBy("id")
        .agg(first_reading.alias("reading"))
        .join(
            stored_in_range.select("id", F.lit(True).alias("is_stored")), "id", "left"
        )
        .filter(F.col("is_stored").isNull())
        .select("id", "reading.*")
    )
