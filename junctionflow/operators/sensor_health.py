"""Sensor activity metrics and data quality checks."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.config import TIME_ZONE
from junctionflow.distributed.joins import lookup_join
from junctionflow.distributed.ordering import (
    SlicedOrdering,
    position,
    previous_non_null,
)
from junctionflow.functions.clock import local_day, to_micros, micros_between
from junctionflow.functions.traffic import has_valid_count, has_valid_speed


def compute_daily_activity(readings: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Count active sensors, new sensors and sensors that stopped reporting, per day."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("day")
    next_day = F.date_add("day", 1)
    is_missing_next_day = ~F.lead("day").over(sensor_window).eqNullSafe(next_day)
    is_active = F.col("local_day") == F.col("day")
    return (
        readings.select("sensor_id", local_day("event_time", zone).alias("day"))
        .distinct()
        .withColumns(
            {
                "is_new": F.lag("day").over(sensor_window).isNull(),
                "missed": F.when(is_missing_next_day, next_day),
            }
        )
        .withColumn("local_day", F.explode(F.array("day", "missed")))
        .groupBy("local_day")
        .agg(
            F.count_if(is_active).alias("active_sensors"),
            F.count_if(is_active & F.col("is_new")).alias("new_sensors"),
            F.count_if(~is_active).alias("dropped_sensors"),
        )
        .filter(F.col("active_sensors") > 0)
    )


def audit_sensor_list(readings: DataFrame, junctions: DataFrame) -> DataFrame:
    """Reconcile the sensor IDs in the readings against the junctions table.

    Each ID gets the status `reporting`, `never_reported`, `unlisted`, or `misspelt` if it differs
    from a listed ID only in case and surrounding spaces.
    """
    normalized_id = F.lower(F.trim("sensor_id")).alias("spelling")
    sensor_stats = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"), F.max("event_time").alias("last_event_time")
    )
    listed_ids = junctions.select("sensor_id", F.col("sensor_id").alias("listed_as"))
    id_lookup = junctions.groupBy(normalized_id).agg(
        F.min("sensor_id").alias("resembles")
    )
    status = (
        F.when(F.col("readings").isNull(), "never_reported")
        .when(F.col("listed_as").isNotNull(), "reporting")
        .when(F.col("resembles").isNotNull(), "misspelt")
        .otherwise("unlisted")
    )
    all_ids = sensor_stats.join(listed_ids, "sensor_id", "full").select(
        "*", normalized_id
    )
    return lookup_join(all_ids, id_lookup, ["spelling"], "left").select(
        "sensor_id",
        status.alias("status"),
        F.coalesce("listed_as", "resembles").alias("listed_as"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "last_event_time",
    )


def profile_data_quality(
    readings: DataFrame,
    clock_tolerance: timedelta = timedelta(minutes=1),
    stale_after: timedelta = timedelta(hours=24),
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Count invalid values and future or stale timestamps per sensor and ingestion day."""
    ingestion_delay = micros_between("event_time", "ingested_at")
    failure_conditions = {
        "bad_counts": ~has_valid_count(),
        "bad_speeds": ~has_valid_speed(),
        "clock_ahead": ingestion_delay < -to_micros(clock_tolerance),
        "stale": ingestion_delay > to_micros(stale_after),
    }
    return readings.groupBy(
        "sensor_id", local_day("ingested_at", zone).alias("local_day")
    ).agg(
        F.count("*").alias("readings"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
        F.count_if(~reduce(or_, failure_conditions.values())).alias("clean"),
    )


def find_stuck_runs(readings: DataFrame, min_timestamps: int = 10) -> DataFrame:
    """Find each sensor's runs of identical count and speed over `min_timestamps` or more timestamps.

    This is a gaps-and-islands query over the readings that repeat the previous one. Within a run,
    the row numbers among all readings and among the repeats increase together, so their difference
    identifies the run.
    """
    value_columns = ["vehicle_count", "avg_speed"]
    ordering = SlicedOrdering(readings, ["sensor_id"], ["event_time", "id"])
    repeats = ordering.scan(
        readings.select("id", "sensor_id", "event_time", *value_columns),
        earlier=previous_non_null(F.struct("event_time", "id", *value_columns)),
        number=position(),
    ).filter(
        (F.col("earlier.vehicle_count") == F.col("vehicle_count"))
        & (F.col("earlier.avg_speed") == F.col("avg_speed"))
    )
    return (
        ordering.scan(repeats, repeat_number=position())
        .groupBy("sensor_id", F.col("number") - F.col("repeat_number"), *value_columns)
        .agg(
            F.min_by("earlier.id", "number").alias("first_id"),
            F.min("earlier.event_time").alias("run_start"),
            F.max("event_time").alias("run_end"),
            (F.count("*") + 1).alias("readings"),
            (F.count_if(F.col("event_time") > F.col("earlier.event_time")) + 1).alias(
                "times"
            ),
        )
        .filter(F.col("times") >= min_timestamps)
        .select(
            "first_id", "sensor_id", "run_start", "run_end", "readings", *value_columns
        )
    )
