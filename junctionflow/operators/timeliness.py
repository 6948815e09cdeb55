"""Pipeline latency metrics and the impact of late-arriving data on aggregates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctionflow.config import EVENT_TRIGGER, WINDOW_DURATION, TIME_ZONE
from junctionflow.distributed.ordering import (
    aggregate_preceding,
    aggregate_all,
    position,
    previous_non_null,
    add_scan_columns,
)
from junctionflow.distributed.percentiles import percentile
from junctionflow.functions.clock import (
    hour_start,
    local_day,
    to_micros,
    micros_between,
    floor_timestamp,
)
from junctionflow.sources.scratch import materialize

CANDIDATE_BOUND_MINUTES = (1, 5, 10, 15, 30, 60, 240)


def compute_alert_latency(alerts: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Compute exact event-to-alert latency percentiles, grouped by the day the alert was logged."""
    latency = F.col("latency")
    latencies = alerts.select(
        "id",
        local_day("alerted_at", zone).alias("local_day"),
        micros_between("event_time", "alerted_at").alias("latency"),
    )
    ranked = add_scan_columns(
        latencies,
        ["local_day"],
        ["latency", "id"],
        rank=position(),
        total=aggregate_all(F.sum, F.lit(1)),
    )
    return ranked.groupBy("local_day").agg(
        F.count("*").alias("alerts"),
        F.count_if(latency > to_micros(EVENT_TRIGGER)).alias("over_10_seconds"),
        F.min(latency).alias("min_us"),
        *[
            percentile(latency, percent).alias(f"p{percent}_us")
            for percent in (50, 95, 99)
        ],
        F.max(latency).alias("max_us"),
    )


def compute_ingestion_delay(readings: DataFrame) -> DataFrame:
    """Compute exact transit and wait time percentiles and the out-of-order count per sensor.

    Each metric needs a different sort order, so the three sort keys are unpivoted to share one sort.
    """
    sort_keys = {
        "transit": micros_between("event_time", "ingested_at"),
        "wait": micros_between("ingested_at", "processing_time"),
        "stored": F.col("id"),
    }
    is_sorted_by = {name: F.col("order") == i for i, name in enumerate(sort_keys)}
    unpivoted = readings.select(
        "id",
        "sensor_id",
        "event_time",
        F.posexplode(F.array(*sort_keys.values())).alias("order", "value"),
    )
    ranked = add_scan_columns(
        unpivoted,
        ["sensor_id", "order"],
        ["value", "id"],
        rank=position(),
        total=aggregate_all(F.sum, F.lit(1)),
        time_before=previous_non_null(F.col("event_time")),
    )
    is_out_of_order = is_sorted_by["stored"] & (
        F.col("event_time") < F.col("time_before")
    )
    return ranked.groupBy("sensor_id").agg(
        F.max("total").alias("readings"),
        *[
            percentile(F.when(is_sorted_by[metric], F.col("value")), p).alias(
                f"{metric}_p{p}_us"
            )
            for metric in ("transit", "wait")
            for p in (50, 95)
        ],
        F.count_if(is_out_of_order).alias("out_of_order"),
    )


def sweep_lateness_bounds(
    readings: DataFrame,
    bound_minutes: Sequence[int] = CANDIDATE_BOUND_MINUTES,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Count the readings per day that each candidate lateness bound would have dropped.

    A batch's high-water mark (`front`) is the maximum event time of all earlier batches, excluding
    future timestamps. A reading is dropped if its window ended at least the bound before that mark.
    """
    valid_event_time = F.when(
        F.col("event_time") <= F.col("processing_time"), F.col("event_time")
    )
    batch_window_totals = materialize(
        readings.groupBy(
            "processing_time", floor_timestamp("event_time").alias("window_start")
        ).agg(
            F.max(valid_event_time).alias("newest"),
            F.count("*").alias("readings"),
            F.sum("vehicle_count").alias("vehicles"),
        )
    )
    batches = materialize(
        batch_window_totals.groupBy("processing_time").agg(
            F.max("newest").alias("newest")
        )
    )
    high_water_marks = add_scan_columns(
        batches,
        [],
        ["processing_time"],
        front=aggregate_preceding(F.max, F.col("newest")),
    )
    lateness = micros_between("window_start", "front") - to_micros(WINDOW_DURATION)

    def count_dropped(minutes: int) -> Column:
        is_late = F.col("overdue") >= to_micros(timedelta(minutes=minutes))
        return F.struct(
            F.lit(minutes).alias("bound_minutes"),
            F.sum("readings").alias("readings"),
            F.sum(F.when(is_late, F.col("readings")).otherwise(0)).alias("dropped"),
            F.sum(F.when(is_late, F.col("vehicles")).otherwise(0)).alias(
                "dropped_vehicles"
            ),
        )

    return (
        batch_window_totals.join(
            materialize(high_water_marks.drop("newest")), "processing_time"
        )
        .withColumn("overdue", lateness)
        .groupBy(local_day("processing_time", zone).alias("local_day"))
        .agg(F.array(*map(count_dropped, bound_minutes)).alias("bounds"))
        .select("local_day", F.inline("bounds"))
    )


def compare_event_and_processing_volume(
    readings: DataFrame, zone: str = TIME_ZONE
) -> DataFrame:
    """Return the sensor hours whose event-time and processing-time volumes differ."""
    hour_starts = F.array(
        hour_start("event_time", zone), hour_start("processing_time", zone)
    )

    def sum_vehicles(time_index: int) -> Column:
        return F.sum(
            F.when(F.col("clock") == time_index, F.col("vehicle_count")).otherwise(0)
        )

    return (
        readings.select("*", F.posexplode(hour_starts).alias("clock", "hour_start"))
        .groupBy("sensor_id", "hour_start")
        .agg(
            sum_vehicles(0).alias("event_vehicles"),
            sum_vehicles(1).alias("processing_vehicles"),
        )
        .withColumn(
            "difference", F.col("processing_vehicles") - F.col("event_vehicles")
        )
        .filter(F.col("difference") != 0)
    )
