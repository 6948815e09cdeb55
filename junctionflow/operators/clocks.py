"""Estimate and correct sensor clock skew by comparing event time with ingestion time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.distributed.joins import broadcast_or_salted_join
from junctionflow.distributed.ordering import (
    aggregate_preceding,
    aggregate_all,
    add_scan_columns,
)
from junctionflow.functions.clock import to_micros, micros_between, floor_timestamp
from junctionflow.sources.scratch import materialize


def estimate_clock_offsets(
    readings: DataFrame,
    min_readings: int = 20,
    tolerance: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Return sensors with clock skew beyond `tolerance`, with their median offset as `offset_us`.

    A reading's offset is its event time minus its ingestion time. The median is exact and robust
    to late-arriving readings. For an even count, the lower middle value is used.
    """
    offset = micros_between("ingested_at", "event_time").alias("offset_us")
    offset_counts = materialize(readings.groupBy("sensor_id", offset).count())
    count = F.col("count")
    ranked = add_scan_columns(
        offset_counts,
        ["sensor_id"],
        ["offset_us"],
        below=aggregate_preceding(F.sum, count),
        total=aggregate_all(F.sum, count),
    )
    preceding_count = F.coalesce("below", F.lit(0))
    total = F.col("total")
    is_median = (2 * preceding_count < total) & (2 * (preceding_count + count) >= total)
    has_clock_skew = (total >= min_readings) & (
        F.abs("offset_us") > to_micros(tolerance)
    )
    return ranked.filter(is_median & has_clock_skew).select("sensor_id", "offset_us")


def correct_event_times(
    readings: DataFrame,
    offsets: DataFrame,
    max_lead: timedelta = timedelta(minutes=1),
    max_lag: timedelta = timedelta(days=30),
) -> DataFrame:
    """Add `offset_us`, `corrected_time`, `correction` and `window_changed` to each reading.

    The sensor's offset is subtracted from the event time (`shifted`, or `none` without an offset).
    If the result is more than `max_lead` ahead of the ingestion time or `max_lag` behind it, the
    ingestion time is used instead (`arrival`).
    """
    shifted = F.timestamp_micros(F.unix_micros("event_time") - F.col("offset_us"))
    lead_us = micros_between("ingested_at", shifted)
    is_out_of_range = ~lead_us.between(-to_micros(max_lag), to_micros(max_lead))
    correction = F.when(is_out_of_range, "arrival").when(
        F.col("offset_us") == 0, "none"
    )
    return (
        broadcast_or_salted_join(
            readings, materialize(offsets), ["sensor_id"], "id", "left"
        )
        .select(*readings.columns, F.coalesce("offset_us", F.lit(0)).alias("offset_us"))
        .withColumn(
            "corrected_time",
            F.when(is_out_of_range, F.col("ingested_at")).otherwise(shifted),
        )
        .withColumn("correction", correction.otherwise("shifted"))
        .withColumn(
            "window_changed",
            floor_timestamp("event_time") != floor_timestamp("corrected_time"),
        )
    )
