"""Classifiers that predict upcoming alerts and detect false alerts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.config import SLOW_SPEED_THRESHOLD, SPEED_LIMIT, WINDOW_DURATION
from junctionflow.distributed.joins import asof_join
from junctionflow.distributed.ordering import previous_non_null, add_scan_columns
from junctionflow.functions.clock import to_micros, micros_between
from junctionflow.functions.traffic import has_valid_count, has_valid_speed
from junctionflow.models.learners import fit_logistic_regression
from junctionflow.operators.alert_context import aggregate_pre_alert_traffic
from junctionflow.operators.sensor_health import find_stuck_runs
from junctionflow.operators.window_series import with_alert_flag
from junctionflow.sources.scratch import materialize


def _clip(column: str, upper_bound: float) -> Column:
    return F.least(
        F.greatest(F.col(column).cast("double"), F.lit(0.0)), F.lit(float(upper_bound))
    )


def predict_jam_risk(
    windows: DataFrame, alerts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the probability of an alert in the ten minutes after each current window.

    Features come from the window, the previous window and the sensor's historical alert rate.
    Only windows at or after the cutoff are scored. To avoid leakage, the training period ends
    early enough that no label depends on data past the cutoff.
    """
    labeled = with_alert_flag(
        with_alert_flag(windows, alerts, "alerted"),
        alerts,
        "alert_follows",
        skip=1,
        spans=2,
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("window_start")
    cumulative_window = sensor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap_us = micros_between(F.lag("window_start").over(sensor_window), "window_start")
    is_consecutive = F.coalesce(gap_us <= to_micros(WINDOW_DURATION), F.lit(False))
    speed = _clip("avg_speed_window", SPEED_LIMIT)
    alerted_count = F.sum(F.col("alerted").cast("int")).over(cumulative_window)
    features = {
        "speed": speed,
        "crawl": _clip("avg_speed_window", 2 * SLOW_SPEED_THRESHOLD),
        "slowing": F.when(
            is_consecutive, F.lag(speed).over(sensor_window) - speed
        ).otherwise(0.0),
        "load": F.log1p(_clip("total_vehicle_count", 10_000)),
        "follows": is_consecutive,
        "alerted": F.col("alerted"),
        "proneness": F.log(
            (alerted_count + 0.5) / (F.count("*").over(cumulative_window) + 50)
        ),
    }
    window_start = F.col("window_start")
    examples = materialize(
        labeled.select(
            "sensor_id",
            "window_start",
            "alert_follows",
            (window_start <= F.lit(cutoff - 3 * WINDOW_DURATION)).alias("is_training"),
            *[feature.alias(name) for name, feature in features.items()],
        ).filter(F.col("is_training") | (window_start >= F.lit(cutoff)))
    )
    risk = fit_logistic_regression(examples, list(features), "alert_follows").alias(
        "risk"
    )
    holdout = examples.filter(~F.col("is_training"))
    return holdout.select("sensor_id", "window_start", "alert_follows", risk)


def predict_false_alerts(
    alerts: DataFrame, readings: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the probability that each alert comes from a faulty sensor.

    Alerts have no manual labels, so `was_faulty` is derived retrospectively: either the values are
    invalid or the sensor was stuck. Invalid values get a probability of 1 by rule. Detecting a
    stuck sensor takes many later readings, so a model predicts it from features available at alert
    time, trained on valid alerts before the cutoff. Alerts at or after the cutoff are `held_out`.
    """
    values = F.struct("vehicle_count", "avg_speed")
    alerts_with_previous = add_scan_columns(
        alerts.select("id", "sensor_id", "event_time", "vehicle_count", "avg_speed"),
        ["sensor_id"],
        ["event_time", "id"],
        earlier=previous_non_null(values),
    )
    stuck_runs = materialize(find_stuck_runs(readings)).select(
        "sensor_id",
        F.col("run_start").alias("event_time"),
        F.col("run_end").alias("match"),
    )
    latest_run = asof_join(
        alerts.select("id", "sensor_id", "event_time"),
        stuck_runs,
        ["sensor_id"],
        ["event_time", "id"],
    )
    pre_alert_traffic = aggregate_pre_alert_traffic(alerts, readings).drop(
        "sensor_id", "event_time"
    )

    is_invalid = ~(has_valid_count() & has_valid_speed())
    is_holdout = F.col("event_time") >= F.lit(cutoff)
    was_stuck = F.coalesce(F.col("event_time") <= F.col("match"), F.lit(False))
    features = {
        "repeats_values": values.eqNullSafe(F.col("earlier")),
        "count": _clip("vehicle_count", 150),
        "speed": _clip("avg_speed", SLOW_SPEED_THRESHOLD),
        "readings_before": F.log1p("readings"),
        "slow_before": F.log1p("slow_readings"),
        "flat_before": F.col("max_speed").eqNullSafe(F.col("avg_speed")),
    }
    examples = materialize(
        alerts_with_previous.join(latest_run.select("id", "match"), "id")
        .withColumnRenamed("id", "alert_id")
        .join(pre_alert_traffic, "alert_id")
        .select(
            "alert_id",
            "sensor_id",
            "event_time",
            (is_invalid | was_stuck).alias("was_faulty"),
            is_invalid.alias("impossible"),
            is_holdout.alias("held_out"),
            (~is_holdout & ~is_invalid).alias("is_training"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    predicted_risk = fit_logistic_regression(examples, list(features), "was_faulty")
    risk = F.when(F.col("impossible"), 1.0).otherwise(predicted_risk)
    return examples.select(
        "alert_id",
        "sensor_id",
        "event_time",
        risk.alias("fault_risk"),
        (risk >= 0.5).alias("looks_faulty"),
        "was_faulty",
        "held_out",
    )
