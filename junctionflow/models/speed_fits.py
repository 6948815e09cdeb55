"""Least-squares speed models per junction, solved from aggregated sums."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.config import TIME_ZONE
from junctionflow.functions import traffic
from junctionflow.functions.clock import HOURS_OF_DAY, local_hour
from junctionflow.operators.dashboard import hourly_map_to_array, collect_hourly_map
from junctionflow.sources.scratch import materialize


def fit_speed_volume_model(readings: DataFrame) -> DataFrame:
    """Fit `speed = free_flow_speed + slope * count` to each sensor's valid readings.

    The fit is null if counts are constant. `r_squared` is also null if speeds have zero variance.
    """
    count = F.col("vehicle_count").cast("double")
    speed = F.col("avg_speed").cast("double")
    counts_vary = F.min(count) < F.max(count)
    speeds_vary = F.min(speed) < F.max(speed)
    covariance = F.covar_pop(count, speed)
    slope = F.when(
        counts_vary, F.when(speeds_vary, covariance / F.var_pop(count)).otherwise(0.0)
    )
    return (
        readings.filter(traffic.has_valid_count() & traffic.has_valid_speed())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            (F.avg(speed) - slope * F.avg(count)).alias("free_flow_speed"),
            slope.alias("slope"),
            F.when(speeds_vary, slope * covariance / F.var_pop(speed)).alias(
                "r_squared"
            ),
        )
    )


def fit_hour_adjusted_speeds(readings: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Estimate sensor effects in the fixed-effects model `speed = sensor effect + hour effect`.

    The raw mean is biased low for a sensor that reports mostly at rush hour. Given the hour
    effects, a sensor effect is just a mean, so it can be eliminated from the normal equations.
    Spark aggregates the remaining 24 equations, which are solved on the driver.
    """
    sensor_stats = materialize(
        readings.filter(traffic.has_valid_speed())
        .groupBy("sensor_id", local_hour("event_time", zone).alias("hour"))
        .agg(*traffic.reading_totals())
        .groupBy("sensor_id")
        .agg(
            hourly_map_to_array(collect_hourly_map(F.col("readings")), F.lit(0)).alias(
                "hourly_readings"
            ),
            collect_hourly_map(F.col("speed_sum").cast("double")).alias("hourly_sums"),
            F.sum("readings").alias("readings"),
            (F.sum("speed_sum").cast("double") / F.sum("readings")).alias("mean_speed"),
        )
    )
    weights = [
        F.col("hourly_readings")[hour] / F.col("readings") for hour in HOURS_OF_DAY
    ]
    readings_in_hour = F.col("in_hour")
    equations = (
        sensor_stats.select(
            "*", F.posexplode("hourly_readings").alias("hour", "in_hour")
        )
        .filter(readings_in_hour > 0)
        .groupBy("hour")
        .agg(
            F.array(*[F.sum(readings_in_hour * weight) for weight in weights]),
            F.sum(
                F.col("hourly_sums")[F.col("hour")]
                - readings_in_hour * F.col("mean_speed")
            ),
        )
    )
    overlap = np.zeros((24, 24))
    residual_sums = np.zeros(24)
    for hour, coefficients, constant in equations.collect():
        overlap[hour], residual_sums[hour] = coefficients, constant

    hour_effects = _solve_hour_effects(overlap, residual_sums)
    mean_hour_effect = sum(
        weight * float(effect) for weight, effect in zip(weights, hour_effects)
    )
    adjusted_speed = (F.col("mean_speed") - mean_hour_effect).alias("adjusted_speed")
    return sensor_stats.select("sensor_id", "readings", "mean_speed", adjusted_speed)


def _solve_hour_effects(overlap: np.ndarray, residual_sums: np.ndarray) -> np.ndarray:
    """Solve for hour effects with a reading-weighted mean of zero in each connected component.

    The constraint is needed because the effects are only identified up to a constant per component.
    """
    reading_counts = overlap.sum(axis=1)
    connected = np.linalg.matrix_power((overlap > 0) | np.eye(24, dtype=bool), 24)
    system = (
        np.diag(reading_counts) - overlap + connected * np.maximum(reading_counts, 1)
    )
    return np.linalg.solve(system, residual_sums)
