"""Traffic police deployment: junction scores, rankings, backtesting and fairness metrics.

A junction's score is `peak-hour volume / peak-hour mean speed * (1 + daily alert count)`. Readings
and alerts are both aggregated to one row per junction before they are joined, which keeps the join
small and free of skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.config import DEPLOY, DEPLOYMENT_THRESHOLD, TIME_ZONE
from junctionflow.distributed.joins import lookup_join
from junctionflow.distributed.numbering import number_rows
from junctionflow.functions import traffic
from junctionflow.functions.clock import local_day, local_hour
from junctionflow.functions.display import hour_label
from junctionflow.sources.scratch import materialize

JUNCTION_DAY_KEY = ("junction", "local_day")

_LAST_NIGHT_HOUR = 4


def _with_junction_hour_keys(df: DataFrame, zone: str) -> DataFrame:
    return df.withColumns(
        {
            "junction": F.col("sensor_id"),
            "local_day": local_day("event_time", zone),
            "hour": local_hour("event_time", zone),
        }
    )


def hourly_totals(
    readings: DataFrame, keys: Sequence[str], zone: str = TIME_ZONE
) -> DataFrame:
    """Aggregate readings by local `hour` and `keys` (junction, and optionally day)."""
    return (
        _with_junction_hour_keys(readings, zone)
        .groupBy(*keys, "hour")
        .agg(*traffic.reading_totals())
    )


def alert_counts(
    alerts: DataFrame, keys: Sequence[str], zone: str = TIME_ZONE
) -> DataFrame:
    """Count alerts by `keys` (junction, and optionally day)."""
    return (
        _with_junction_hour_keys(alerts, zone)
        .groupBy(*keys)
        .agg(F.count("*").alias("critical_alert_count"))
    )


def find_peak_hours(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the totals of the hour with the most vehicles per key; ties go to the earliest."""
    peak = F.max(F.struct("vehicles", -F.col("hour"), "hour", "readings", "speed_sum"))
    peaks = hourly.groupBy(*keys).agg(peak.alias("peak"))
    return peaks.select(
        *keys, "peak.hour", "peak.vehicles", "peak.readings", "peak.speed_sum"
    )


def score_totals(
    hourly: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    deploy_threshold: float = DEPLOYMENT_THRESHOLD,
) -> DataFrame:
    """Compute scores from `hourly_totals` and `alert_counts`. Keys without readings are dropped."""
    alert_count = F.coalesce("critical_alert_count", F.lit(0))
    speed_sum = F.col("speed_sum")
    reading_count = F.col("readings")
    mean_speed = traffic.rounded_mean_speed(
        traffic.Speeds(speed_sum), reading_count, places=1
    )
    score = traffic.deployment_score(
        F.col("vehicles"), speed_sum, reading_count, alert_count
    )
    return (
        find_peak_hours(hourly, keys)
        .join(counts, list(keys), "left")
        .select(
            *keys,
            F.col("hour").alias("peak_hour"),
            F.col("vehicles").alias("peak_vehicle_count"),
            mean_speed.alias("peak_avg_speed_kmh"),
            alert_count.alias("critical_alert_count"),
            score.alias("deployment_score"),
        )
        .withColumn(
            "action",
            traffic.deployment_action(F.col("deployment_score"), deploy_threshold),
        )
    )


def scores(
    readings: DataFrame,
    alerts: DataFrame,
    keys: Sequence[str] = JUNCTION_DAY_KEY,
    deploy_threshold: float = DEPLOYMENT_THRESHOLD,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Compute the peak hour, alert count, score and action per junction, and optionally day."""
    hourly = hourly_totals(readings, keys, zone)
    counts = alert_counts(alerts, keys, zone)
    return score_totals(hourly, counts, keys, deploy_threshold)


def rank_order() -> list[Column]:
    """Return the sort order: score descending, with null scores (junctions at zero speed) first."""
    return [F.desc_nulls_first("deployment_score"), F.asc("junction")]


def with_hour_label(scored: DataFrame) -> DataFrame:
    """Format `peak_hour` as a label such as `07:00`."""
    return scored.withColumn("peak_hour", hour_label(F.col("peak_hour")))


def ranking(
    readings: DataFrame,
    alerts: DataFrame,
    deploy_threshold: float = DEPLOYMENT_THRESHOLD,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Rank junctions by deployment score, given one day of readings and alerts."""
    scored = with_hour_label(
        scores(readings, alerts, ["junction"], deploy_threshold, zone)
    )
    ranked = number_rows(scored, rank_order(), "place")
    return ranked.select("junction", F.col("place").cast("int"), *scored.columns[1:])


def history(daily_scores: DataFrame) -> DataFrame:
    """Add each junction's daily rank (`place`) and consecutive deployment days to daily scores."""
    # Number rows globally to avoid sorting all of a day's junctions in a single task.
    numbered = number_rows(daily_scores, ["local_day", *rank_order()], "number")
    day_offsets = numbered.groupBy("local_day").agg(
        F.min("number").alias("first_number")
    )

    action_window = Window.partitionBy("junction", "action").orderBy("local_day")
    streak_id = F.unix_date("local_day") - F.row_number().over(action_window)
    streak_window = Window.partitionBy("junction", "action", "streak").orderBy(
        "local_day"
    )
    streak_length = F.when(
        F.col("action") == DEPLOY, F.row_number().over(streak_window)
    ).otherwise(0)
    return (
        lookup_join(numbered, day_offsets, ["local_day"])
        .withColumn("streak", streak_id)
        .select(
            *daily_scores.columns,
            (F.col("number") - F.col("first_number") + 1).cast("int").alias("place"),
            streak_length.alias("deploy_streak"),
        )
    )


def backtest_scores(
    daily_scores: DataFrame, alerts: DataFrame, zone: str = TIME_ZONE
) -> DataFrame:
    """Count, per day and action, the junctions that raised alerts the following day."""
    next_day_alerts = alert_counts(alerts, JUNCTION_DAY_KEY, zone).select(
        "junction",
        F.date_sub("local_day", 1).alias("local_day"),
        F.col("critical_alert_count").alias("later_alerts"),
    )
    return (
        daily_scores.join(next_day_alerts, list(JUNCTION_DAY_KEY), "left")
        .groupBy("local_day", "action")
        .agg(
            F.count("*").alias("junctions"),
            F.count("later_alerts").alias("alerting_next_day"),
            F.coalesce(F.sum("later_alerts"), F.lit(0)).alias("next_day_alerts"),
        )
        .withColumn("hit_rate", F.col("alerting_next_day") / F.col("junctions"))
    )


def compute_district_fairness(
    daily_scores: DataFrame,
    readings: DataFrame,
    junctions: DataFrame,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Compute each district's deployment rate relative to the city's, and its mean night speed.

    Low speeds on empty roads indicate poor repair rather than congestion, so a score that divides
    by speed would over-allocate officers to them. Sensors without a district form one group.
    """
    deployments = daily_scores.groupBy(F.col("junction").alias("sensor_id")).agg(
        F.count("*").alias("junction_days"),
        F.count_if(F.col("action") == DEPLOY).alias("deploy_days"),
    )
    night_readings = readings.filter(local_hour("event_time", zone) <= _LAST_NIGHT_HOUR)
    night_totals = night_readings.groupBy("sensor_id").agg(*traffic.reading_totals())
    sum_columns = ("junction_days", "deploy_days", "readings", "speed_sum")
    district_totals = materialize(
        deployments.join(night_totals, "sensor_id", "left")
        .join(junctions, "sensor_id", "left")
        .groupBy("district")
        .agg(*[F.sum(column).alias(column) for column in sum_columns])
    )
    city_rate = district_totals.select(
        F.sum("deploy_days") / F.sum("junction_days")
    ).scalar()
    district_rate = F.col("deploy_days") / F.col("junction_days")
    return district_totals.select(
        "district",
        "junction_days",
        "deploy_days",
        district_rate.alias("deploy_rate"),
        F.try_divide(district_rate, city_rate).alias("rate_ratio"),
        traffic.mean_speed_from_totals().alias("night_speed"),
    )
