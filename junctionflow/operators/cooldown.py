"""Throttle alerts so that each junction's notifications are at least one cooldown apart.

Whether an alert is sent depends on the previous notification, so alerts must be processed in order.
An alert after a gap of a full cooldown is always sent, so the log can be sessionized into
independent bursts. A typical burst is collected into one row and processed sequentially. Larger
bursts use distributed pointer jumping, linking each alert to the next one outside its cooldown.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.distributed.graphs import traverse_chains
from junctionflow.distributed.joins import lookup_join, asof_join
from junctionflow.functions.clock import to_micros
from junctionflow.sources.scratch import materialize

_BURST_KEY = ["sensor_id", "burst_start"]
_INSTANT_SCHEMA = "struct<time bigint, alert_id bigint, alerts bigint>"


def throttle_alerts(
    alerts: DataFrame,
    cooldown: timedelta = timedelta(minutes=10),
    largest_walk: int = 20_000,
) -> DataFrame:
    """Return the alerts to send, each with the number of alerts `suppressed` until the next one.

    `largest_walk` caps the distinct timestamps collected into one row. It does not affect results.
    """
    cooldown_us = to_micros(cooldown)
    instants = materialize(_sessionize_alerts(alerts, cooldown_us))
    notifications = _throttle_sequentially(
        instants.filter(F.col("burst_size") <= largest_walk), cooldown_us
    )
    large_bursts = instants.filter(F.col("burst_size") > largest_walk)
    if not large_bursts.isEmpty():
        notifications = notifications.unionByName(
            _throttle_by_pointer_jumping(large_bursts, cooldown_us)
        )
    return notifications.select(
        "alert_id",
        "sensor_id",
        F.timestamp_micros("time").alias("event_time"),
        (F.col("alerts") - 1).alias("suppressed"),
    )


def _sessionize_alerts(alerts: DataFrame, cooldown_us: int) -> DataFrame:
    """Return the lowest alert ID, alert count, burst start and burst size per sensor and timestamp.

    Bursts are detected over cooldown-sized time buckets, which bounds the rows per sensor and day.
    """
    time = F.unix_micros("event_time")
    bucketed = alerts.select(
        "sensor_id",
        "id",
        time.alias("time"),
        (time - F.pmod(time, cooldown_us)).alias("cell"),
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("cell")
    continues_burst = F.col("first") - F.lag("last").over(sensor_window) < cooldown_us
    buckets = (
        bucketed.groupBy("sensor_id", "cell")
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.count_distinct("time").alias("n"),
        )
        .withColumn(
            "opening", F.when(~continues_burst.eqNullSafe(True), F.col("first"))
        )
        .withColumn("burst_start", F.max("opening").over(sensor_window))
        .select(
            *_BURST_KEY,
            "cell",
            F.sum("n").over(Window.partitionBy(*_BURST_KEY)).alias("burst_size"),
        )
    )
    instants = bucketed.groupBy("sensor_id", "cell", "time").agg(
        F.min("id").alias("alert_id"), F.count("*").alias("alerts")
    )
    return lookup_join(instants, buckets, ["sensor_id", "cell"]).drop("cell")


def _throttle_sequentially(instants: DataFrame, cooldown_us: int) -> DataFrame:
    """Fold over each burst, merging alerts into the `latest` notification until its cooldown ends."""

    def build_state(earlier: Column, latest: Column) -> Column:
        return F.struct(earlier.alias("earlier"), latest.alias("latest"))

    def get_notifications(acc: Column) -> Column:
        return F.array_append(acc["earlier"], acc["latest"])

    def update_state(acc: Column, instant: Column) -> Column:
        latest = acc["latest"]
        merged = latest.withField("alerts", latest["alerts"] + instant["alerts"])
        in_cooldown = instant["time"] < latest["time"] + cooldown_us
        notified_state = build_state(get_notifications(acc), instant)
        return F.when(in_cooldown, build_state(acc["earlier"], merged)).otherwise(
            notified_state
        )

    burst = F.sort_array(F.collect_list(F.struct("time", "alert_id", "alerts")))
    initial_state = build_state(
        F.array().cast(f"array<{_INSTANT_SCHEMA}>"), F.lit(None).cast(_INSTANT_SCHEMA)
    )
    notifications = F.array_compact(
        F.aggregate(burst, initial_state, update_state, get_notifications)
    )
    return (
        instants.groupBy(*_BURST_KEY)
        .agg(notifications.alias("sent"))
        .select("sensor_id", F.inline("sent"))
    )


def _throttle_by_pointer_jumping(instants: DataFrame, cooldown_us: int) -> DataFrame:
    time = F.col("time")

    def build_join_input(
        df: DataFrame, position: Column, tie_breaker: int, *columns: Column | str
    ) -> DataFrame:
        return df.select(
            *_BURST_KEY,
            position.alias("place"),
            F.lit(tie_breaker).alias("kind"),
            *columns,
        )

    successors = asof_join(
        build_join_input(instants, -(time + cooldown_us), 1, time.alias("node")),
        build_join_input(instants, -time, 0, time.alias("match")),
        _BURST_KEY,
        ["place", "kind"],
    ).withColumns(
        {"next": F.col("match"), "is_start": F.col("node") == F.col("burst_start")}
    )
    notifications = traverse_chains(successors, _BURST_KEY)
    matched = asof_join(
        build_join_input(instants, time, 1, "alert_id", "alerts"),
        build_join_input(notifications, F.col("node"), 0, F.col("node").alias("match")),
        _BURST_KEY,
        ["place", "kind"],
    )
    return matched.groupBy("sensor_id", F.col("match").alias("time")).agg(
        F.min_by("alert_id", "place").alias("alert_id"), F.sum("alerts").alias("alerts")
    )
