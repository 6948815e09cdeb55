"""Graph of junctions that jam together within a district: linked pairs and connected components.

Two sensors are linked if they alert in at least two of the same five-minute windows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.distributed.graphs import connected_components
from junctionflow.distributed.joins import lookup_join
from junctionflow.functions.clock import floor_timestamp
from junctionflow.sources.scratch import materialize

_BLOCKING_KEY = ["district", "window", "second_window"]


def find_co_alerting_pairs(
    alerts: DataFrame, junctions: DataFrame, crowd: int = 128
) -> DataFrame:
    """Find linked sensor pairs, with their shared window count and overlap (Jaccard index).

    Candidates are generated by blocking on alert window. A district-wide jam, such as in a storm,
    would make that a cross join, so windows with more than `crowd` alerting sensors (hot windows)
    are blocked on window pairs instead, which yields only true links. This is skipped if it is
    estimated to cost more. `crowd` affects performance only.
    """
    alert_windows = (
        alerts.select("sensor_id", floor_timestamp("event_time").alias("window"))
        .distinct()
        .join(junctions.select("sensor_id", "district").dropna(), "sensor_id")
    )
    alert_windows = materialize(_with_group_size(alert_windows, ["district", "window"]))
    blocks = alert_windows.withColumn("second_window", F.col("window"))
    is_hot_window = F.col("size") > crowd
    pair_blocks = _build_window_pair_blocks(alert_windows.filter(is_hot_window))
    if pair_blocks is None:
        is_hot_window = F.lit(False)
    else:
        blocks = blocks.filter(~is_hot_window).unionByName(pair_blocks)
    sensor_stats = alert_windows.groupBy("sensor_id").agg(
        F.count("*"), F.collect_list(F.when(is_hot_window, F.col("window")))
    )

    pairs = _find_candidate_pairs(blocks.filter(F.col("size") > 1), crowd)
    for side in "ab":
        side_stats = sensor_stats.toDF(
            f"sensor_{side}", f"windows_{side}", f"crowded_{side}"
        )
        pairs = pairs.join(side_stats, f"sensor_{side}")
    shared_count = F.col("uncrowded") + F.size(
        F.array_intersect("crowded_a", "crowded_b")
    )
    return pairs.filter(shared_count >= 2).select(
        "sensor_a",
        "sensor_b",
        "district",
        shared_count.alias("shared_windows"),
        "windows_a",
        "windows_b",
        (shared_count / (F.col("windows_a") + F.col("windows_b") - shared_count)).alias(
            "overlap"
        ),
    )


def _build_window_pair_blocks(hot_windows: DataFrame) -> DataFrame | None:
    """Return a row per sensor and pair of its hot windows, or None if that saves no comparisons.

    Each sensor's window list is bounded by the date range, and pair generation is spread across
    tasks.
    """
    sensor_stats = hot_windows.groupBy("sensor_id", "district").agg(
        F.sum("size").alias("matches"),
        F.count("*").alias("count"),
        F.collect_list("window").alias("windows"),
    )
    comparison_count, window_pair_count = sensor_stats.agg(
        F.sum("matches"), F.sum(F.col("count") ** 2)
    ).first()
    if not comparison_count or window_pair_count >= comparison_count:
        return None
    pair_blocks = (
        sensor_stats.select(
            "sensor_id", "district", "windows", F.explode("windows").alias("window")
        )
        .repartition(
            hot_windows.sparkSession.sparkContext.defaultParallelism,
            "sensor_id",
            "window",
        )
        .select(
            "sensor_id",
            "district",
            "window",
            F.explode("windows").alias("second_window"),
        )
        .filter(F.col("window") < F.col("second_window"))
    )
    pair_blocks = materialize(_with_group_size(pair_blocks, _BLOCKING_KEY))
    return (
        pair_blocks
        if (pair_blocks.agg(F.sum("size")).first()[0] or 0) < comparison_count
        else None
    )


def _with_group_size(df: DataFrame, keys: list[str]) -> DataFrame:
    return lookup_join(df, df.groupBy(*keys).agg(F.count("*").alias("size")), keys)


def _find_candidate_pairs(blocks: DataFrame, bucket_size: int) -> DataFrame:
    """Find sensor pairs that share a block, counting shared single-window blocks as `uncrowded`.

    The self-join is salted so that a large block is spread across tasks.
    """
    num_buckets = F.ceil(F.col("size") / bucket_size).cast("int")
    salt = F.pmod(F.hash("sensor_id"), num_buckets)
    all_salts = F.sequence(F.lit(0), num_buckets - 1)
    left = blocks.select(*_BLOCKING_KEY, salt, "sensor_id").toDF(
        *_BLOCKING_KEY, "tile", "sensor_a"
    )
    right = blocks.select(*_BLOCKING_KEY, F.explode(all_salts), "sensor_id")
    return (
        left.join(
            right.toDF(*_BLOCKING_KEY, "tile", "sensor_b").hint("merge"),
            [*_BLOCKING_KEY, "tile"],
        )
        .filter(F.col("sensor_a") < F.col("sensor_b"))
        .groupBy("sensor_a", "sensor_b", "district")
        .agg(F.count_if(F.col("window") == F.col("second_window")).alias("uncrowded"))
    )


def find_jam_groups(alerts: DataFrame, junctions: DataFrame) -> DataFrame:
    """Assign each alerting sensor to its connected component of linked sensors.

    `group_id` is the smallest sensor id in the component. An unlinked sensor forms its own group.
    """
    pairs = find_co_alerting_pairs(alerts, junctions)
    edges = materialize(pairs.select("sensor_a", "sensor_b").toDF("low", "high"))
    endpoints = edges.select(
        F.explode(F.array("low", "high")).alias("sensor_id"), F.lit(1).alias("n")
    )
    degrees = (
        endpoints.union(alerts.select("sensor_id", F.lit(0)))
        .groupBy("sensor_id")
        .sum("n")
    )

    components = connected_components(edges).toDF("sensor_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    sensor_groups = (
        degrees.toDF("sensor_id", "links")
        .join(components, "sensor_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "sensor_id"))
    )
    return lookup_join(sensor_groups, group_sizes, ["group_id"], "left").select(
        "sensor_id",
        "group_id",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "links",
    )
