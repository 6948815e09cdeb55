"""Tests that skew handling for hot keys gives the same results as the naive implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from junctionflow.distributed.balancing import spread
from junctionflow.distributed.graphs import connected_components
from junctionflow.distributed.joins import lookup_join
from junctionflow.distributed.ordering import (
    aggregate_preceding,
    aggregate_all,
    position,
    previous_non_null,
    add_scan_columns,
)
from junctionflow.operators import cooldown, jam_network, repair, window_series
from junctionflow.plans.catalog import all_sql
from junctionflow.schemas import ALERTS, JUNCTIONS, WINDOWS
from junctionflow.sources.dataset import Dataset
from tests.support import (
    NON_DEFAULT_SPARK_CONF,
    assert_same_rows,
    create_dataframe,
    local,
    plan_of,
    reading,
    run_sql,
    create_isolated_session,
    window,
    write_dataset,
)


@pytest.fixture(scope="module")
def cluster(spark):
    return create_isolated_session(
        spark, {**NON_DEFAULT_SPARK_CONF, "spark.sql.shuffle.partitions": "16"}
    )


@pytest.fixture(scope="module")
def skewed(cluster):
    """Build a DataFrame where one hot key has two thirds of the rows and long runs of nulls."""
    id_col = F.col("id")
    return cluster.range(30_000).select(
        "id",
        F.when(id_col % 3 > 0, 'busy "\\')
        .when(id_col % 7 > 0, id_col.cast("string"))
        .alias("key"),
        F.timestamp_micros(F.pmod(F.hash("id"), 5000)).alias("time"),
        F.when(F.pmod(F.hash("id"), 5000) % 2500 < 500, id_col % 101 - 50).alias(
            "value"
        ),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_distributed_scans_match_window_functions(skewed, keys):
    value = F.col("value")
    window_spec = Window.partitionBy(*keys or [F.lit(0)]).orderBy("time", "id")
    preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cases = {
        "last": (
            previous_non_null(value),
            F.last(value, ignorenulls=True).over(preceding),
        ),
        "sum": (aggregate_preceding(F.sum, value), F.sum(value).over(preceding)),
        "least": (aggregate_preceding(F.min, value), F.min(value).over(preceding)),
        "most": (aggregate_all(F.max, value), F.max(value).over(unbounded)),
        "number": (position(), F.row_number().over(window_spec).cast("long")),
    }
    scans = {name: scan for name, (scan, _) in cases.items()}
    window_columns = {name: column for name, (_, column) in cases.items()}
    result_df = add_scan_columns(skewed, keys, ["time", "id"], **scans)
    assert_same_rows(result_df, skewed.withColumns(window_columns))


def test_scan_splits_hot_key_across_partitions(skewed):
    result_df = add_scan_columns(skewed, ["key"], ["time", "id"], number=position())
    partition_sizes = Counter(
        row[0] for row in result_df.select(F.spark_partition_id(), "number").collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


def test_row_numbers_are_correct_with_thousands_of_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr("junctionflow.distributed.ordering._ROWS_PER_TASK", 1)
    df = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2000"}).range(
        100_000
    )
    numbered_df = add_scan_columns(df, [], ["id"], number=position())
    assert numbered_df.filter(F.col("number") == F.col("id") + 1).count() == 100_000


def test_lookup_join_allows_aqe_skew_join_optimization(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    ids_df = create_isolated_session(
        spark, NON_DEFAULT_SPARK_CONF | skew_join_conf
    ).range(30_000)
    df = ids_df.withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id") % 70).otherwise(1)
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    assert spread(spark.range(100, numPartitions=1), ["id"]).rdd.getNumPartitions() == 8
    assert "Exchange" not in plan_of(spread(spark.range(100, numPartitions=8), ["id"]))


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(4).sample(range(100, 250), 150)
    edges = [*zip(chain, chain[1:]), *[(spoke, 50) for spoke in range(10, 40)], (1, 2)]
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low int, high int"
    )
    assert dict(connected_components(edges_df).collect()) == {
        **dict.fromkeys(range(101, 250), 100),
        **dict.fromkeys([*range(11, 40), 50], 10),
        2: 1,
    }


def test_throttling_oversized_bursts_matches_reference_sql(spark, tmp_path, awkward):
    rng = random.Random(5)
    seconds = [rng.randrange(4 * 3600) for _ in range(600)]
    times = [local("01:00") + timedelta(seconds=second) for second in seconds]
    burst_alerts = [reading(-i, "J7", time) for i, time in enumerate(times)]
    data_dir = write_dataset(
        tmp_path, critical_alerts=awkward["critical_alerts"] + burst_alerts
    )
    throttled_df = cooldown.throttle_alerts(
        Dataset(spark, data_dir).read(ALERTS), largest_walk=3
    )
    assert_same_rows(throttled_df, run_sql(data_dir, all_sql()["alert_cooldown"]))


@pytest.mark.parametrize(("storms", "share"), [(8, 0.25), (8, 0.9), (40, 0.5)])
def test_co_alerting_pairs_in_dense_windows_match_reference_sql(
    spark, tmp_path, storms, share
):
    rng = random.Random(12)
    junctions = [{"sensor_id": f"J{i}", "district": f"D{i // 50}"} for i in range(60)]
    alerts = [
        reading(0, junction["sensor_id"], local("00:00") + timedelta(minutes=5 * step))
        for step in range(100)
        for junction in junctions
        if rng.random() < (share if step < storms else 0.05)
    ]
    source = Dataset(
        spark, write_dataset(tmp_path, critical_alerts=alerts, junctions=junctions)
    )
    pairs_df = jam_network.find_co_alerting_pairs(
        source.read(ALERTS), source.read(JUNCTIONS), crowd=7
    )
    assert_same_rows(
        pairs_df, run_sql(source.folder, all_sql()["co_alerting_junction_pairs"])
    )


def test_district_wide_alert_storm_avoids_pair_explosion(spark):
    sensor_id = F.concat(F.lit("J"), F.col("id")).alias("sensor_id")
    junctions_df = spark.range(100_000).select(
        sensor_id, F.lit("Harbour").alias("district")
    )
    alert_storm_df = junctions_df.select(
        "sensor_id", F.lit(local("08:00")).alias("event_time")
    )
    later_alerts_df = spark.range(2).select(sensor_id, F.lit(local("09:00")))
    pairs_df = jam_network.find_co_alerting_pairs(
        alert_storm_df.union(later_alerts_df), junctions_df
    )
    assert [tuple(row) for row in pairs_df.collect()] == [
        ("J0", "J1", "Harbour", 2, 2, 2, 1.0)
    ]


def test_exponential_smoothing_is_accurate_over_thousands_of_windows(spark):
    rng = random.Random(6)
    indexes = [rng.choice([-1, 0, 0.25, 3, 10**9]) for _ in range(4000)]
    starts = [local("00:00") + timedelta(minutes=5 * step) for step in range(4000)]
    rows = [
        window(0, "J1", start, index=index) for start, index in zip(starts, indexes)
    ]
    expected = [max(indexes[0], 0)]
    for index in indexes[1:]:
        expected.append(0.3 * max(index, 0) + 0.7 * expected[-1])
    result_df = window_series.smooth_index(
        create_dataframe(spark, WINDOWS, rows)
    ).orderBy("run_length")
    assert [row.smoothed_index for row in result_df.collect()] == pytest.approx(
        expected, rel=1e-11
    )


def test_upsert_avoids_partition_skew_when_a_third_of_rows_are_duplicates(cluster):
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    readings_df = cluster.range(30_000).select(
        "id",
        (skewed_key % 100).cast("string").alias("sensor_id"),
        F.timestamp_seconds(skewed_key).alias("event_time"),
        F.lit(10).alias("vehicle_count"),
        F.lit(40).alias("avg_speed"),
    )
    joined_df = repair.filter_to_affected_windows(readings_df, readings_df)
    assert "Broadcast" not in plan_of(joined_df)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / 16
