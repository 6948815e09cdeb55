"""Tests for exact ratios and local time, using `fractions` and `zoneinfo` as references."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from junctionflow.functions import clock, display, traffic
from junctionflow.functions.exact import exact
from tests.support import (
    NON_DEFAULT_SPARK_CONF,
    create_isolated_session,
    collect_tuples,
)


def rounded(value: Fraction, scale: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


def test_ratios_round_half_up_at_and_near_ties(spark):
    rng = random.Random(2)
    pairs = [(rng.randint(-999, 999), rng.randint(1, 400)) for _ in range(500)]
    for digits in range(16):
        denom = 200 * rng.randint(1, 10**digits)
        midpoint = denom // 200 * rng.choice([1, 3, 201, 1001])
        for numer in (midpoint - 1, midpoint, midpoint + 1):
            pairs += [
                (numer, denom),
                (-numer, denom),
                (numer, -denom),
                (-numer, -denom),
            ]
    pairs += [(2**63 - 1, 3), (0, -7)]
    ratio = exact(F.col("top")) / F.col("bottom")
    df = spark.createDataFrame(pairs, "top long, bottom long")
    result_df = df.select(
        "*", ratio.rounded(28, 2), ratio.exceeds(0.005), ratio.is_negative()
    )
    for numer, denom, *actual in result_df.collect():
        value = Fraction(numer, denom)
        assert actual == [rounded(value, 2), value > Fraction(1, 200), value < 0]


def test_division_by_zero_returns_null(spark):
    ratio = exact(F.col("id") + 5) / F.col("id")
    result_df = spark.range(1).select(ratio.rounded(5, 2), ratio.exceeds(1))
    assert tuple(result_df.first()) == (None, None)


def test_congestion_index_is_exact_for_small_and_large_windows(spark):
    rng = random.Random(3)
    windows = [
        (180, Decimal(60), 2),
        (181, Decimal(60), 2),
        (180, Decimal("59.999999999999"), 2),
    ]
    for readings in [1, 2, 3, 300, 10**5, 10**8] * 50:
        vehicles = rng.choice([rng.randint(-5, 150) * readings, 2**31 - 1])
        windows.append(
            (vehicles, Decimal(rng.randint(0, 90_000 * readings)) / 1000, readings)
        )
    df = spark.createDataFrame(
        windows, "vehicles long, total decimal(25,12), readings long"
    )
    index = traffic.congestion_index(df.vehicles, traffic.Speeds(df.total), df.readings)
    result_df = df.select(
        "*", traffic.to_stored_index(index), index.exceeds(Decimal("0.6"))
    )
    for (
        vehicles,
        speed_sum,
        readings,
        stored_index,
        is_congested,
    ) in result_df.collect():
        expected = Fraction(vehicles, 150) * (1 - Fraction(speed_sum) / readings / 60)
        assert (stored_index, is_congested) == (
            rounded(expected, 4),
            expected > Fraction(3, 5),
        )


@pytest.mark.parametrize(
    ("vehicles", "speed", "logged"),
    [(558, "41.32", 1.1580), (3069, "36.08", 8.1561), (579, "26.30", 2.1680)],
)
def test_congestion_index_matches_known_values_within_rounding(
    spark, vehicles, speed, logged
):
    speed_sum = traffic.Speeds(F.lit(Decimal(speed)))
    index = traffic.congestion_index(F.lit(vehicles), speed_sum, F.lit(1))
    (actual,) = spark.range(1).select(traffic.to_stored_index(index)).first()
    assert float(actual) == pytest.approx(
        logged, abs=vehicles / 150 * 0.005 / 60 + 0.00005
    )


@pytest.mark.parametrize(
    "zone", ["Asia/Colombo", "America/St_Johns", "Europe/Berlin", "UTC"]
)
def test_local_time_uses_given_zone_across_dst_transitions(spark, zone):
    starts = [datetime(2025, 3, 9), datetime(2025, 10, 26), datetime(1969, 12, 31, 12)]
    times = [
        start.replace(tzinfo=UTC) + timedelta(minutes=30 * step, microseconds=micros)
        for start in starts
        for step in range(48)
        for micros in (-1, 0, 120_000)
    ]
    df = create_isolated_session(spark, NON_DEFAULT_SPARK_CONF).createDataFrame(
        zip(times), "time timestamp"
    )
    functions = (
        clock.local_day,
        clock.local_hour,
        clock.hour_start,
        clock.local_time_text,
    )
    result_df = df.select(
        "time", *[f("time", zone).alias(f.__name__) for f in functions]
    )
    for time, day, hour, hour_start, text in collect_tuples(result_df):
        local_time = time.astimezone(ZoneInfo(zone))
        offset_in_hour = local_time - local_time.replace(
            minute=0, second=0, microsecond=0
        )
        assert (day, hour, text) == (
            local_time.date(),
            local_time.hour,
            str(local_time),
        )
        assert time.astimezone(UTC) - hour_start.astimezone(UTC) == offset_in_hour


def test_dst_end_day_has_25_hours(spark):
    start = datetime(2025, 10, 25, tzinfo=UTC)
    hours = [(start + hour * clock.HOUR,) for hour in range(72)]
    day = date(2025, 10, 26)
    day_filter = clock.within_days("time", day, day, "Europe/Berlin")
    assert (
        spark.createDataFrame(hours, "time timestamp").filter(day_filter).count() == 25
    )


def test_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        clock.to_local_date(datetime(2025, 3, 14))


@pytest.mark.parametrize(
    ("show", "value", "text"),
    [
        (display.display_name, "J5_JAM", "Junction 5_JAM"),
        (display.display_name, "PORTABLE_J", "PORTABLE_Junction "),
        (display.display_name, "j2_jetty", "j2_jetty"),
        (display.speed_text, Decimal("12.45"), "12.5 km/h"),
        (display.speed_text, Decimal("999.99"), "1000.0 km/h"),
        (display.speed_text, Decimal("-0.04"), "0.0 km/h"),
        (display.hour_label, 7, "07:00"),
    ],
)
def test_display_text(spark, show, value, text):
    assert spark.range(1).select(show(F.lit(value))).first()[0] == text
