"""Traffic metrics: speed aggregates, the congestion index and the deployment score."""

from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from junctionflow import config
from junctionflow.functions.exact import (
    RESIDUAL_SCALE,
    Factor,
    Ratio,
    exact,
    to_wide_decimal,
)

_LEADING_SCALE = 12


class Speeds(NamedTuple):
    """A sum of speeds, split in two so that its products fit in 38 digits of precision.

    `leading` has a scale of 12. `rest` is the residual in units of 1e-34, which covers the last
    digit of any double of at least 1e-18 km/h. Stored speeds have no residual.
    """

    leading: Column
    rest: Column | None = None

    def times(self, factor: Column) -> Self:
        return Speeds(
            self.leading * factor, None if self.rest is None else self.rest * factor
        )

    def short_of(self, amount: Column) -> Self:
        """Return `amount` minus this sum."""
        return Speeds(amount - self.leading, None if self.rest is None else -self.rest)

    def exact(self) -> Ratio:
        residual = (
            None if self.rest is None else F.coalesce(self.rest, to_wide_decimal(0))
        )
        return exact(self.leading, _LEADING_SCALE, residual)


def to_stored_speed(speed: Column) -> Column:
    """Cast a speed to its storage type: two decimal places, rounded half away from zero."""
    return speed.cast("decimal(5,2)")


def to_exact_speed(speed: Column) -> Speeds:
    """Convert a decoded speed back to the decimal the sensor reported, so sums are exact."""
    scale = _LEADING_SCALE + RESIDUAL_SCALE
    leading, full = (
        speed.cast(f"decimal({n + 3},{n})") for n in (_LEADING_SCALE, scale)
    )
    residual = to_wide_decimal((full - leading) * to_wide_decimal(10**scale))
    # Few speeds have a residual. Use null for the others to skip the slow decimal arithmetic.
    return Speeds(leading, F.when(leading.cast("double") != speed, residual))


def speed_sum(speed: Column | str = "avg_speed") -> Column:
    """Return an aggregate expression for the exact sum of stored speeds.

    A precision of 8 is the largest that Spark still sums as unscaled longs, and it leaves room
    for more than 10**13 readings without overflow.
    """
    return F.sum(
        (F.col(speed) if isinstance(speed, str) else speed).cast("decimal(8,2)")
    )


def mean_speed(speed: Column | str = "avg_speed") -> Column:
    """Average stored speeds without weighting by vehicle count; null if there are none."""
    return F.try_divide(speed_sum(speed).cast("double"), F.count(speed))


def reading_totals() -> list[Column]:
    """Return the `readings`, `vehicles` and `speed_sum` aggregates, which roll up by summing."""
    return [
        F.count("*").alias("readings"),
        F.sum("vehicle_count").alias("vehicles"),
        speed_sum().alias("speed_sum"),
    ]


def mean_speed_from_totals() -> Column:
    """Compute the mean speed from the `reading_totals` columns; null if there are no readings."""
    return F.try_divide(F.col("speed_sum").cast("double"), F.col("readings"))


def is_critical(
    speed: Column, threshold: float = config.CRITICAL_SPEED_THRESHOLD
) -> Column:
    return speed < threshold


def is_slow(speed: Column, threshold: float = config.SLOW_SPEED_THRESHOLD) -> Column:
    return speed < threshold


def has_valid_count() -> Column:
    return F.col("vehicle_count").between(*config.VALID_COUNT_RANGE)


def has_valid_speed() -> Column:
    return F.col("avg_speed").between(*config.VALID_SPEED_RANGE)


def rounded_mean_speed(
    total_speed: Speeds, num_readings: Column, places: int = 2
) -> Column:
    """Return the mean speed, `total_speed / num_readings`, correctly rounded."""
    return (total_speed.exact() / num_readings).rounded(5, places)


def congestion_index(
    vehicles: Factor,
    total_speed: Speeds,
    num_readings: Column,
    capacity: Column | int = config.CAPACITY,
    speed_limit: Column | int = config.SPEED_LIMIT,
) -> Ratio:
    """Compute `(vehicles / capacity) * (1 - mean speed / speed_limit)` without rounding.

    The mean speed is `total_speed / num_readings`. The index is unbounded, and is negative when
    traffic exceeds the speed limit.
    """
    total_at_limit = num_readings * speed_limit
    return (
        total_speed.short_of(total_at_limit).exact()
        / total_at_limit
        * vehicles
        / capacity
    )


def to_stored_index(index: Ratio) -> Column:
    """Round a congestion index for storage: four decimal places, half away from zero."""
    return index.rounded(18, 4)


def deployment_score(
    vehicles: Column, total_speed: Column, num_readings: Column, num_alerts: Column
) -> Column:
    """Compute `vehicles / mean speed * (1 + num_alerts)`, rounded to two decimal places.

    The mean speed is the unrounded `total_speed / num_readings`, where `total_speed` is a sum of
    stored speeds. The score is null when the mean speed is 0.
    """
    return (
        exact(vehicles) * num_readings * (1 + num_alerts) / exact(total_speed, places=2)
    ).rounded(28, 2)


def deployment_action(
    score: Column, threshold: float = config.DEPLOYMENT_THRESHOLD
) -> Column:
    """Return `DEPLOY` if the rounded score meets `threshold`, or `MONITOR` if lower or null."""
    return F.when(score >= threshold, config.DEPLOY).otherwise(config.MONITOR)
