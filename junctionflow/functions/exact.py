"""Exact ratio arithmetic without intermediate rounding error.

Published metrics are ratios of sums, rounded once, half away from zero. Doubles round some exact
ties the wrong way, and Spark's decimal division rounds to six places first. 38-digit integer
arithmetic avoids both problems but is slow. Ratios are therefore estimated in doubles, falling back
to integer arithmetic only for rows whose estimate is within the error tolerance of a boundary.
"""

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from math import prod

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well above the relative error accumulated by a few floating-point multiplications and divisions.
_ROUNDING_TOLERANCE = 1e-13
# Well above the absolute error when a value and its residual nearly cancel.
_NEAR_ZERO = 1e-15

# Extra decimal places stored in the residual (`rest`). It is multiplied in high and low parts.
RESIDUAL_SCALE = 22
_RESIDUAL_SPLIT_BASE = 10 ** (RESIDUAL_SCALE // 2)

type Factor = Ratio | Column | int


@dataclass(frozen=True)
class Ratio:
    """A rational value, created by `exact`, that can be multiplied or divided by ratios or integers.

    Its value is `scale * prod(above) / prod(below)`, or null if a divisor is zero. `rest` is the
    residual, which holds extra decimal places of the first factor.
    """

    estimate: Column
    above: tuple[Column, ...] = ()
    below: tuple[Column, ...] = ()
    scale: Fraction = Fraction(1)
    rest: Column | None = None

    def __mul__(self, factor: Factor) -> "Ratio":
        other = _ratio_without_residual(factor)
        return Ratio(
            self.estimate * other.estimate,
            self.above + other.above,
            self.below + other.below,
            self.scale * other.scale,
            self.rest,
        )

    def __truediv__(self, divisor: Factor) -> "Ratio":
        other = _ratio_without_residual(divisor)
        return Ratio(
            F.try_divide(self.estimate, other.estimate),
            self.above + other.below,
            self.below + other.above,
            self.scale / other.scale,
            self.rest,
        )

    def rounded(self, precision: int, places: int) -> Column:
        """Return the correctly rounded value as `decimal(precision, places)`."""

        def to_decimal(unscaled: Column, scale: int) -> Column:
            value = unscaled * F.lit(Decimal(1).scaleb(-scale))
            return value.cast(f"decimal({precision},{places})")

        unscaled = self.estimate * 10**places
        nearest = F.rint(unscaled)
        is_unambiguous = (
            F.abs(unscaled - nearest) + F.abs(unscaled) * _ROUNDING_TOLERANCE < 0.5
        )
        # Truncating to one extra decimal place does not change the rounded result.
        truncated = integer_divide(*self._terms(times=10 ** (places + 1)))
        estimated = to_decimal(nearest.cast("bigint"), places)
        return F.when(is_unambiguous, estimated).otherwise(
            to_decimal(truncated, places + 1)
        )

    def exceeds(self, threshold: Decimal | float) -> Column:
        """Return whether the unrounded value is strictly greater than `threshold`."""
        bound = Fraction(str(threshold))
        numerator, denominator = self._terms(times=bound.denominator)
        diff = self.estimate - float(bound)
        exact_sign = F.signum(numerator - denominator * bound.numerator) * F.signum(
            denominator
        )
        within_tolerance = (
            F.abs(diff) <= F.abs(self.estimate) * _ROUNDING_TOLERANCE + _NEAR_ZERO
        )
        return F.when(within_tolerance, exact_sign).otherwise(diff) > 0

    def is_negative(self) -> Column:
        return self.estimate < 0 if self.rest is None else (self * -1).exceeds(0)

    def _terms(self, times: int) -> tuple[Column, Column]:
        scale = self.scale * times
        numerator = prod(self.above, start=to_wide_decimal(scale.numerator))
        denominator = prod(self.below, start=to_wide_decimal(scale.denominator))
        if self.rest is None:
            return numerator, denominator
        multiplier = prod(self.above[1:], start=to_wide_decimal(scale.numerator))
        # A lambda keeps this rarely used step interpreted, avoiding codegen for every batch.
        half_units = F.zip_with(
            F.array(self.rest), F.array(multiplier), _residual_to_half_units
        )[0]
        return numerator * 2 + half_units, denominator * 2


def exact(value: Factor, places: int = 0, rest: Column | None = None) -> Ratio:
    """Create a `Ratio` from an integer or a decimal with at most `places` decimal places.

    `rest` is a signed integer residual, added in units of `10 ** -(places + RESIDUAL_SCALE)`.
    """
    if isinstance(value, Ratio):
        return value
    if isinstance(value, int):
        return Ratio(F.lit(float(value)), scale=Fraction(value))
    unscaled = to_wide_decimal(value * 10**places if places else value)
    estimate = value.cast("double")
    if rest is not None:
        estimate += rest.cast("double") / 10.0 ** (places + RESIDUAL_SCALE)
    return Ratio(estimate, above=(unscaled,), scale=Fraction(1, 10**places), rest=rest)


def _ratio_without_residual(factor: Factor) -> Ratio:
    if (ratio := exact(factor)).rest is not None:
        raise ValueError("only the first factor of a ratio may have a rest")
    return ratio


def _residual_to_half_units(rest: Column, factor: Column) -> Column:
    """Return `rest * factor` in half-units of the last decimal place before the residual.

    Any fractional part counts as one half-unit (a sticky bit). The result lies on the same side of
    every integer as the true product, so it rounds and compares identically and fits in 38 digits.
    """
    base = to_wide_decimal(_RESIDUAL_SPLIT_BASE)

    def split_digits(value: Column) -> tuple[Column, Column]:
        low = F.pmod(value, base)
        return to_wide_decimal((value - low) / base), low

    high, low = split_digits(rest)
    carry, fraction_low = split_digits(low * factor)
    integer_part, fraction_high = split_digits(high * factor + carry)
    return integer_part * 2 + (fraction_high + fraction_low > 0).cast("int")


def to_wide_decimal(value: Column | int) -> Column:
    """Cast an integer value to `decimal(38,0)`."""
    return (F.lit(Decimal(value)) if isinstance(value, int) else value).cast(
        "decimal(38,0)"
    )


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, truncating toward zero; null if the divisor is zero.

    Unlike with `div`, the result may exceed 64 bits.
    """
    return to_wide_decimal(
        F.try_divide(numerator - F.try_mod(numerator, denominator), denominator)
    )
