"""Exact rounding of means and ratios.

Means and percentages in the reports are exact ratios rounded half away from
zero. Floating point ``avg`` and decimal division (which keeps only six
fraction digits for wide operands) can land on the wrong side of a tie, so
ratios are rounded with integer arithmetic:

    round(num / den) = sign(num) * floor((2*|num| + den) / (2*den))

The integer division runs on 64-bit longs (Spark's ``div``) whenever the
operands are far from overflow, which is every realistic group; beyond that
the same formula runs in ``decimal(38,0)``. Results are integer counts of the
output unit (0.01, 0.0001, ...) and are scaled into a decimal at the end;
reported values have at most 15 digits, so the scaling through a double is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"
_LONG_SAFE = 2 ** 60


def _col(c: Column | int) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def _wide(c: Column | int) -> Column:
    return _col(c).cast(_WIDE)


def floor_div(a: Column, b: Column) -> Column:
    """Integer floor of a / b for a >= 0 and b > 0, computed exactly in decimal(38,0)."""
    a, b = _wide(a), _wide(b)
    return ((a - a % b) / b).cast(_WIDE)


def _rounded_long(num: Column, den: Column) -> Column:
    q = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def _rounded_wide(num: Column, den: Column) -> Column:
    q = floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def round_ratio(total: Column, den: Column, multiplier: int = 1, divisor: int = 1) -> Column:
    """round(total * multiplier / (den * divisor)) half away from zero, as a double holding an integer.

    Null when den is 0 or null. The long path is taken when no intermediate
    can come near 2^62; otherwise the decimal(38,0) path.
    """
    total, den = _col(total), _col(den)
    safe = ((F.abs(total) < F.lit(_LONG_SAFE // max(multiplier, 1))) &
            (den < F.lit(_LONG_SAFE // max(divisor, 1))))
    fast = _rounded_long(total.cast("long") * multiplier, den.cast("long") * divisor)
    slow = _rounded_wide(_wide(total) * multiplier, _wide(den) * divisor)
    return F.when(den > 0, F.when(safe, fast.cast("double")).otherwise(slow.cast("double")))


def round_half_away(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer; null if den is 0 or null."""
    return round_ratio(num, den)


def scaled(units: Column, places: int, precision: int) -> Column:
    """An integer count of 10^-places units as decimal(precision, places) (precision <= 15)."""
    if precision > 15:
        raise ValueError("scaled supports at most 15 digits")
    return (units.cast("double") / float(10 ** places)).cast(f"decimal({precision},{places})")


def mean_places(total: Column, count: Column, places: int, precision: int = 8,
                unit_places: int = 0) -> Column:
    """Exact mean total/count rounded half away from zero to `places` decimals.

    `total` is a sum of integers in units of 10^-unit_places (0 for plain
    counts, 4 for occupancy rates held as integers of 0.0001).
    """
    shift = places - unit_places
    if shift >= 0:
        units = round_ratio(total, count, multiplier=10 ** shift)
    else:
        units = round_ratio(total, count, divisor=10 ** -shift)
    return scaled(units, places, precision)


def ratio_pct(part: Column, whole: Column, places: int = 1, precision: int = 6) -> Column:
    """part / whole * 100 rounded half away from zero; null when whole is 0."""
    return scaled(round_ratio(part, whole, multiplier=10 ** (places + 2)), places, precision)


def occupancy_units(rate: Column) -> Column:
    """An occupancy rate decimal(5,4) as an exact integer of 0.0001 units."""
    return (rate * 10000).cast("long")


def decimal_units(value: Column, places: int) -> Column:
    """A decimal with `places` fraction digits as an exact integer of units."""
    return (value * (10 ** places)).cast("long")
