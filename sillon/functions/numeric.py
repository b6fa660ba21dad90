"""Rounding, exact sums and null-preserving clamps.

Spark's ``round`` on a double rounds half up on the value's shortest decimal
form (2.675 -> 2.68), which is the rounding every report uses.

Sums of measured values must not depend on row order or partitioning (a
double sum does, in its last bits, and that flips half-up rounding). They are
taken in fixed point with nine decimals, as two long sums: whole ten-thousandths
and the rest. Both are exact and associative and stay in Spark's fast primitive
aggregation path at any number of rows; a wide decimal sum would fall back to
BigDecimal arithmetic on every row. Only the two totals are joined as a decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column | str, digits: int = 0) -> Column:
    """Round half up on the decimal value of a double."""
    return F.round(F.col(col) if isinstance(col, str) else col, digits)


def exact_sum(col: Column | str) -> Column:
    """Order-independent sum of a double column (fixed point, nine decimals)."""
    scaled = (F.col(col) if isinstance(col, str) else col) * F.lit(10_000.0)
    high = F.floor(scaled)
    low = F.round((scaled - high) * F.lit(100_000.0)).cast("long")
    total = F.sum(high).cast("decimal(20,0)") * F.lit(Decimal(100_000)) + F.sum(low).cast("decimal(20,0)")
    return (total * F.lit(Decimal("0.000000001"))).cast("double")


def exact_mean(col: Column | str) -> Column:
    """Mean as the exact decimal sum cast to double and divided by the count of values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))


def clamp(col: Column, low: float | None, high: float | None) -> Column:
    """Two-sided clamp that keeps NULL as NULL (``least``/``greatest`` would skip it)."""
    out = col
    if low is not None:
        out = F.when(out < F.lit(low), F.lit(low)).otherwise(out)
    if high is not None:
        out = F.when(out > F.lit(high), F.lit(high)).otherwise(out)
    return out


def capped_ratio(num: Column, ref: float) -> Column:
    """min(num / ref, 1); a NULL numerator counts as the full share, 1."""
    return F.least(F.coalesce(num / F.lit(ref), F.lit(1.0)), F.lit(1.0))
