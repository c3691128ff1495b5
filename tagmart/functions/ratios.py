"""Division helpers: NULL on a zero or NULL denominator, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the
    denominator is zero."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def round_ratio_half_away(numerator: Column, denominator: Column,
                          places: int = 2) -> Column:
    """The exact quotient rounded half away from zero to ``places`` decimals.

    Rounds in integer arithmetic, so a quotient such as 201/200 = 1.005 goes
    to 1.01 whatever its binary floating-point form would be. NULL on a zero
    or NULL denominator. Numerator and denominator are integral.
    """
    scale = 10 ** places
    num = numerator.cast("long")
    den = denominator.cast("long")
    # round(|n| / d * scale) half up, in integers: floor((2*scale*|n| + d) / (2d))
    units = F.floor((F.abs(num) * (2 * scale) + F.abs(den)) / (F.abs(den) * 2))
    sign = F.signum(num) * F.signum(den)
    return F.when(den != 0, sign * units.cast("double") / F.lit(float(scale)))
