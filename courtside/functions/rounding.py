"""Exact decimal rounding, half away from zero.

Means and ratios are formed from integer numerators and denominators and
rounded once with integer division, so the result is the double nearest to
the exactly rounded decimal, whatever the group size.  Each averaged value is
first taken at 6 decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000


def rounded_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """round(n / d, places), half away from zero; NULL when d is 0 or NULL.

    n and d are integral.  With s the sign of n/d:
    s * floor((2|n| 10^p + |d|) / (2|d|)) / 10^p.
    """
    scale = 10 ** places
    n = numerator.cast("long")
    d = denominator.cast("long")
    sign = F.signum(n) * F.signum(d)
    top = F.lit(2) * F.abs(n) * F.lit(scale) + F.abs(d)
    bottom = F.lit(2) * F.abs(d)
    # Exact integer division: subtract the remainder, then divide exactly.
    # Integer sign times integer units, so a result of zero is never -0.0.
    units = F.try_divide(top - F.pmod(top, bottom), bottom).cast("long")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        (sign.cast("long") * units).cast("double") / F.lit(float(scale)))


def micro_units(value: Column) -> Column:
    """A double taken at 6 decimal places, as an integer count of millionths."""
    return (value.cast("decimal(18,6)") * F.lit(MICRO)).cast("long")


def mean_parts(value: Column, name: str) -> list[Column]:
    """Aggregates for an exact mean: the sum of millionths and the non-NULL count."""
    return [F.sum(micro_units(value)).alias(f"{name}__n"),
            F.count(value).alias(f"{name}__c")]


def rounded_mean(name: str, places: int) -> Column:
    """Finish a mean started by ``mean_parts``; NULL when no value was present."""
    n = F.col(f"{name}__n")
    c = F.col(f"{name}__c")
    return rounded_quotient(n, c * F.lit(MICRO), places)
