"""Exact arithmetic for percentages and pay changes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_of(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded half away from zero to ``places``, as a double.

    The rounding is done in exact integer arithmetic (``floor((2|n| + |d|) / 2|d|)``),
    so a quotient just below a rounding boundary is never pushed over it by an
    intermediate rounding.  NULL when either side is NULL or ``whole`` is 0.
    """
    unit = 10**places
    p = _col(part).cast("decimal(38,0)")
    w = _col(whole).cast("decimal(38,0)")
    num = F.abs(p) * F.lit(200 * unit) + F.abs(w)
    den = F.nullif(F.abs(w) * F.lit(2), F.lit(0))
    magnitude = ((num - num % den) / den).cast("bigint")
    signed = F.when(p * w < 0, -magnitude).otherwise(magnitude)
    return signed.cast("double") / F.lit(float(unit))


def scale_round(value: str | Column, factor: Decimal | str | float) -> Column:
    """``value * factor`` computed exactly and rounded half away from zero to an integer."""
    f = Decimal(str(factor))
    exact = _col(value).cast("decimal(20,0)") * F.lit(f)
    return F.round(exact, 0).cast("bigint")
