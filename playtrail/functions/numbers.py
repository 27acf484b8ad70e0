"""Numeric helpers: lenient number reading and exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(text: str | Column) -> Column:
    """Read text as a double, NULL when it is not a number.

    Surrounding white space, exponents, ``NaN``, ``Infinity`` and a trailing
    ``d``/``f`` are accepted, as in Spark's string-to-double cast.
    """
    return _col(text).try_cast("double")


def is_finite(x: str | Column) -> Column:
    """True for a finite double; false for NaN, +-Infinity and NULL."""
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def half_up_decimal(x: str | Column, divisor: int = 1, places: int = 2) -> Column:
    """``x / divisor`` rounded half away from zero to ``places`` as decimal(38, places).

    The double is first converted to a decimal with ten places, so a stored
    ``123.345000000001`` does not lose its tie; the division and rounding then
    happen in decimal arithmetic.  Non-finite input gives NULL.
    """
    c = _col(x)
    dec = c.try_cast("decimal(38,10)")
    if divisor != 1:
        dec = dec / F.lit(divisor).cast("decimal(38,0)")
    out = F.round(dec, places).cast(f"decimal(38,{places})")
    return F.when(is_finite(c), out)


def ratio_hundredths(num: str | Column, den: str | Column, factor: int = 1) -> Column:
    """``factor * num / den`` for non-negative integers, rounded half up to two places.

    Computed exactly in integer arithmetic as ``(200*factor*num + den) div (2*den)``
    hundredths, then shown as decimal(38,2).  NULL when ``den`` is 0 or NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    hundredths = F.call_function("div", F.lit(200 * factor) * n + d, F.nullif(F.lit(2) * d, F.lit(0)))
    return F.when(d != 0, (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"))
