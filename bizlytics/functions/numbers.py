"""Exact rounding of ratios.

Business reports round percentages and means half away from zero.  Doing that on doubles
misrounds exact halves (0.675 is stored as 0.67499...), so these helpers divide whole
numbers in decimal(38,0) arithmetic and round with exact integer division instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizlytics.functions.text import col_of

_WIDE = "decimal(38,0)"


def exact_div(a: Column, b: Column) -> Column:
    """Integer quotient of two non-negative whole numbers, truncated, as decimal(38,0)."""
    a = a.cast(_WIDE)
    b = b.cast(_WIDE)
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def rounded_ratio(num: Column | str, den: Column | str, places: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``places`` decimals, as decimal(20, places).

    ``num`` and ``den`` are whole numbers (integers or integral decimals).  NULL when either is
    NULL or ``den`` is 0.
    """
    n = col_of(num).cast(_WIDE) * F.lit(scale * 10**places).cast(_WIDE)
    d = col_of(den).cast(_WIDE)
    sign = (F.signum(n) * F.signum(d)).cast(_WIDE)
    magnitude = exact_div(F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    units = (magnitude * sign).cast(_WIDE)
    value = units.cast(f"decimal(38,{places})") / F.lit(10**places).cast(_WIDE)
    return F.when(d != 0, value.cast(f"decimal(20,{places})"))


def truncated_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` truncated toward zero as bigint; NULL when either is NULL or ``den`` is 0."""
    n = col_of(num).cast(_WIDE)
    d = col_of(den).cast(_WIDE)
    sign = (F.signum(n) * F.signum(d)).cast(_WIDE)
    return F.when(d != 0, (exact_div(F.abs(n), F.abs(d)) * sign).cast("bigint"))


# Largest magnitude for which doubles hold every whole number exactly.
_EXACT_DOUBLE = 2**53


def rounded_ratio_small(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero, in long arithmetic, for per-row values.

    Same result as ``rounded_ratio``: rows with ``2 * |num| * 10**places + |den|`` below
    2**53 use long arithmetic, larger ones take the wide-decimal path.
    """
    n = col_of(num).cast("bigint") * F.lit(10**places)
    d = col_of(den).cast("bigint")
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    whole = ((a - F.pmod(a, b)) / b).cast("bigint")
    value = (whole * F.signum(n).cast("bigint") * F.signum(d).cast("bigint")).cast(f"decimal(20,{places})") / F.lit(10**places)
    return F.when(d == 0, F.lit(None).cast(f"decimal(20,{places})")).when(
        a < F.lit(_EXACT_DOUBLE), value.cast(f"decimal(20,{places})")
    ).otherwise(rounded_ratio(num, den, places))
