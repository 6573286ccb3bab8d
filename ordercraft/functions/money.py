"""Money and percentage expressions.

Money stays ``decimal(18,4)`` per line and is summed exactly; results are rounded
half-up to cents only at the end.  Means of money are rounded with integer
arithmetic so that no intermediate decimal rounding can move a half cent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Round half-up to 2 places as ``decimal(38,2)``; null stays null."""
    return F.round(_col(c), 2).cast("decimal(38,2)")


def round2(c: str | Column) -> Column:
    """Round a double half-up to 2 places."""
    return F.round(_col(c).cast("double"), 2)


def pct(part: str | Column, whole: str | Column, places: int | None = 2) -> Column:
    """``100 * part / whole`` as a double, null when ``whole`` is null or zero."""
    v = F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))
    return F.round(v, places) if places is not None else v


def exact_mean_2dp(total: str | Column, n: str | Column, scale: int = 4) -> Column:
    """Mean ``total / n`` rounded half-up (away from zero) to 2 places, exactly.

    ``total`` is an exact decimal sum with ``scale`` decimals; it becomes an integer
    ``u`` of units, and the cents are ``floor((2|u| + k n) / (2 k n))`` with
    ``k = 10^(scale-2)`` and the sign of ``u``.  Dividing two ``decimal(20,0)`` values
    keeps 18 decimals, so the floor is exact.  Null when ``n`` is 0 or null."""
    unit = 10 ** (scale - 2)
    u = (_col(total) * F.lit(10**scale)).cast("decimal(20,0)")
    n_dec = _col(n).cast("decimal(20,0)")
    num = (F.abs(u) * F.lit(2) + n_dec * F.lit(unit)).cast("decimal(20,0)")
    den = (n_dec * F.lit(2 * unit)).cast("decimal(20,0)")
    cents = F.floor(num / den)
    signed = F.when(u < 0, -cents).otherwise(cents)
    return F.when(n_dec > 0, (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"))
