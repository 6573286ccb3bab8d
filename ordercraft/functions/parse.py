"""Parsing of raw text values.  Bad values become null and never raise, also under
ANSI mode, because every cast goes through a pattern check or a ``try_`` function."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordercraft.functions.text import strip_unicode

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_WHOLE = r"^[0-9]+(\.0+)?$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,4})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(c: str | Column) -> Column:
    """``d/M/yyyy`` text (one or two digit day and month, four-digit year) to a date;
    impossible days such as ``31/02/2016`` and any other format give null."""
    c = _col(c)
    return F.when(c.rlike(_DAY_FIRST), F.try_to_date(c, "d/M/yyyy"))


def parse_whole_number(c: str | Column) -> Column:
    """A whole number written as ``12345`` or ``12345.0`` to bigint, else null."""
    c = _col(c)
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return F.when(c.rlike(_WHOLE), digits.try_cast("bigint"))


def parse_decimal_text(c: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Trimmed decimal text (optional minus, digits, up to ``scale`` decimals) to
    ``decimal(precision, scale)``; ``unknown``, ``N/A``, ``$12.50`` give null."""
    t = strip_unicode(c)
    pattern = _DECIMAL if scale == 4 else rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?$"
    # try_cast alone would also accept forms such as "1e3" or " 12"; the pattern
    # admits only plain decimal text.
    return F.when(t.rlike(pattern), t.try_cast(f"decimal({precision},{scale})"))
