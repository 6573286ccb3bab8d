"""Text expressions: Unicode-aware stripping, title case and snake_case names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: ASCII spaces, tabs and line breaks, the information separators,
# next-line, no-break space and the other Unicode space characters.
WHITESPACE_CLASS = (
    r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_EDGE_SPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# A run of letters or a run of anything else; title-casing works run by run.
_LETTER_RUNS = r"\p{L}+|\P{L}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same whitespace as a plain character set, for trimming without a regex.
WHITESPACE_CHARS = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def title_case_stripped(c: str | Column) -> Column:
    """Title case of text that is already stripped: upper-case each letter that starts
    the text or follows a non-letter and lower-case every other letter.

    ``initcap`` only starts words after spaces, which is exact for text made of
    letters and spaces; any other text is split into letter and non-letter runs and
    each run is capitalised."""
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 0)
    by_runs = F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    return F.when(c.rlike(r"^[\p{L} ]*$"), F.initcap(c)).otherwise(by_runs)


def title_case(c: str | Column) -> Column:
    """Strip, then title-case (``o'hara falls`` -> ``O'Hara Falls``, ``3rd st`` ->
    ``3Rd St``)."""
    return title_case_stripped(strip_unicode(c))


def snake_case(name: str) -> str:
    """Lower-case a header and turn each space and hyphen into an underscore."""
    return re.sub(r"[ -]", "_", name.lower())


def snake_case_column(c: str | Column) -> Column:
    """Column form of :func:`snake_case`."""
    return F.regexp_replace(F.lower(_col(c)), r"[ -]", "_")
