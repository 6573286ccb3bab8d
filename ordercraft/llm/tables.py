"""Joins and row selection that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of characters other than ASCII white space.
SPACES = "\\x20\\x09-\\x0D"

#: A looked-up table is broadcast up to this many bytes of column data.
BROADCAST_BYTES = 24 << 20


def text_of(docs: DataFrame, text: str = "text") -> Column:
    """The text column, null as the empty text."""
    return F.coalesce(docs[text], F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text, as bigint; 0 for null."""
    runs = F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SPACES}]+", "w")
    return F.length(F.regexp_replace(runs, f"[{SPACES}]+", "")).cast("bigint")


def data_bytes(table: DataFrame) -> int:
    """Bytes of column data in a table: eight per row and column, plus the contents
    of its text and binary columns and eight per array element."""
    long = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c, kind in table.dtypes if kind in ("string", "binary")]
    long += [8 * F.greatest(F.size(F.col(f"`{c}`")), F.lit(0)) for c, kind in table.dtypes if kind.startswith("array")]
    width = F.lit(8 * len(table.columns)).cast("bigint")
    for c in long:
        width = width + c
    return table.agg(F.sum(width)).first()[0] or 0


def lookup_join(rows: DataFrame, table: DataFrame, on: Column, how: str = "left") -> DataFrame:
    """Join wide ``rows`` with a ``table`` that is usually small.  The table's size is
    measured: up to :data:`BROADCAST_BYTES` it is broadcast, so the wide rows are not
    shuffled; beyond that it is an ordinary join, which adaptive execution splits
    where a key is frequent.  ``table`` should be staged, as it is read twice."""
    small = data_bytes(table) <= BROADCAST_BYTES
    return rows.join(F.broadcast(table) if small else table, on, how)


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one-column table ``ids``; columns
    and their order stay.  Rows with a null id stay."""
    gone = ids.toDF("_gone_id")
    return lookup_join(docs, gone, docs[id_col] == gone["_gone_id"], "left_anti")
