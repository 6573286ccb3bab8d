"""Ordered positions without a single-task window.

A window such as ``row_number().over(Window.partitionBy(k).orderBy(v))`` sends each
group to one task, so a hot key (one customer with a tenth of all lines), or no key
at all, makes a single task sort a large share of the table.
:func:`prefix_positions` computes the same running position in distributed steps:

1. every row gets a *band*: a coarse key that never decreases along the sort order
   (a log-scale bucket of a number, or a date plus a block of row ids);
2. rows are numbered inside each (group, band) with an ordinary window - a band is
   small whatever the key distribution, and bands spread over all tasks;
3. per (group, band), the total weight of the earlier bands of that group is added.
   The band totals are one row per band, far fewer than the rows.  Where bands are many
   themselves, they are summed up in two levels: inside each coarse band, and over those.

Because the band is a pure function of each row, every evaluation of the plan bands
rows the same way; nothing has to be sampled, materialised or checkpointed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offset that separates the positive, zero and negative ranges of log_band.
_SIGN_OFFSET = 1 << 40


def log_band(value: str | Column, per_octave: int = 256, descending: bool = False) -> Column:
    """A bigint band that never decreases as ``value`` increases (never increases
    when ``descending``): zero is band 0, positive values ``2^40 + floor(log2(v) *
    per_octave)`` and negative values the mirror image.  Each band spans a factor of
    ``2^(1/per_octave)``, so heavy-tailed amounts spread evenly.  Null gives the last
    band in either direction."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    mag = F.floor(F.log2(F.abs(v)) * F.lit(per_octave))
    band = (
        F.when(v > 0, F.lit(_SIGN_OFFSET) + mag)
        .when(v < 0, -F.lit(_SIGN_OFFSET) - mag)
        .when(v == 0, F.lit(0))
    )
    if descending:
        band = -band
    return F.coalesce(band, F.lit(_SIGN_OFFSET * 4)).cast("bigint")


def block_band(leading: str | Column, row_key: str | Column, block: int = 1 << 20) -> Column:
    """Band for an order ``(leading ascending, row_key ascending)``: the leading value
    together with the block of ``block`` consecutive ``row_key`` values, so no band
    holds more than ``block`` rows even when many rows share the leading value."""
    lead = F.col(leading) if isinstance(leading, str) else leading
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    return F.struct(lead.alias("lead"), F.floor(key / F.lit(block)).alias("block"))


def null_safe_join_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column | None:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def prefix_positions(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    band: Column,
    weight: str | Column | None = None,
    out_col: str = "position",
    weights: Mapping[str, str | Column | None] | None = None,
    coarse: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: the total ``weight`` (default 1 per row) of the rows that come
    strictly before each row within its ``partition_by`` group, in ``order_by`` order.
    ``weights`` (output column -> weight) computes several such sums in the same pass.

    ``band`` must never decrease along ``order_by`` (see :func:`log_band` and
    :func:`block_band`).  With unit weights and a total order this is
    ``row_number() - 1``; with ``weight`` a row count over distinct values it is the
    number of underlying rows before each value, which gives ranks and exact
    quantile positions.  ``coarse`` is a wider band that never decreases along ``band``
    either; no task then reads more band totals of a group than one coarse band has, or
    than there are coarse bands.  Rows that tie on every ordering column are ordered
    arbitrarily among themselves."""
    part = list(partition_by)
    sums = dict(weights) if weights is not None else {out_col: weight}
    names = {out: f"_pos_w{i}" for i, out in enumerate(sums)}

    def as_col(w):
        return F.lit(1) if w is None else (F.col(w) if isinstance(w, str) else w)

    banded = df.select("*", *[as_col(w).cast("long").alias(names[o]) for o, w in sums.items()], band.alias("_pos_band"), (F.lit(0) if coarse is None else coarse).alias("_pos_coarse"))
    inner = (
        Window.partitionBy(*part, "_pos_coarse", "_pos_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = banded.select(
        "*", *[F.coalesce(F.sum(n).over(inner), F.lit(0)).alias(f"{n}_in") for n in names.values()]
    )
    keys = [*part, "_pos_coarse", "_pos_band"]
    totals = banded.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names.values()])
    levels = [(totals, "_pos_band", "_off")]
    if coarse is not None:
        levels.append((totals.groupBy(*keys[:-1]).agg(*[F.sum(n).alias(n) for n in names.values()]), "_pos_coarse", "_coarse"))
    joined = numbered
    for level, by, suffix in levels:
        of = [c for c in keys if c in level.columns]
        earlier = Window.partitionBy(*[c for c in of if c != by]).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        offsets = level.select(
            *[F.col(c).alias(f"{c}{suffix}") for c in of],
            *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}{suffix}") for n in names.values()],
        )
        cond = F.lit(True)
        for c in of:
            same = F.col(c) == F.col(f"{c}{suffix}") if c.startswith("_pos_") else F.col(c).eqNullSafe(F.col(f"{c}{suffix}"))
            cond = cond & same
        joined = joined.join(offsets, cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[sum((F.col(f"{n}{suffix}") for _, _, suffix in levels), F.col(f"{n}_in")).cast("long").alias(o) for o, n in names.items()],
    )


def dense_and_competition_ranks(
    df: DataFrame,
    partition_by: Sequence[str],
    value_col: str,
    descending: bool = True,
    rank_col: str = "rank",
    dense_rank_col: str = "dense_rank",
) -> DataFrame:
    """SQL ``rank()`` and ``dense_rank()`` of ``value_col`` within ``partition_by``
    (largest first by default, nulls last), computed over distinct values so that no
    group is ever sorted by a single task.

    rank = 1 + rows with a strictly better value; dense rank = 1 + distinct better
    values.  Both are prefix sums over the distinct values, weighted by their row
    count and by one, computed in the same pass."""
    part = list(partition_by)
    distinct_values = df.groupBy(*part, value_col).agg(F.count(F.lit(1)).alias("_rk_rows"))
    v = F.col(value_col)
    order = [v.desc_nulls_last()] if descending else [v.asc_nulls_last()]
    band = log_band(v, descending=descending)
    ranked = prefix_positions(
        distinct_values, part, order, band, weights={"_rk_before": "_rk_rows", "_rk_dense_before": None}
    )
    ranked = ranked.select(
        *[F.col(c).alias(f"_rk_k_{i}") for i, c in enumerate([*part, value_col])],
        (F.col("_rk_before") + 1).cast("int").alias(rank_col),
        (F.col("_rk_dense_before") + 1).cast("int").alias(dense_rank_col),
    )
    cond = None
    for i, c in enumerate([*part, value_col]):
        term = F.col(c).eqNullSafe(F.col(f"_rk_k_{i}"))
        cond = term if cond is None else cond & term
    out = df.join(ranked, cond, "inner")
    return out.select(*[F.col(c) for c in df.columns], rank_col, dense_rank_col)
