"""Exact, linearly interpolated quantiles that scale with the data.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer and merges them in a single task, which does not survive a table with
billions of distinct amounts.  Here quantiles take two light passes:

1. count the values per (group, log-scale band) - a map-side combined aggregate
   whose output is a few thousand rows per group at most;
2. from the band counts find, per group and probability, the band that holds each
   wanted rank, then rank only the values of those few bands.  Each of them is split into
   4096 finer bands first, so one window sorts about a millionth of evenly spread values.

The quantile at probability ``p`` over ``n`` sorted values ``x_0..x_{n-1}`` is
``x_lo + (h - lo) (x_hi - x_lo)`` with ``h = p (n - 1)``, ``lo = floor(h)`` and
``hi = ceil(h)``: the linear rule of NumPy, pandas and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.operators.positions import log_band, prefix_positions
from ordercraft.session import stage_table

#: Bands per factor of two that the values of a target band are ranked in.
FINE_BANDS = 256 << 12


def join_on_keys(left: DataFrame, right: DataFrame, by: list[str], extra: list[str], how: str) -> DataFrame:
    """Join on ``by`` (null-safe) and ``extra`` (plain) columns, keeping the left's copies."""
    renamed = right.select(*[F.col(c).alias(f"_jk_{c}") if c in by + extra else F.col(c) for c in right.columns])
    cond = None
    for c in by:
        term = F.col(c).eqNullSafe(F.col(f"_jk_{c}"))
        cond = term if cond is None else cond & term
    for c in extra:
        term = F.col(c) == F.col(f"_jk_{c}")
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_jk_{c}" for c in by + extra])


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per group of ``by`` (a single row when ``by`` is empty) with ``n``, the
    count of non-null values, and one double column per named probability.  Groups
    without non-null values give no row."""
    by = list(by)
    v = F.col(value_col).cast("double")
    base = df.where(v.isNotNull()).select(*by, v.alias("_q_v"), log_band(v).alias("_q_b"))

    # Pass 1: values per band, the running offset of each band and the group size.
    band_counts = base.groupBy(*by, "_q_b").agg(F.count(F.lit(1)).alias("_q_bc"))
    in_group = Window.partitionBy(*by)
    before = in_group.orderBy("_q_b").rowsBetween(Window.unboundedPreceding, -1)
    bands = band_counts.select(
        *by, "_q_b", "_q_bc",
        F.coalesce(F.sum("_q_bc").over(before), F.lit(0)).alias("_q_off"),
        F.sum("_q_bc").over(in_group).alias("n"),
    )
    # The wanted ranks (lo and hi of every probability) and the band holding each.
    probs = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p")) for name, p in probabilities.items()
    ])
    wanted = bands.select(*by, "_q_b", "_q_bc", "_q_off", "n", F.explode(probs).alias("_t")).select(
        *by, "_q_b", "_q_bc", "_q_off", "n", F.col("_t.name").alias("name"),
        (F.col("_t.p") * (F.col("n") - 1)).alias("h"),
    ).select(
        "*", F.explode(F.array(
            F.struct(F.lit("lo").alias("end"), F.floor("h").alias("r")),
            F.struct(F.lit("hi").alias("end"), F.ceil("h").alias("r")),
        )).alias("_e")
    ).where((F.col("_e.r") >= F.col("_q_off")) & (F.col("_e.r") < F.col("_q_off") + F.col("_q_bc")))
    # Staged, so their size is known: while they are small, they are broadcast and the values
    # aren't shuffled by group, which could put most of them in one task.
    targets = stage_table(wanted.select(
        *by, "_q_b", "name", "h", "n", F.col("_e.end").alias("end"),
        (F.col("_e.r") - F.col("_q_off")).alias("local"),
    ), "quantile-ranks")

    # Pass 2: rank only the values of the target bands (a few bands per group).
    needed = targets.select(*by, "_q_b").distinct()
    if not by:
        needed = F.broadcast(needed)  # at most two rows per probability
    vals = join_on_keys(base, needed, by, ["_q_b"], "left_semi").groupBy(*by, "_q_b", "_q_v").agg(
        F.count(F.lit(1)).alias("_q_c")
    )
    vals = prefix_positions(vals, [*by, "_q_b"], [F.col("_q_v").asc()], log_band("_q_v", FINE_BANDS), weight="_q_c", out_col="_q_start")
    hits = join_on_keys(targets, vals, by, ["_q_b"], "inner").where(
        (F.col("local") >= F.col("_q_start")) & (F.col("local") < F.col("_q_start") + F.col("_q_c"))
    )
    picked = hits.groupBy(*by, "name").agg(
        F.max("n").alias("n"), F.max("h").alias("h"),
        F.max(F.when(F.col("end") == "lo", F.col("_q_v"))).alias("v_lo"),
        F.max(F.when(F.col("end") == "hi", F.col("_q_v"))).alias("v_hi"),
    )
    q = F.col("v_lo") + (F.col("h") - F.floor("h")) * (F.col("v_hi") - F.col("v_lo"))
    return picked.groupBy(*by).agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("name") == name, q)).alias(name) for name in probabilities],
    )
