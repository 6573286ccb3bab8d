"""Distribution statistics: histograms, kernel density, box-plot numbers and a
correlation matrix - the numbers behind the usual exploratory charts."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.operators.quantiles import join_on_keys, exact_quantiles
from ordercraft.session import stage_table


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max of the non-null values
    (the last bin holds the max; a single distinct value spans value +- 0.5).
    Empty bins are included; no values gives no rows."""
    v = F.col(column).cast("double")
    vals = df.where(v.isNotNull()).select(v.alias("v"))
    stats = vals.agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"), F.count(F.lit(1)).alias("_n")).where("_n > 0")
    stats = stats.select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).select("_lo", ((F.col("_hi") - F.col("_lo")) / F.lit(bins)).alias("_w"))
    # One row of bounds: broadcast, so binning is a single map-side pass.
    binned = vals.crossJoin(F.broadcast(stats)).select(
        F.least(F.floor((F.col("v") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("line_count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * F.col("_w") + F.col("_w")).alias("bin_end"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    ).orderBy("bin")


def kernel_density(df: DataFrame, column: str, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from min to max,
    bandwidth ``std * n^(-1/5)`` (Scott's rule), and the density scaled to the counts
    of a ``bins``-bin histogram.  Fewer than 2 values or zero spread gives no rows.

    Equal values are counted once with a weight, then cross-joined with the point
    grid (``points`` rows, broadcast) and summed per point with map-side combining."""
    v = F.col(column).cast("double")
    vals = df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    stats = df.where(v.isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(v).alias("_sd"), F.min(v).alias("_lo"), F.max(v).alias("_hi")
    ).where((F.col("_n") >= 2) & (F.col("_sd") > 0) & (F.col("_hi") > F.col("_lo")))
    stats = stats.withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("point")).crossJoin(F.broadcast(stats))
    grid = grid.withColumn("x", F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1))
    kernel = F.col("c") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / (F.lit(2.0) * F.col("_h") * F.col("_h")))
    sums = vals.crossJoin(F.broadcast(grid.select("point", "x", "_h"))).groupBy("point").agg(F.sum(kernel).alias("_k"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    out = grid.join(sums, "point").select(
        "point", "x", (F.col("_k") / norm).alias("density"), "_n", "_lo", "_hi"
    )
    return out.select(
        "point", "x", "density",
        (F.col("density") * F.col("_n") * (F.col("_hi") - F.col("_lo")) / F.lit(bins)).alias("scaled_count"),
    ).orderBy("point")


def value_counts(df: DataFrame, column: str, count_col: str = "line_count") -> DataFrame:
    """Rows per distinct non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_col)).orderBy(column)


BOX_PROBABILITIES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_stats(df: DataFrame, value_col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Box-plot numbers per group: n, quartiles, whiskers (the furthest values inside
    ``q1 - k iqr`` and ``q3 + k iqr``) and the count of values outside them."""
    by = list(by)
    vals = df.where(F.col(value_col).isNotNull()).select(*by, F.col(value_col).cast("double").alias("_v"))
    # Staged, so a small table of quartiles is broadcast to the values instead of gathering
    # each group's values in one task.
    q = stage_table(exact_quantiles(vals, "_v", BOX_PROBABILITIES, by=by).withColumns({
        "_lo": F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")),
    }), "quartiles")
    if by:
        joined = join_on_keys(vals, q.select(*by, "_lo", "_hi"), by, [], "inner")
    else:
        joined = vals.crossJoin(F.broadcast(q.select("_lo", "_hi")))
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("outlier_count"),
    )
    if by:
        out = join_on_keys(q, whiskers, by, [], "inner")
    else:
        out = q.crossJoin(whiskers)
    return out.select(
        *by, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outlier_count").cast("bigint").alias("outlier_count"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``columns`` (diagonal included)
    over rows where both values are non-null; null with fewer than two such rows or
    a constant column, never an error.

    Each row is unpivoted into one (x, y) pair per column pair and grouped by pair,
    so one pass with four centred-sum aggregates serves all pairs and stays inside
    whole-stage code generation (a single aggregate over all pairs would not)."""
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    long = df.select(F.explode(F.array(*[
        F.struct(
            F.lit(a).alias("column_x"), F.lit(b).alias("column_y"),
            F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"),
        )
        for a, b in pairs
    ])).alias("_p")).select("_p.*")
    sums = long.groupBy("column_x", "column_y").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
    )
    valid = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(F.col("column_x") == F.col("column_y"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    )
    upper = sums.select("column_x", "column_y", F.when(valid, r).alias("correlation"))
    lower = upper.where(F.col("column_x") != F.col("column_y")).select(
        F.col("column_y").alias("column_x"), F.col("column_x").alias("column_y"), "correlation"
    )
    return upper.unionByName(lower)
