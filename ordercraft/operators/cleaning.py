"""Cleaning operators for raw order lines.

The steps, in the order the cleaned fact applies them:

1. :func:`parse_postal_codes` then :func:`impute_group_mode` - whole-number postal
   codes, and a missing code filled with the most frequent code of its (city, state);
2. :func:`dedup_keep_first` - one row per group of rows equal in all columns but
   ``row_id``, keeping the lowest ``row_id``;
3. :func:`coerce_types` - day-first dates and decimal sales, bad values null;
4. :func:`normalize_text` - stripped, title-cased categorical columns;
5. :func:`add_date_features` - order year, month, year-month, weekday, shipping days;
6. :func:`iqr_fences` and :func:`flag_and_cap` - interquartile outlier flags and
   capped copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.parse import parse_day_first_date, parse_decimal_text, parse_whole_number
from ordercraft.functions.text import strip_unicode, title_case_stripped
from ordercraft.operators.positions import null_safe_join_condition
from ordercraft.operators.quantiles import exact_quantiles
from ordercraft.schema import CATEGORICAL_COLUMNS
from ordercraft.session import stage_table


def parse_postal_codes(df: DataFrame, column: str = "postal_code") -> DataFrame:
    """Replace text postal codes by bigint (``12345`` or ``12345.0``; anything else null)."""
    return df.withColumn(column, parse_whole_number(column))


def group_mode_lookup(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Per group of ``by`` (non-null keys only): the most frequent non-null value of
    ``column``, ties going to the smallest value.

    ``mode`` is combined map-side (each task keeps one count per value and group), so
    a hot group never gathers its raw rows in one task."""
    keys_known = F.col(column).isNotNull()
    for c in by:
        keys_known = keys_known & F.col(c).isNotNull()
    return df.where(keys_known).groupBy(*by).agg(F.mode(F.col(column), deterministic=True).alias("_mode_fill"))


def impute_group_mode(df: DataFrame, column: str = "postal_code", by: Sequence[str] = ("city", "state")) -> DataFrame:
    """Fill nulls in ``column`` with the group mode of ``column`` over ``by``.

    Keys compare exactly as stored; a row whose key has a null, or whose group has no
    known value, keeps its null.  The lookup has one row per group.  It is staged, so its
    size is known when the join is planned: a small one is broadcast, and the rows aren't
    shuffled."""
    lookup = stage_table(group_mode_lookup(df, column, by), "group-modes")
    joined = df.join(lookup, on=list(by), how="left")
    return joined.select(
        *[F.coalesce(F.col(column), F.col("_mode_fill")).alias(column) if c == column else F.col(c) for c in df.columns]
    )


def impute_postal_codes(raw: DataFrame) -> DataFrame:
    """Step 1 of cleaning: parse postal codes, then fill the missing ones by the
    mode of the same raw (city, state)."""
    return impute_group_mode(parse_postal_codes(raw), "postal_code", ("city", "state"))


#: Rows that one task compares as a whole; grouping takes about 1 KB for each.
COMPARED_ROWS = 250_000


def dedup_keep_first(df: DataFrame, order_col: str = "row_id", copies: str | None = None, row_count: int | None = None) -> DataFrame:
    """Keep, of each group of rows equal in every column except ``order_col`` (nulls
    equal, text compared exactly), only the row with the smallest ``order_col``.  With
    ``copies``, a column of that name says how many rows the group had.

    All other columns are the grouping key, so the kept row is the group key plus
    ``min(order_col)``: one shuffle with no join back.  Rows are dealt by all these columns
    to a number of tasks that follows the number of rows (``row_count``, if it is known), so
    a task's memory doesn't grow with the table, nor with the lines of one city."""
    keys = [c for c in df.columns if c != order_col]
    tasks = (df.count() if row_count is None else row_count) // COMPARED_ROWS + 1
    dealt = df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)
    kept = dealt.groupBy(*keys).agg(F.min(order_col).alias(order_col), *([F.count(F.lit(1)).alias(copies)] if copies else []))
    return kept.select(*df.columns, *([copies] if copies else []))


def duplicate_members(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Every row that has at least one duplicate (equal in all columns but
    ``order_col``, nulls equal), unchanged and unordered.

    Rows are counted by a 64-bit hash of the compared columns, so only the hash of every
    row is shuffled.  The shared hashes are staged: few of them are broadcast, many are
    joined by a shuffle.  Rows that share their hash are staged too, and only those are compared
    in full.  Groups are joined back rather than gathered, so one that holds a large share
    of the table is split like any skewed key."""
    keys = [c for c in df.columns if c != order_col]
    # A null and the next column's equal value hash alike, so nulls are marked.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in keys])
    hashed = df.withColumn("_row_hash", F.xxhash64(nulls, *keys))
    shared = stage_table(hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_row_hash"), "shared-hashes")
    candidates = stage_table(hashed.join(shared, "_row_hash", "left_semi").select(*df.columns, "_row_hash"), "duplicate-candidates")
    groups = candidates.groupBy("_row_hash", *keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    cond = (candidates["_row_hash"] == groups["_row_hash"]) & null_safe_join_condition(candidates, groups, keys)
    return candidates.join(groups, cond, "left_semi").select(*df.columns)


def duplicate_rows(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """:func:`duplicate_members` ordered by the compared columns, then ``order_col``."""
    keys = [c for c in df.columns if c != order_col]
    out = duplicate_members(df, order_col)
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in keys], F.col(order_col))


def coerce_types(df: DataFrame) -> DataFrame:
    """Parse ``order_date`` and ``ship_date`` (day-first), ``postal_code`` (whole
    number) and ``sales`` (decimal(18,4)) from text.  Unparseable values become null;
    columns that are already typed are left as they are."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in ("order_date", "ship_date") and types[c] == "string":
            out.append(parse_day_first_date(c).alias(c))
        elif c == "postal_code" and types[c] == "string":
            out.append(parse_whole_number(c).alias(c))
        elif c == "sales" and types[c] == "string":
            out.append(parse_decimal_text(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def normalize_text(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Strip edge Unicode whitespace and title-case ``columns``; nulls stay null."""
    cols = set(columns)
    # Strip in one projection and title-case in the next, so each value is stripped
    # once (the title-casing reads the stripped value several times).
    stripped = df.select(*[strip_unicode(c).alias(c) if c in cols else F.col(c) for c in df.columns])
    return stripped.select(*[title_case_stripped(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def date_feature_columns(order_date: str = "order_date", ship_date: str = "ship_date"):
    """The five date features as named columns."""
    od = F.col(order_date)
    return [
        F.year(od).cast("int").alias("order_year"),
        F.month(od).cast("int").alias("order_month"),
        F.date_format(od, "yyyy-MM").alias("order_year_month"),
        F.date_format(od, "EEEE").alias("order_day_of_week"),
        F.datediff(F.col(ship_date), od).cast("int").alias("shipping_days"),
    ]


def add_date_features(df: DataFrame) -> DataFrame:
    """Append order_year, order_month, order_year_month (``YYYY-MM``),
    order_day_of_week (English name) and shipping_days (ship minus order date)."""
    return df.select("*", *date_feature_columns())


FENCE_PROBABILITIES = {"q1": 0.25, "q3": 0.75}


def fence_bounds(df: DataFrame, columns: Sequence[str] = ("sales", "shipping_days"), k: float = 1.5) -> DataFrame:
    """Interquartile fences per column: ``column_name``, q1, q3, iqr, lower = q1 - k
    iqr and upper = q3 + k iqr (one row per column that has values).

    All columns are unpivoted into one long column so a single exact-quantile job
    serves them all."""
    long = _unpivot_numeric(df, columns)
    q = exact_quantiles(long, "value", FENCE_PROBABILITIES, by=["column_name"])
    return q.select(
        "column_name", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper"),
    )


def iqr_fences(df: DataFrame, columns: Sequence[str] = ("sales", "shipping_days"), k: float = 1.5) -> DataFrame:
    """:func:`fence_bounds` plus outlier_count (values strictly outside the fences)
    and outlier_rate (outlier_count over all rows, nulls included), one row per
    column."""
    fences = fence_bounds(df, columns, k)
    names = F.array(*[F.lit(c) for c in columns])
    all_columns = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    fences = all_columns.join(fences, "column_name", "left")
    # The fences are one row per column, so broadcasting them is bounded by the
    # number of columns; the counts are then a single pass over the rows.
    long = _unpivot_numeric(df, columns)
    flagged = long.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name", "left")
    outside = flagged.groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outlier_count"),
        F.count(F.lit(1)).alias("_all_rows"),
    )
    count = F.coalesce(F.col("outlier_count"), F.lit(0)).cast("bigint")
    return fences.join(outside, "column_name", "left").select(
        "column_name", "q1", "q3", "iqr", "lower", "upper", count.alias("outlier_count"),
        F.try_divide(count.cast("double"), F.col("_all_rows").cast("double")).alias("outlier_rate"),
    )


def _unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("_u")
    ).select("_u.column_name", "_u.value")


def flag_and_cap_columns(value, lower, upper, name: str):
    """``<name>_outlier_flag`` (outside [lower, upper], false for null) and
    ``<name>_capped`` (clipped to [max(lower, 0), upper]; bounds swap when upper is
    below that floor; null for null)."""
    v = value.cast("double")
    lo = F.greatest(lower, F.lit(0.0))
    a = F.least(lo, upper)
    b = F.greatest(lo, upper)
    flag = F.coalesce((v < lower) | (v > upper), F.lit(False))
    capped = F.when(v.isNotNull(), F.least(F.greatest(v, a), b))
    return [flag.alias(f"{name}_outlier_flag"), capped.alias(f"{name}_capped")]


def flag_and_cap(df: DataFrame, fences: DataFrame, columns: Sequence[str] = ("sales", "shipping_days")) -> DataFrame:
    """Append ``<c>_outlier_flag`` and ``<c>_capped`` for each column, keeping every
    row and the original values.  ``fences`` is the output of :func:`iqr_fences`;
    it is pivoted into a single row and cross-joined (broadcast, one row)."""
    one_row = fences.groupBy().agg(*[
        agg
        for c in columns
        for agg in (
            F.max(F.when(F.col("column_name") == c, F.col("lower"))).alias(f"_{c}_lower"),
            F.max(F.when(F.col("column_name") == c, F.col("upper"))).alias(f"_{c}_upper"),
        )
    ])
    joined = df.crossJoin(F.broadcast(one_row))
    extra = []
    for c in columns:
        extra += flag_and_cap_columns(F.col(c), F.col(f"_{c}_lower"), F.col(f"_{c}_upper"), c)
    return joined.select(*[F.col(c) for c in df.columns], *extra)

