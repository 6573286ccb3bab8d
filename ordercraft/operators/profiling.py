"""Profiling operators: column profile, summary statistics, missing values.

Every operator makes one pass of aggregates over the table and reshapes the single
result row (or the small per-column result) into one row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.operators.quantiles import exact_quantiles


def _columns_frame(spark, names: Sequence[str]) -> DataFrame:
    """A small frame listing column names with their 1-based position."""
    arr = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name")) for i, c in enumerate(names)])
    return spark.range(1).select(F.explode(arr).alias("_c")).select("_c.position", "_c.column_name")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type name, non-null count, and the table's
    row count.  Empty or blank text counts as non-null."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)]
    )
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).cast("int").alias("position"), F.lit(c).alias("column_name"),
            F.lit(t).alias("data_type"), F.col(f"_nn_{i}").cast("bigint").alias("non_null_count"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ])
    return counts.select(F.explode(entries).alias("_e"), "_rows").select(
        "_e.position", "_e.column_name", "_e.data_type", "_e.non_null_count", F.col("_rows").cast("bigint").alias("row_count")
    )


def _unpivot(df: DataFrame, columns: Sequence[str], cast: str) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in columns
    ])).alias("_u")).select("_u.column_name", "_u.value")


DESCRIBE_PROBABILITIES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample std (null below 2 values), min,
    linearly interpolated quartiles and max, all as doubles; an all-null column gives
    count 0 and nulls.  The columns are unpivoted so one pass of moments and one
    exact-quantile job serve them all."""
    if columns is None:
        numeric = ("tinyint", "smallint", "int", "bigint", "float", "double")
        columns = [c for c, t in df.dtypes if t in numeric or t.startswith("decimal")]
    long = _unpivot(df, columns, "double")
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(long, "value", DESCRIBE_PROBABILITIES, by=["column_name"]).drop("n")
    names = _columns_frame(df.sparkSession, columns)
    out = names.join(moments, "column_name", "left").join(quartiles, "column_name", "left")
    return out.orderBy("position").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        *[F.col(c).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "median", "q75", "max")],
    )


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: non-null count, distinct non-null values (exact comparison),
    the most frequent value (ties: smallest in code-point order) and its count.

    Counting (column, value) pairs is combined map-side before the shuffle, so a
    value repeated on a third of the rows costs one row per task."""
    if columns is None:
        columns = [c for c, t in df.dtypes if t == "string"]
    pairs = _unpivot(df, columns, "string").where(F.col("value").isNotNull())
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = counted.groupBy("column_name").agg(
        F.sum("_n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("_n")).alias("n"), F.col("value").alias("v"))).alias("top"),
        F.max("_n").alias("freq"),
    )
    names = _columns_frame(df.sparkSession, columns)
    return names.join(per_column, "column_name", "left").orderBy("position").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        "top", F.col("freq").cast("bigint").alias("freq"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and percent (2 places) per column with at least one null, largest first."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m_{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m_{i}").cast("bigint").alias("missing_count"))
        for i, c in enumerate(df.columns)
    ])
    long = counts.select(F.explode(entries).alias("_e"), "_rows").select("_e.column_name", "_e.missing_count", "_rows")
    return long.where(F.col("missing_count") > 0).select(
        "column_name", "missing_count",
        F.round(F.col("missing_count") * F.lit(100.0) / F.col("_rows"), 2).alias("missing_pct"),
    ).orderBy(F.col("missing_count").desc(), "column_name")


def missingness_map(df: DataFrame, width: int = 10000, id_col: str = "row_id") -> DataFrame:
    """Null counts per (band of ``width`` consecutive ids, column), only where above
    zero.  Width 1 lists every null cell by id."""
    band = F.floor(F.col(id_col) / F.lit(width)).cast("bigint").alias("band")
    cols = [c for c in df.columns if c != id_col] if id_col in df.columns else list(df.columns)
    if id_col in df.columns:
        cols = [id_col] + cols
    per_band = df.groupBy(band).agg(*[F.count_if(F.col(c).isNull()).alias(f"_m_{i}") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m_{i}").cast("bigint").alias("missing_count"))
        for i, c in enumerate(cols)
    ])
    long = per_band.select("band", F.explode(entries).alias("_e")).select("band", "_e.column_name", "_e.missing_count")
    return long.where(F.col("missing_count") > 0)
