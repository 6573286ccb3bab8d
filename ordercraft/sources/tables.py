"""Readers of the input tables, each with a declared schema (nothing is inferred)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.schema import CSV_TEXT_SCHEMA, RAW_SCHEMA, UPDATES_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def folder_id(spark: SparkSession, folder: str) -> str:
    """Digest of the folder's full path, the same for every way to write it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(place)
    return hashlib.sha1(full.toString().encode("utf-8")).hexdigest()[:12]


def input_id(spark: SparkSession, folder: str, tables: Sequence[str]) -> str:
    """Digest of the path, size and modification time of every file of the tables, as the
    file system that Spark reads them from lists them; tables that don't exist count as
    empty.  Where files have no time, the table's rows are hashed instead, as a change could
    go unseen."""
    found = []
    for table in tables:
        place = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, table))
        system = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        if system.exists(place):
            files, dated = system.listFiles(place, True), True
            while files.hasNext():
                file = files.next()
                dated = dated and file.getModificationTime() > 0
                found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
            if not dated:
                row = F.xxhash64(F.struct("*")).cast("decimal(20,0)")
                found.append(tuple(map(str, spark.read.parquet(table_path(folder, table)).agg(F.count(F.lit(1)), F.sum(row)).first())))
    return hashlib.sha1(repr(sorted(found, key=str)).encode("utf-8")).hexdigest()


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    # Reading with the declared schema keeps column order and types fixed and lets
    # Parquet prune columns and push filters down.
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


def read_order_lines_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines: ``row_id`` bigint and 17 text columns as exported."""
    return _read(spark, table_path(folder, "order_lines_raw"), RAW_SCHEMA)


def read_order_line_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered batches of new and corrected lines (``batch_id``, ``delivered_at``
    and the 18 raw columns)."""
    return _read(spark, table_path(folder, "order_line_updates"), UPDATES_SCHEMA)


def read_order_csv_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV export files, one row per text line."""
    return _read(spark, table_path(folder, "order_csv_text"), CSV_TEXT_SCHEMA)
