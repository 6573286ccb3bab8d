"""Sources, sinks and jobs: CSV text parsing, the CSV sink, the warehouse and its
bootstrap, incremental refresh and the monthly-sales stream."""

import datetime as dt
import os
import shutil
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordercraft.plans import jobs
from ordercraft.plans.clean import clean_order_lines
from ordercraft.schema import  RAW_COLUMNS, UPDATES_SCHEMA
from ordercraft.sources.tables import read_order_lines_raw
from ordercraft.streaming.monthly_sales import run_monthly_sales_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


# ---------------------------------------------------------------- CSV text


# ---------------------------------------------------------------- CSV sink

def test_csv_sink_round_trips_odd_text(spark, small_folder, scratch):
    fact = clean_order_lines(read_order_lines_raw(spark, small_folder))
    # Made-up odd text for the test: commas, quotes, edge spaces, accents, empty text.
    odd = fact.limit(4).withColumn(
        "product_name",
        F.element_at(F.array(F.lit('a, "b"'), F.lit("  edge  "), F.lit("Çà ü ñ"), F.lit("")), (F.col("row_id") % 4 + 1).cast("int")),
    )
    sample = fact.unionByName(odd.withColumn("row_id", F.col("row_id") + 10**9))
    path = os.path.join(scratch, "export")
    back = jobs.csv_export(sample, path)
    assert _rows(back) == _rows(sample)
    again = jobs.csv_export(sample, path)
    assert again.count() == sample.count()


# ---------------------------------------------------------------- warehouse


# ---------------------------------------------------------------- incremental refresh


# ---------------------------------------------------------------- streaming

def _update_row(batch, at, row_id, order_date, sales):
    values = {c: None for c in RAW_COLUMNS}
    values.update(row_id=row_id, order_id=f"O-{row_id}", order_date=order_date, sales=sales)
    return (batch, at, *[values[c] for c in RAW_COLUMNS])


def test_stream_counts_each_line_once_at_its_latest_version(spark, scratch):
    base = spark.createDataFrame(
        [(1, "O-1", "05/01/2018", "10.00"), (2, "O-2", "20/01/2018", "5.00"), (3, "O-3", "bad", "1.00")],
        "row_id bigint, order_id string, order_date string, sales string",
    ).select("row_id", "order_id", "order_date", *[F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS[4:-1]], "sales")
    updates_dir = os.path.join(scratch, "updates")
    t1, t2, t3 = (dt.datetime(2019, 1, d) for d in (1, 2, 3))
    # Batch 1 moves line 1 to February and adds line 4; its rows are sent twice.
    far = 3_000_000  # a row id in another block of the stream state
    b1 = [_update_row(1, t1, 1, "05/02/2018", "12.00"), _update_row(1, t1, 4, "07/01/2018", "3.00"),
          _update_row(1, t1, far, "07/01/2018", "2.00")] * 2
    spark.createDataFrame(b1, UPDATES_SCHEMA).coalesce(1).write.parquet(os.path.join(updates_dir, "b1"))
    state = os.path.join(scratch, "state")
    first = {r.year_month: (r.line_count, r.total_sales) for r in run_monthly_sales_stream(spark, base, os.path.join(updates_dir, "*"), state).collect()}
    assert first == {"2018-01": (3, Decimal("10.00")), "2018-02": (1, Decimal("12.00"))}
    # A later run picks up only the new batch: a late line and an older re-sent version.
    b2 = [_update_row(2, t2, 5, "09/03/2016", "7.00"), _update_row(0, t1 - dt.timedelta(days=1), 1, "05/01/2018", "99.00"),
          _update_row(2, t2, far, "07/02/2018", "2.50")]
    spark.createDataFrame(b2, UPDATES_SCHEMA).coalesce(1).write.parquet(os.path.join(updates_dir, "b2"))
    second = {r.year_month: (r.line_count, r.total_sales) for r in run_monthly_sales_stream(spark, base, os.path.join(updates_dir, "*"), state).collect()}
    assert second == {"2016-03": (1, Decimal("7.00")), "2018-01": (2, Decimal("8.00")), "2018-02": (2, Decimal("14.50"))}
    again = {r.year_month: (r.line_count, r.total_sales) for r in run_monthly_sales_stream(spark, base, os.path.join(updates_dir, "*"), state).collect()}
    assert again == second
    del t3


def test_stream_folds_one_file_per_trigger_in_delivery_order(spark, scratch):
    base = spark.createDataFrame([(1, "05/01/2018", "10.00")], "row_id bigint, order_date string, sales string").select(
        "row_id", F.lit("O-1").alias("order_id"), "order_date",
        *[F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS[3:-1]], "sales",
    ).select(*RAW_COLUMNS)
    updates_dir = os.path.join(scratch, "updates")
    deliveries = [
        [_update_row(1, dt.datetime(2019, 1, 1), 1, "05/01/2018", "11.00")],
        [_update_row(2, dt.datetime(2019, 1, 2), 1, "05/03/2018", "12.00"), _update_row(2, dt.datetime(2019, 1, 2), 2, "x", "1")],
        [_update_row(3, dt.datetime(2019, 1, 3), 2, "06/03/2018", "4.00")],
    ]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, UPDATES_SCHEMA).coalesce(1).write.parquet(os.path.join(updates_dir, f"b{i}"))
    got = run_monthly_sales_stream(
        spark, base, os.path.join(updates_dir, "*"), os.path.join(scratch, "state"), max_files_per_trigger=1
    )
    assert {r.year_month: (r.line_count, r.total_sales) for r in got.collect()} == {"2018-03": (2, Decimal("16.00"))}


def test_jobs_over_two_inputs_run_at_once(spark, small_folder, odd_folder):
    from concurrent.futures import ThreadPoolExecutor

    from ordercraft import entrypoints as E

    rows = {f: clean_order_lines(read_order_lines_raw(spark, f)).count() for f in (small_folder, odd_folder)}
    tasks = [(fn, f) for f in rows for fn in (E.table_overwrite, E.register_views, E.warehouse_bootstrap, E.parameterized_sql)]
    with ThreadPoolExecutor(len(tasks)) as pool:
        found = list(pool.map(lambda task: task[0](spark, task[1]).collect(), tasks))
    for (fn, folder), got in zip(tasks, found):
        if fn is E.table_overwrite:
            assert len(got) == rows[folder]
        elif fn is E.warehouse_bootstrap:
            assert {r.name: r.row_count for r in got}["order_lines"] == rows[folder]
        else:
            assert got
