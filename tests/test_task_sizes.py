"""No task gets a share of the rows that grows with the table."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ordercraft.operators import cleaning, distributions, quantiles
from ordercraft.plans import explore, insight
from ordercraft.sources.tables import input_id


@pytest.fixture
def no_broadcast(spark):
    """Joins planned as for large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def joins(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_lines_of_one_city_are_deduplicated_by_several_tasks(spark, no_broadcast):
    lines = spark.range(2000).select(F.col("id").alias("row_id"), F.when(F.col("id") >= 0, "Selstead").alias("city"), F.when(F.col("id") >= 0, "Kent").alias("state"), F.when(F.col("id") % 9 > 0, 11400).alias("postal_code"), (F.col("id") % 1500).alias("sales"))
    kept = cleaning.dedup_keep_first(cleaning.impute_group_mode(lines)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.row_id for r in kept) == list(range(1500))
    assert len({r.task for r in kept}) > 1


def test_cube_shuffles_no_copies_of_orders(spark):
    rows = spark.range(600).select(
        F.concat(F.lit("o"), (F.col("id") % 200).cast("string")).alias("order_id"), F.when(F.col("id") % 7 > 0, (F.col("id") % 11).cast("string")).alias("customer_id"),
        F.when(F.col("id") % 5 > 0, F.lit("2017-01")).alias("order_year_month"), F.lit("West").alias("region"), F.when(F.col("id") % 2 > 0, "Technology").alias("category"),
        F.lit("Consumer").alias("segment"), F.lit(1).cast("decimal(18,4)").alias("sales"),
    )
    cube = insight.dashboard_cube(rows)
    assert "Expand" not in joins(cube)
    found = {(r.filters, r.year_month, r.category): (r.line_count, r.order_count, r.customer_count) for r in cube.collect()}
    assert found["", None, None] == (600, 200, 11)
    source = rows.collect()
    odd = [r for r in source if r.order_year_month is None and r.category is None]
    assert found["year_month,category", None, None] == (len(odd), len({r.order_id for r in odd}), len({r.customer_id for r in odd} - {None}))


def test_values_are_not_gathered_by_group(spark):
    values = spark.range(1000).select((F.col("id") % 2).alias("scale"), F.col("id").cast("double").alias("value"))
    box = distributions.box_stats(values, "value", by=["scale"])
    quartiles = quantiles.exact_quantiles(values, "value", {"q": 0.5}, by=["scale"])
    assert "SortMergeJoin" not in joins(box) and {r.n for r in box.collect()} == {500}
    assert sorted(r.q for r in quartiles.collect()) == [499.0, 500.0]


def test_files_without_times_are_known_by_their_rows(spark, tmp_path):
    table = tmp_path / "order_lines_raw.parquet"
    seen = []
    for last in (9, 9, 8):
        spark.range(last).coalesce(1).write.mode("overwrite").parquet(str(table))
        part = next(table.glob("part-*.parquet"))
        shutil.copy2(part, tmp_path / "same-name")
        shutil.rmtree(table)
        shutil.copy2(tmp_path / "same-name", table)
        os.utime(table, (0, 0))
        seen.append(input_id(spark, str(tmp_path), ["order_lines_raw"]))
    assert seen[0] == seen[1] != seen[2]


def test_dimensions_do_not_sort_all_lines(spark):
    lines = spark.range(400).selectExpr("id AS row_id", "IF(id % 9 > 0, id % 9, NULL) AS customer_id", "concat('name ', id % 27) AS customer_name", "IF(id < 9, NULL, 'Consumer') AS segment")
    customers = explore.dim_customers(lines)
    steps = [line for line in joins(customers).splitlines() if "Aggregate" in line]
    assert "HashAggregate" in steps[-1]  # the one that reads the lines
    assert {tuple(r) for r in customers.collect()} == {(k or None, f"name {k}", None) for k in range(9)}
