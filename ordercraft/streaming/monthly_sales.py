"""Monthly sales kept current while update batches stream in.

The updates are read with Structured Streaming; each micro-batch is folded into
three small state tables by ``foreachBatch``:

* ``latest`` - the latest version of every updated ``row_id`` seen so far, with the
  month and parsed sales it contributes, partitioned by blocks of row ids; an epoch
  rewrites only the blocks it touches;
* ``monthly`` - line count, parsed sales and their unrounded sum per month over the current lines;
* ``commits`` - the epochs already folded in, with the blocks each rewrote; a
  block's current state is the one written by its last committed epoch.

The base lines' contributions are staged once, partitioned by blocks of row ids;
a micro-batch reads only the blocks its row ids fall in.

For each micro-batch only the touched row ids are looked up: a row's previous
contribution (its earlier update, or its base line) is subtracted from its month
and the new one added, so months changed by late rows are updated without
rescanning the base.  Epochs already in ``commits`` are skipped, which together with
the stream checkpoint makes a restart neither lose nor repeat a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.money import money
from ordercraft.functions.parse import parse_day_first_date, parse_decimal_text
from ordercraft.plans.clean import SALES_TRIMMED_SQL, date_sql
from ordercraft.plans.incremental import CURRENT_LINES_CTE, version_key
from ordercraft.schema import UPDATES_SCHEMA
from ordercraft.session import checkpoint_root

MONTHLY_SCHEMA = "year_month string, line_count bigint, sales_count bigint, sales decimal(38,4)"
BASE_SCHEMA = "row_id bigint, year_month string, sales decimal(18,4), block bigint"
# Row ids per partition of the staged base contributions.
ROW_ID_BLOCK = 1 << 20
LATEST_SCHEMA = "row_id bigint, delivered_at timestamp, batch_id bigint, year_month string, sales decimal(18,4)"


def contributions(lines: DataFrame) -> DataFrame:
    """row_id, month (``YYYY-MM`` of the day-first order date, null if invalid) and
    parsed sales of raw lines."""
    return lines.select(
        "row_id",
        F.date_format(parse_day_first_date("order_date"), "yyyy-MM").alias("year_month"),
        parse_decimal_text("sales").alias("sales"),
    )


def monthly_totals(contrib: DataFrame) -> DataFrame:
    return contrib.where(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("line_count"), F.count("sales").alias("sales_count"), F.sum("sales").cast("decimal(38,4)").alias("sales")
    )


@dataclass
class MonthlySalesState:
    spark: SparkSession
    root: str

    def _path(self, name: str, epoch: int | None = None) -> str:
        return f"{self.root}/{name}" if epoch is None else f"{self.root}/{name}/e={epoch}"

    def commits(self) -> DataFrame:
        return self.spark.read.schema("epoch bigint, block bigint").parquet(self._path("commits"))

    def last_epoch(self) -> int | None:
        try:
            return self.commits().agg(F.max("epoch").alias("e")).collect()[0].e
        except AnalysisException:
            return None

    def read(self, name: str, schema: str, epoch: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name, epoch))

    def write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(self._path(name, epoch))

    def latest_of_blocks(self, blocks: list[int]) -> DataFrame:
        """The latest-version rows of the given row-id blocks, each read from the last
        committed epoch that rewrote it."""
        empty = self.spark.createDataFrame([], LATEST_SCHEMA)
        if not blocks:
            return empty
        versions = (
            self.commits().where(F.col("block").isin(blocks)).groupBy("block").agg(F.max("epoch").alias("epoch")).collect()
        )
        paths = [f"{self._path('latest', r.epoch)}/block={r.block}" for r in versions]
        return self.spark.read.schema(LATEST_SCHEMA).parquet(*paths) if paths else empty

    def write_latest(self, df: DataFrame, epoch: int) -> None:
        with_block = df.withColumn("block", F.floor(F.col("row_id") / F.lit(ROW_ID_BLOCK)).cast("bigint"))
        with_block.write.mode("overwrite").partitionBy("block").parquet(self._path("latest", epoch))

    def base_path(self) -> str:
        return f"{self.root}/base_contributions"

    def base_contributions(self) -> DataFrame:
        return self.spark.read.schema(BASE_SCHEMA).parquet(self.base_path())

    def commit(self, epoch: int, blocks: list[int]) -> None:
        """Record the epoch and the blocks it rewrote, in one write."""
        rows = [(epoch, b) for b in blocks] or [(epoch, None)]
        self.spark.createDataFrame(rows, "epoch bigint, block bigint").coalesce(1).write.mode("append").parquet(
            self._path("commits")
        )


def initialise(state: MonthlySalesState, base: DataFrame) -> None:
    """Epoch -1: monthly totals of the base lines, no updates yet, and the base
    contributions staged by row-id block."""
    if state.last_epoch() is not None:
        return
    contrib = contributions(base).withColumn("block", F.floor(F.col("row_id") / F.lit(ROW_ID_BLOCK)).cast("bigint"))
    contrib.write.mode("overwrite").partitionBy("block").parquet(state.base_path())
    state.write(monthly_totals(state.base_contributions()), "monthly", -1)
    state.commit(-1, [])


def fold_batch(state: MonthlySalesState, batch: DataFrame, epoch: int) -> None:
    """Fold one micro-batch of update rows into the state (no-op for a committed epoch)."""
    last = state.last_epoch()
    if last is not None and epoch <= last:
        return
    spark = state.spark
    prev_monthly = state.read("monthly", MONTHLY_SCHEMA, last)

    incoming = batch.groupBy("row_id").agg(F.max_by(F.struct("delivered_at", "batch_id", "order_date", "sales"), version_key()).alias("_v"))
    incoming = incoming.select(
        "row_id", "_v.delivered_at", "_v.batch_id",
        F.date_format(parse_day_first_date("_v.order_date"), "yyyy-MM").alias("year_month"),
        parse_decimal_text("_v.sales").alias("sales"),
    )
    # Previous state of the touched rows: an earlier update, else the base line.
    touched = incoming.select("row_id", F.floor(F.col("row_id") / F.lit(ROW_ID_BLOCK)).cast("bigint").alias("block"))
    # Only the row-id blocks this batch touches are read and rewritten (a short list
    # of block numbers).
    blocks = [r.block for r in touched.select("block").distinct().collect()]
    prev_latest = state.latest_of_blocks(blocks)
    earlier = prev_latest.join(touched.select("row_id"), "row_id", "left_semi")
    base_rows = state.base_contributions().where(F.col("block").isin(blocks))
    base_touched = base_rows.join(touched, ["block", "row_id"], "left_semi").select("row_id", "year_month", "sales").join(
        earlier.select("row_id"), "row_id", "left_anti"
    )
    before = earlier.select("row_id", F.struct("delivered_at", "batch_id").alias("_ver"), "year_month", "sales").unionByName(
        base_touched.select("row_id", F.lit(None).cast("struct<delivered_at:timestamp,batch_id:bigint>").alias("_ver"), "year_month", "sales")
    )
    cmp = incoming.alias("n").join(before.alias("o"), "row_id", "left")
    newer = F.col("o._ver").isNull() | (
        F.struct(F.col("n.delivered_at"), F.col("n.batch_id")) > F.struct(F.col("o._ver.delivered_at"), F.col("o._ver.batch_id"))
    )
    changed = cmp.where(newer | F.col("o.row_id").isNull())
    minus = changed.where(F.col("o.year_month").isNotNull()).select(
        F.col("o.year_month").alias("year_month"), F.lit(-1).alias("dn"), (-F.col("o.sales").isNotNull().cast("int")).alias("dp"), (-F.col("o.sales")).alias("ds")
    )
    plus = changed.where(F.col("n.year_month").isNotNull()).select(
        F.col("n.year_month").alias("year_month"), F.lit(1).alias("dn"), F.col("n.sales").isNotNull().cast("int").alias("dp"), F.col("n.sales").alias("ds")
    )
    deltas = minus.unionByName(plus).groupBy("year_month").agg(
        F.sum("dn").alias("dn"), F.sum("dp").alias("dp"), F.sum("ds").alias("ds")
    )
    monthly = prev_monthly.join(deltas, "year_month", "full_outer").select(
        "year_month",
        (F.coalesce(F.col("line_count"), F.lit(0)) + F.coalesce(F.col("dn"), F.lit(0))).cast("bigint").alias("line_count"),
        (F.coalesce(F.col("sales_count"), F.lit(0)) + F.coalesce(F.col("dp"), F.lit(0))).cast("bigint").alias("sales_count"),
        (F.coalesce(F.col("sales"), F.lit(0)) + F.coalesce(F.col("ds"), F.lit(0))).cast("decimal(38,4)").alias("sales"),
    ).where(F.col("line_count") > 0)
    new_rows = changed.select("row_id", F.col("n.delivered_at").alias("delivered_at"), F.col("n.batch_id").alias("batch_id"),
                              F.col("n.year_month").alias("year_month"), F.col("n.sales").alias("sales"))
    latest = prev_latest.join(new_rows.select("row_id"), "row_id", "left_anti").unionByName(new_rows)
    checkpoint_root(spark)
    state.write(monthly.checkpoint(eager=True), "monthly", epoch)
    state.write_latest(latest.checkpoint(eager=True), epoch)
    state.commit(epoch, blocks)


def run_monthly_sales_stream(
    spark: SparkSession,
    base: DataFrame,
    updates_path: str,
    state_root: str,
    updates_base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the update files at ``updates_path`` (a folder or glob) through the
    monthly state until all available data is processed, then return the monthly
    result: year_month, line_count and total_sales in cents (null if no sales parse).
    Progress lives in ``state_root`` (stream checkpoint and state tables), so a rerun
    continues where the last one stopped."""
    state = MonthlySalesState(spark, state_root)
    initialise(state, base)
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if updates_base_path:
        reader = reader.option("basePath", updates_base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = reader.parquet(updates_path).select(*[f.name for f in UPDATES_SCHEMA.fields])
    query = (
        updates.writeStream.foreachBatch(lambda df, epoch: fold_batch(state, df, epoch))
        .option("checkpointLocation", f"{state_root}/stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = state.last_epoch()
    monthly = state.read("monthly", MONTHLY_SCHEMA, last)
    return monthly.select("year_month", "line_count", money(F.when(F.col("sales_count") > 0, F.col("sales"))).alias("total_sales")).orderBy("year_month")


# Reference SQL (DuckDB) of the final monthly result over the tables.
MONTHLY_SALES_SQL = "WITH " + CURRENT_LINES_CTE + f"""
parsed AS (SELECT {date_sql('order_date')} AS od,
                  CASE WHEN regexp_full_match({SALES_TRIMMED_SQL}, '-?[0-9]+(\\.[0-9]{{1,4}})?')
                       THEN TRY_CAST({SALES_TRIMMED_SQL} AS DECIMAL(18,4)) END AS s
           FROM cur)
SELECT strftime(od, '%Y-%m') AS year_month, count(*) AS line_count, CAST(round(sum(s), 2) AS DECIMAL(38,2)) AS total_sales
FROM parsed WHERE od IS NOT NULL GROUP BY 1"""
