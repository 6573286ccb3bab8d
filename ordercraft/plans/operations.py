"""Reports for those who run the shop and its data: the shipping backlog, ids whose lines
disagree, and how deliveries changed figures already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.money import money
from ordercraft.functions.parse import parse_day_first_date, parse_decimal_text
from ordercraft.plans.clean import CLEANED_FACT_CTE, SALES_TRIMMED_SQL, date_sql

#: Attributes of the two dimensions, by id column.
ATTRIBUTES = {"customer_id": ("customer_name", "segment"), "product_id": ("category", "sub_category", "product_name")}


def shipping_backlog(fact: DataFrame) -> DataFrame:
    """Per region and day on which a line was ordered or shipped: how many, and the lines,
    orders and sales waiting on that day.  A line waits from its order date to the day before
    its ship date.

    Lines are summed per region and day first, so the running totals see one row a day.  An
    order waits while any of its lines does: its stretches are merged before they count."""
    lines = fact.where("order_date < ship_date")
    days = []
    for day, ordered in (("order_date", 1), ("ship_date", 0)):
        sign = 2 * ordered - 1
        days.append(lines.groupBy("region", F.col(day).alias("day")).agg(
            F.sum(F.lit(ordered)).alias("ordered"), F.sum(F.lit(1 - ordered)).alias("shipped"),
            F.sum(F.col("sales") * sign).alias("sales"), (F.count("sales") * sign).alias("priced"), F.lit(0).cast("bigint").alias("orders"),
        ))
    stretches = lines.where("order_id IS NOT NULL").select("region", "order_id", "order_date", "ship_date").distinct()
    earlier = Window.partitionBy("region", "order_id").orderBy("order_date", "ship_date")
    reached = F.max("ship_date").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("order_date") > reached, F.lit(True)).cast("int")
    merged = stretches.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(earlier))
    merged = merged.groupBy("region", "order_id", "stretch").agg(F.min("order_date").alias("from"), F.max("ship_date").alias("to"))
    change = F.explode(F.array(F.struct(F.col("from").alias("day"), F.lit(1).alias("n")), F.struct(F.col("to").alias("day"), F.lit(-1).alias("n")))).alias("change")
    orders = merged.select("region", change).groupBy("region", "change.day").agg(F.sum("change.n").alias("orders"))
    nothing = [F.lit(0).cast(kind).alias(c) for c, kind in days[0].dtypes if c in ("ordered", "shipped", "sales", "priced")]
    changes = days[0].unionByName(days[1]).unionByName(orders.select("region", "day", *nothing, "orders"))
    changes = changes.groupBy("region", "day").agg(*[F.sum(c).alias(c) for c in ("ordered", "shipped", "sales", "priced", "orders")])
    so_far = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "region", "day", F.col("ordered").alias("ordered_lines"), F.col("shipped").alias("shipped_lines"),
        F.sum(F.col("ordered") - F.col("shipped")).over(so_far).alias("waiting_lines"), F.sum("orders").over(so_far).alias("waiting_orders"),
        F.when(F.sum("priced").over(so_far) > 0, money(F.sum("sales").over(so_far))).alias("waiting_sales"),
    )


SHIPPING_BACKLOG_SQL = CLEANED_FACT_CTE + """,
l AS (SELECT * FROM f WHERE order_date < ship_date),
d AS (SELECT region, order_date AS day FROM l UNION SELECT region, ship_date FROM l)
SELECT d.region, d.day, count_if(l.order_date = d.day) AS ordered_lines, count_if(l.ship_date = d.day) AS shipped_lines,
       count_if(d.day < l.ship_date) AS waiting_lines, count(DISTINCT l.order_id) FILTER (WHERE d.day < l.ship_date) AS waiting_orders,
       CAST(round(sum(l.sales) FILTER (WHERE d.day < l.ship_date), 2) AS DECIMAL(38,2)) AS waiting_sales
FROM d JOIN l ON l.region IS NOT DISTINCT FROM d.region AND l.order_date <= d.day AND l.ship_date >= d.day GROUP BY d.region, d.day"""


def dimension_conflicts(fact: DataFrame) -> DataFrame:
    """Every value of an attribute for which the lines of a customer or product id have more
    than one, with its lines and sales, and whether the dimension holds it.

    Lines are added up per id and value first, so the window over an id sees its different
    values, however many lines it has."""
    checked = F.array(*[
        F.struct(F.lit(key).alias("id_column"), F.col(key).alias("id"), F.lit(c).alias("attribute"), F.col(c).alias("value"))
        for key, columns in ATTRIBUTES.items() for c in columns
    ])
    values = fact.select("row_id", "sales", F.inline(checked)).where("id IS NOT NULL").groupBy("id_column", "id", "attribute", "value").agg(
        F.count(F.lit(1)).alias("line_count"), money(F.sum("sales")).alias("total_sales"), F.min("row_id").alias("first")
    )
    one = Window.partitionBy("id_column", "id", "attribute")
    # The dimensions take an id's first line, also if it has no value there.
    found = values.withColumns({"values": F.count("value").over(one), "in_dimension": F.col("first") == F.min("first").over(one)})
    return found.where("values > 1 AND value IS NOT NULL").select("id_column", "id", "attribute", "value", "line_count", "total_sales", "in_dimension")


DIMENSION_CONFLICTS_SQL = CLEANED_FACT_CTE + ", v AS (" + " UNION ALL ".join(
    f"SELECT '{key}' AS id_column, {key} AS id, '{c}' AS attribute, {c} AS value, sales, row_id FROM f WHERE {key} IS NOT NULL"
    for key, columns in ATTRIBUTES.items() for c in columns
) + """),
held AS (SELECT id_column, id, attribute, arg_min(struct_pack(v := value), row_id).v AS held, count(DISTINCT value) AS n FROM v GROUP BY ALL)
SELECT id_column, id, attribute, value, count(*) AS line_count, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales,
       any_value(coalesce(value = held, false)) AS in_dimension
FROM v JOIN held USING (id_column, id, attribute) WHERE n > 1 AND value IS NOT NULL GROUP BY id_column, id, attribute, value"""


def _figures(order_date: str, sales: str) -> Column:
    """What a version of a line adds to its order month; null without a valid date."""
    month = F.date_format(parse_day_first_date(order_date), "yyyy-MM")
    return F.when(month.isNotNull(), F.struct(month.alias("year_month"), parse_decimal_text(sales).alias("sales")))


def sales_restatements(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Per delivery month and order month: the order month's lines and sales before and after
    the deliveries of that month, where they changed them.

    Only the last version that a line has in each delivery month counts.  It takes away what
    the version before it had added and adds its own figures; these changes are summed per
    month, and running totals begin with the base lines."""
    delivered = F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds("delivered_at") / 86400).cast("int")), "yyyy-MM")
    last = updates.groupBy("row_id", delivered.alias("delivery_month")).agg(
        F.max_by(F.struct("order_date", "sales"), F.struct("delivered_at", "batch_id")).alias("line")
    ).select("row_id", "delivery_month", F.struct(_figures("line.order_date", "line.sales").alias("f")).alias("new"))
    known = base.select("row_id", F.struct(_figures("order_date", "sales").alias("f")).alias("original"))
    before = F.lag("new").over(Window.partitionBy("row_id").orderBy("delivery_month"))
    versions = last.withColumn("before", before).join(known, "row_id", "left")
    old, new = F.coalesce("before", "original")["f"], F.col("new.f")
    changes = versions.select("delivery_month", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), new["year_month"].alias("year_month"), new["sales"].alias("sales")),
        F.struct(F.lit(-1).alias("sign"), old["year_month"].alias("year_month"), old["sales"].alias("sales")),
    ))).unionByName(known.select(F.lit("").alias("delivery_month"), F.lit(1).alias("sign"), "original.f.year_month", "original.f.sales"))
    changes = changes.where("year_month IS NOT NULL").groupBy("year_month", "delivery_month").agg(
        F.sum("sign").alias("lines"), F.sum(F.col("sales") * F.col("sign")).alias("sales"), F.sum(F.when(F.col("sales").isNotNull(), F.col("sign"))).alias("priced")
    )
    month = Window.partitionBy("year_month").orderBy("delivery_month")

    def totals(suffix: str, last_row: int) -> list[Column]:
        upto = month.rowsBetween(Window.unboundedPreceding, last_row)
        sales = F.when(F.sum("priced").over(upto) > 0, money(F.sum("sales").over(upto)))
        return [F.coalesce(F.sum("lines").over(upto), F.lit(0)).alias(f"lines_{suffix}"), sales.alias(f"sales_{suffix}")]

    found = changes.select("delivery_month", "year_month", *totals("before", -1), *totals("after", 0))
    changed = (F.col("lines_before") != F.col("lines_after")) | ~F.col("sales_before").eqNullSafe(F.col("sales_after"))
    return found.where((F.col("delivery_month") != "") & changed).select("delivery_month", "year_month", "lines_before", "lines_after", "sales_before", "sales_after")


SALES_RESTATEMENTS_SQL = f"""
WITH v AS (
  SELECT row_id, '' AS delivered, 0 AS batch_id, NULL::TIMESTAMP AS delivered_at, order_date, sales FROM order_lines_raw
  UNION ALL
  SELECT DISTINCT row_id, strftime(delivered_at, '%Y-%m'), batch_id, delivered_at, order_date, sales FROM order_line_updates
),
m AS (SELECT DISTINCT delivered FROM v WHERE delivered != ''),
state AS (
  SELECT m.delivered AS delivery_month, side, strftime({date_sql('v.order_date')}, '%Y-%m') AS year_month,
         CASE WHEN regexp_full_match({SALES_TRIMMED_SQL}, '-?[0-9]+(\\.[0-9]{{1,4}})?') THEN TRY_CAST({SALES_TRIMMED_SQL} AS DECIMAL(18,4)) END AS sales
  FROM m CROSS JOIN (VALUES ('before'), ('after')) s(side) JOIN v ON v.delivered < m.delivered OR (side = 'after' AND v.delivered = m.delivered)
  QUALIFY row_number() OVER (PARTITION BY m.delivered, side, row_id ORDER BY delivered_at DESC NULLS LAST, batch_id DESC) = 1
),
t AS (
  SELECT delivery_month, year_month, count_if(side = 'before') AS lines_before, count_if(side = 'after') AS lines_after,
         CAST(round(sum(sales) FILTER (WHERE side = 'before'), 2) AS DECIMAL(38,2)) AS sales_before,
         CAST(round(sum(sales) FILTER (WHERE side = 'after'), 2) AS DECIMAL(38,2)) AS sales_after
  FROM state WHERE year_month IS NOT NULL GROUP BY delivery_month, year_month
)
SELECT * FROM t WHERE lines_before != lines_after OR sales_before IS DISTINCT FROM sales_after"""
