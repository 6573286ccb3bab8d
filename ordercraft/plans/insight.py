"""Customer, basket and delivery analyses: retention by first-order month, products
bought together, precomputed dashboard figures and late corrections."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.money import money
from ordercraft.functions.parse import parse_day_first_date
from ordercraft.plans.clean import CLEANED_FACT_CTE, date_sql

CUBE_FILTERS = ("year_month", "region", "category", "segment")
#: Lines that one task repeats for every choice of these filters.
CUBE_LINES = 60_000


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per first-order month and months since: how many of its customers buy again, as
    a number and in percent, and what they spend.

    Lines are added up per customer and month first, so the window over a customer
    sees one row per month."""
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    bought = fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id", month.alias("month")).agg(F.sum("sales").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = bought.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("sales")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    name = F.date_format(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)), "yyyy-MM")
    return months.withColumn("cohort_size", size).select(
        name.alias("cohort_month"), "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_pct"), money("sales").alias("total_sales"),
    )


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share orders: orders with both, with each, and the lift
    over chance.  Pairs arise inside single orders only."""
    baskets = fact.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    left, right = baskets.toDF("order_id", "product_a"), baskets.toDF("order_id", "product_b")
    pairs = left.join(right, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id").alias("total"))
    found = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("pair_orders").cast("double") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.crossJoin(F.broadcast(total)).select("product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift"))


def _for_every_choice(rows: DataFrame) -> DataFrame:
    """Each row once for every choice of filters that are set: ``filters`` names them, and
    the columns of the open ones are null."""
    choices = [c for n in range(len(CUBE_FILTERS) + 1) for c in itertools.combinations(CUBE_FILTERS, n)]
    copies = F.array(*[
        F.struct(F.lit(",".join(c)).alias("filters"), *[(F.col(f) if f in c else F.lit(None).cast("string")).alias(f) for f in CUBE_FILTERS])
        for c in choices
    ])
    others = [c for c in rows.columns if c not in CUBE_FILTERS]
    return rows.select(*others, F.explode(copies).alias("choice")).select("choice.*", *others)


def _different(lines: DataFrame, key: str, tasks: int) -> DataFrame:
    """How many different values of ``key`` each choice of filters finds.  All lines of a
    value are in one task, which tells its choices apart; only counts leave it."""
    own = lines.where(F.col(key).isNotNull()).select(key, *CUBE_FILTERS).repartition(tasks, key).distinct()
    return _for_every_choice(own).distinct().groupBy("filters", *CUBE_FILTERS).agg(F.count(F.lit(1)).alias(key))


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Sales, lines, orders and customers for every choice of the filters month, region,
    category and segment, subtotals and grand total included.  ``filters`` names the
    filters that are set, which tells a null value from an open filter."""
    lines = fact.withColumnRenamed("order_year_month", "year_month")
    tasks = max(fact.count() // CUBE_LINES + 1, fact.sparkSession.sparkContext.defaultParallelism)
    sales = _for_every_choice(lines.groupBy(*CUBE_FILTERS).agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines")))
    figures = sales
    for key in ("order_id", "customer_id"):
        figures = figures.unionByName(_different(lines, key, tasks), allowMissingColumns=True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return figures.groupBy("filters", *CUBE_FILTERS).agg(
        money(F.sum("sales")).alias("total_sales"), count("lines").alias("line_count"),
        count("order_id").alias("order_count"), count("customer_id").alias("customer_count"),
    )


def _utc_date(at: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def late_lines(updates: DataFrame, base: DataFrame, min_days: int = 90) -> DataFrame:
    """Update lines delivered more than ``min_days`` days after their order date, per
    delivery month: their number, how many are new, and the order months they changed,
    those of the versions they replace included."""
    lines = updates.select("batch_id", "row_id", "delivered_at", parse_day_first_date("order_date").alias("ordered"))
    lines = lines.dropDuplicates(["batch_id", "row_id"])
    before = F.lag(F.struct("ordered")).over(Window.partitionBy("row_id").orderBy("delivered_at", "batch_id"))
    late = lines.withColumn("before", before).withColumn("delivered", _utc_date("delivered_at")).where(F.date_diff("delivered", "ordered") > min_days)
    known = base.select("row_id", F.struct(parse_day_first_date("order_date").alias("ordered")).alias("original"))
    replaced = F.coalesce("before", "original")
    found = late.join(known, "row_id", "left").select(
        F.date_format("delivered", "yyyy-MM").alias("delivery_month"), replaced.isNull().alias("new"),
        F.date_format("ordered", "yyyy-MM").alias("month"), F.date_format(replaced["ordered"], "yyyy-MM").alias("old_month"),
    )
    return found.groupBy("delivery_month").agg(
        F.count(F.lit(1)).alias("late_lines"), F.count_if("new").alias("new_lines"),
        F.array_sort(F.array_union(F.collect_set("month"), F.collect_set("old_month"))).alias("changed_months"),
    )


# Reference SQL (DuckDB) over the raw tables.
CUSTOMER_RETENTION_SQL = CLEANED_FACT_CTE + """,
l AS (SELECT customer_id, date_trunc('month', order_date) AS m, sales FROM f WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS first FROM l GROUP BY 1),
s AS (SELECT first, count(*) AS n FROM c GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(date_diff('month', first, m) AS INTEGER) AS months_since, any_value(n) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(n) * 100 AS retention_pct,
       CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
FROM l JOIN c USING (customer_id) JOIN s USING (first) GROUP BY first, m"""

PRODUCTS_BOUGHT_TOGETHER_SQL = CLEANED_FACT_CTE + """,
b AS (SELECT DISTINCT order_id, product_id FROM f WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders, any_value(nx.n) AS orders_a, any_value(ny.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id GROUP BY 1, 2"""

DASHBOARD_CUBE_SQL = CLEANED_FACT_CTE + """
SELECT concat_ws(',', CASE WHEN grouping(order_year_month) = 0 THEN 'year_month' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(segment) = 0 THEN 'segment' END) AS filters,
       order_year_month AS year_month, region, category, segment, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM f GROUP BY CUBE (order_year_month, region, category, segment)"""

LATE_LINES_SQL = f"""
WITH u AS (SELECT DISTINCT ON (batch_id, row_id) batch_id, row_id, delivered_at, {date_sql('order_date')} AS d FROM order_line_updates),
v AS (SELECT row_id, -1 AS k, NULL AS delivered_at, {date_sql('order_date')} AS d FROM order_lines_raw
      UNION ALL SELECT row_id, row_number() OVER (ORDER BY delivered_at, batch_id), delivered_at, d FROM u),
w AS (SELECT *, lag(k) OVER p AS old_k, lag(d) OVER p AS old_d FROM v WINDOW p AS (PARTITION BY row_id ORDER BY k)),
late AS (SELECT *, strftime(delivered_at, '%Y-%m') AS dm FROM w WHERE k > 0 AND date_diff('day', d, CAST(delivered_at AS DATE)) > 90)
SELECT dm AS delivery_month, count(*) AS late_lines, count_if(old_k IS NULL) AS new_lines,
       (SELECT list(DISTINCT m ORDER BY m) FROM (SELECT strftime(unnest([x.d, x.old_d]), '%Y-%m') AS m FROM late x WHERE x.dm = late.dm) WHERE m IS NOT NULL) AS changed_months
FROM late GROUP BY dm"""
