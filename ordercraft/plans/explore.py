"""Exploration queries over the cleaned fact: projections, top lines, samples, the
star join, rankings, windows and the notebook-style aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.money import exact_mean_2dp, money
from ordercraft.operators.positions import block_band, dense_and_competition_ranks, log_band, prefix_positions
from ordercraft.plans.business import SPEND_TIERS, growth_table, spend_tiers
from ordercraft.plans.clean import CLEANED_FACT_CTE
from ordercraft.plans.common import top_n
from ordercraft.plans.views import customer_summary
from ordercraft.schema import CATEGORICAL_COLUMNS

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def cents(c: str = "sales"):
    """Line sales rounded half-up to cents, as ``decimal(18,2)``."""
    return F.round(F.col(c), 2).cast("decimal(18,2)")


# ---------------------------------------------------------------- rows and limits

def preview_rows(f: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lines with the smallest row_id, all columns."""
    return f.orderBy("row_id").limit(n)


PREVIEW_ROWS_SQL = CLEANED_FACT_CTE + "SELECT * FROM f ORDER BY row_id LIMIT 5"


def project_lines(f: DataFrame) -> DataFrame:
    """Every line projected to order, customer, segment, category columns and sales in cents."""
    return f.select("row_id", "order_id", "customer_name", "segment", "category", "sub_category", cents().alias("sales"))


PROJECT_LINES_SQL = CLEANED_FACT_CTE + """
SELECT row_id, order_id, customer_name, segment, category, sub_category,
       CAST(round(sales, 2) AS DECIMAL(18,2)) AS sales FROM f"""


def limit_lines(f: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` lines with order, customer, product and unrounded sales."""
    return f.select("row_id", "order_id", "customer_name", "product_name", "sales").limit(n)


def _top_lines(f: DataFrame, n: int, columns) -> DataFrame:
    eligible = f.where(F.col("sales").isNotNull()).select(*columns)
    return eligible.orderBy(F.col("sales").desc(), F.col("row_id")).limit(n)


def top_lines_in_region(f: DataFrame, region: str = "West", n: int = 10) -> DataFrame:
    """The ``n`` largest lines (by sales in cents) of one normalised region.  The
    region filter is pushed below the top-n."""
    cols = ["row_id", "order_id", "customer_name", "segment", "category", "sub_category", cents().alias("sales")]
    return _top_lines(f.where(F.col("region") == F.lit(region)), n, cols)


TOP_LINES_IN_REGION_SQL = CLEANED_FACT_CTE + """
SELECT row_id, order_id, customer_name, segment, category, sub_category, CAST(round(sales, 2) AS DECIMAL(18,2)) AS sales
FROM f WHERE region = 'West' AND sales IS NOT NULL ORDER BY sales DESC, row_id LIMIT 10"""


def top_lines(f: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest lines overall."""
    return _top_lines(f, n, ["row_id", "order_id", "customer_name", "product_name", cents().alias("sales")])


TOP_LINES_SQL = CLEANED_FACT_CTE + """
SELECT row_id, order_id, customer_name, product_name, CAST(round(sales, 2) AS DECIMAL(18,2)) AS sales
FROM f WHERE sales IS NOT NULL ORDER BY sales DESC, row_id LIMIT 10"""


def top_lines_by_ship_mode(f: DataFrame, mode: str = "Same Day", n: int = 8) -> DataFrame:
    """The ``n`` largest lines of one normalised ship mode."""
    cols = ["row_id", "order_id", "order_date", "customer_name", "product_name", cents().alias("sales"), "shipping_days"]
    return _top_lines(f.where(F.col("ship_mode") == F.lit(mode)), n, cols)


TOP_LINES_BY_SHIP_MODE_SQL = CLEANED_FACT_CTE + """
SELECT row_id, order_id, order_date, customer_name, product_name, CAST(round(sales, 2) AS DECIMAL(18,2)) AS sales,
       shipping_days
FROM f WHERE ship_mode = 'Same Day' AND sales IS NOT NULL ORDER BY sales DESC, row_id LIMIT 8"""


def seeded_sample(f: DataFrame, n: int = 5, seed: int = 1) -> DataFrame:
    """A repeatable uniform sample of exactly ``min(n, rows)`` lines without
    replacement: the first ``n`` in the order of a seeded 64-bit hash of ``row_id``,
    which does not depend on partitioning or file layout.

    Lines are counted per leading 16 bits of the hash.  All lines below the value in
    which position ``n`` falls are taken by a plain filter; only the lines with that
    value, one in 65,536, are put in order."""
    key = F.xxhash64(F.lit(int(seed)), F.col("row_id"))
    band = F.shiftright(key, 48)
    taken = 0
    for value, count in sorted(tuple(r) for r in f.groupBy(band).count().collect()):
        if taken + count >= n:
            last = f.where(band == value).orderBy(key, "row_id").limit(n - taken)
            return f.where(band < value).unionAll(last)
        taken += count
    return f


# ---------------------------------------------------------------- dimensions and joins

def first_of_each(f: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per ``key`` with ``columns`` of its lowest-row_id line.  Lines that agree in all
    of them are combined first, as picking the first one sorts the rows that a task gets."""
    alike = f.groupBy(key, *columns).agg(F.min("row_id").alias("row_id"))
    first = alike.groupBy(key).agg(F.min_by(F.struct(*columns), F.col("row_id")).alias("_first"))
    return first.select(key, *[f"_first.{c}" for c in columns])


def dim_customers(f: DataFrame) -> DataFrame:
    """One row per customer_id (a null id is one value) with the name and segment of
    its lowest-row_id line.  Combined map-side, so a hot customer costs one row per
    task and name."""
    return first_of_each(f, "customer_id", "customer_name", "segment")


def dim_products(f: DataFrame) -> DataFrame:
    """One row per product_id with category, sub-category and name of its
    lowest-row_id line."""
    return first_of_each(f, "product_id", "category", "sub_category", "product_name")


DIM_CUSTOMERS_SQL = CLEANED_FACT_CTE + """
SELECT customer_id, r.n AS customer_name, r.s AS segment
FROM (SELECT customer_id, arg_min({'n': customer_name, 's': segment}, row_id) AS r FROM f GROUP BY customer_id)"""

DIM_PRODUCTS_SQL = CLEANED_FACT_CTE + """
SELECT product_id, r.c AS category, r.s AS sub_category, r.n AS product_name
FROM (SELECT product_id, arg_min({'c': category, 's': sub_category, 'n': product_name}, row_id) AS r
      FROM f GROUP BY product_id)"""


def star_join(f: DataFrame, customers: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """Each line with non-null customer and product ids, joined to both dimensions;
    names, segment and sub-category come from the dimensions.

    Plain equi-joins: adaptive execution broadcasts a dimension once its measured
    size allows it and otherwise splits the hot customer's partition (skew join)."""
    customers = dim_customers(f) if customers is None else customers
    products = dim_products(f) if products is None else products
    lines = f.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "row_id", "order_id", "order_date", "customer_id", "product_id", "sales"
    )
    joined = lines.join(customers.where(F.col("customer_id").isNotNull()), "customer_id").join(
        products.where(F.col("product_id").isNotNull()), "product_id"
    )
    return joined.select(
        "row_id", "order_id", "order_date", "customer_name", "segment", "product_name", "sub_category",
        cents().alias("sales"),
    )


STAR_JOIN_SQL = CLEANED_FACT_CTE + """,
c AS (SELECT customer_id, r.n AS customer_name, r.s AS segment
      FROM (SELECT customer_id, arg_min({'n': customer_name, 's': segment}, row_id) AS r FROM f GROUP BY customer_id)),
p AS (SELECT product_id, r.s AS sub_category, r.n AS product_name
      FROM (SELECT product_id, arg_min({'s': sub_category, 'n': product_name}, row_id) AS r FROM f GROUP BY product_id))
SELECT f.row_id, f.order_id, f.order_date, c.customer_name, c.segment, p.product_name, p.sub_category,
       CAST(round(f.sales, 2) AS DECIMAL(18,2)) AS sales
FROM f JOIN c ON f.customer_id = c.customer_id JOIN p ON f.product_id = p.product_id"""


def above_average_customers(f: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customer-summary rows whose rounded total is strictly above the mean
    of all rounded totals.  The mean is a one-row aggregate, cross-joined."""
    cs = customer_summary(f)
    mean = cs.agg(F.avg("total_sales").alias("_mean"))
    eligible = cs.crossJoin(F.broadcast(mean)).where(F.col("total_sales") > F.col("_mean"))
    out = eligible.select("customer_id", "customer_name", "total_sales")
    return top_n(out, n, [F.col("total_sales").desc()], ["customer_id", "customer_name"])


ABOVE_AVERAGE_CUSTOMERS_SQL = CLEANED_FACT_CTE + """,
cs AS (SELECT customer_id, customer_name, segment, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
       FROM f GROUP BY customer_id, customer_name, segment)
SELECT customer_id, customer_name, total_sales FROM cs
WHERE total_sales > (SELECT avg(total_sales) FROM cs)
ORDER BY total_sales DESC, customer_id NULLS FIRST, customer_name NULLS FIRST LIMIT 10"""


# ---------------------------------------------------------------- aggregations

def category_totals(f: DataFrame) -> DataFrame:
    """Per category: total sales and mean line sale, both in cents."""
    return f.groupBy("category").agg(
        money(F.sum("sales")).alias("total_sales"),
        exact_mean_2dp(F.sum("sales"), F.count("sales")).alias("avg_sale"),
    )


CATEGORY_TOTALS_SQL = CLEANED_FACT_CTE + """
SELECT category, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(round(sum(sales) / count(sales), 2) AS DECIMAL(38,2)) AS avg_sale
FROM f GROUP BY category"""


def states_above_threshold(f: DataFrame, min_sales: float = 50000) -> DataFrame:
    """States whose unrounded total is strictly above ``min_sales``, largest first."""
    agg = f.groupBy("state").agg(F.sum("sales").alias("_s")).where(F.col("_s") > F.lit(min_sales))
    return agg.orderBy(F.col("_s").desc(), F.col("state").asc_nulls_first()).select(
        "state", money("_s").alias("total_sales")
    )


STATES_ABOVE_THRESHOLD_SQL = CLEANED_FACT_CTE + """
SELECT state, CAST(round(s, 2) AS DECIMAL(38,2)) AS total_sales
FROM (SELECT state, sum(sales) AS s FROM f GROUP BY state) WHERE s > 50000 ORDER BY s DESC"""


def region_category_sales(f: DataFrame) -> DataFrame:
    """Lines and total sales per (region, category), largest sales first."""
    out = f.groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("lines"), money(F.sum("sales")).alias("total_sales")
    )
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("region").asc_nulls_first(), F.col("category").asc_nulls_first())


REGION_CATEGORY_SALES_SQL = CLEANED_FACT_CTE + """
SELECT region, category, count(*) AS lines, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
FROM f GROUP BY region, category ORDER BY total_sales DESC NULLS LAST"""


def region_totals(f: DataFrame) -> DataFrame:
    """Total sales per region, largest first."""
    out = f.groupBy("region").agg(money(F.sum("sales")).alias("total"))
    return out.orderBy(F.col("total").desc_nulls_last(), F.col("region").asc_nulls_first())


REGION_TOTALS_SQL = CLEANED_FACT_CTE + """
SELECT region, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total FROM f GROUP BY region ORDER BY total DESC NULLS LAST"""


def ship_mode_orders(f: DataFrame) -> DataFrame:
    """Distinct orders and mean shipping days (2 places) per ship mode, most orders first."""
    out = f.groupBy("ship_mode").agg(
        F.countDistinct("order_id").alias("orders"), F.round(F.avg("shipping_days"), 2).alias("avg_days")
    )
    return out.orderBy(F.col("orders").desc(), F.col("ship_mode").asc_nulls_first())


SHIP_MODE_ORDERS_SQL = CLEANED_FACT_CTE + """
SELECT ship_mode, count(DISTINCT order_id) AS orders, round(avg(shipping_days), 2) AS avg_days
FROM f GROUP BY ship_mode ORDER BY orders DESC"""


def category_stats(f: DataFrame) -> DataFrame:
    """Per non-null category: sum (0 when all sales are null), mean and count of
    non-null sales, and ranks by sum and by mean (ties share the lowest rank, nulls
    last).  The rank window runs over the per-category aggregate."""
    agg = f.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,4)").alias("sales_sum"),
        F.avg("sales").cast("double").alias("sales_mean"),
        F.count("sales").alias("sales_count"),
    )
    return agg.select(
        "*",
        F.rank().over(Window.orderBy(F.col("sales_sum").desc_nulls_last())).cast("int").alias("rank_by_sum"),
        F.rank().over(Window.orderBy(F.col("sales_mean").desc_nulls_last())).cast("int").alias("rank_by_mean"),
    )


CATEGORY_STATS_SQL = CLEANED_FACT_CTE + """
SELECT category, sales_sum, sales_mean, sales_count,
       CAST(rank() OVER (ORDER BY sales_sum DESC NULLS LAST) AS INTEGER) AS rank_by_sum,
       CAST(rank() OVER (ORDER BY sales_mean DESC NULLS LAST) AS INTEGER) AS rank_by_mean
FROM (SELECT category, CAST(coalesce(sum(sales), 0) AS DECIMAL(38,4)) AS sales_sum,
             CAST(avg(sales) AS DOUBLE) AS sales_mean, count(sales) AS sales_count
      FROM f WHERE category IS NOT NULL GROUP BY category)"""


def headline_kpis(f: DataFrame) -> DataFrame:
    """One row: unrounded revenue, distinct customer names, distinct orders, the top
    region (ties: alphabetically first) with its share of revenue, and the share of
    lines flagged as sales outliers."""
    totals = f.agg(
        F.sum("sales").cast("decimal(38,4)").alias("total_sales"),
        F.countDistinct("customer_name").alias("customer_names"),
        F.countDistinct("order_id").alias("orders"),
        F.avg(F.col("sales_outlier_flag").cast("double")).alias("sales_outlier_rate"),
    )
    regions = f.where(F.col("region").isNotNull()).groupBy("region").agg(F.sum("sales").alias("_s"))
    top = regions.where(F.col("_s").isNotNull()).agg(
        F.min_by(F.struct(F.col("region"), F.col("_s")), F.struct((-F.col("_s")).alias("neg"), F.col("region").alias("r"))).alias("_top")
    )
    out = totals.crossJoin(top)
    return out.select(
        "total_sales", "customer_names", "orders",
        F.col("_top.region").alias("top_region"),
        F.try_divide(F.col("_top._s").cast("double"), F.col("total_sales").cast("double")).alias("top_region_share"),
        "sales_outlier_rate",
    )


HEADLINE_KPIS_SQL = CLEANED_FACT_CTE + """,
r AS (SELECT region, sum(sales) AS s FROM f WHERE region IS NOT NULL GROUP BY region HAVING sum(sales) IS NOT NULL),
t AS (SELECT region, s FROM r ORDER BY s DESC, region LIMIT 1)
SELECT CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales, count(DISTINCT customer_name) AS customer_names,
       count(DISTINCT order_id) AS orders, (SELECT region FROM t) AS top_region,
       CAST((SELECT s FROM t) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) AS top_region_share,
       avg(CAST(sales_outlier_flag AS DOUBLE)) AS sales_outlier_rate
FROM f"""


def weekday_sales(f: DataFrame) -> DataFrame:
    """Seven rows, Monday (1) to Sunday (7): sales of lines ordered on that weekday
    (0 when all their sales are null, null when the day has no lines), with the
    busiest and the weakest day marked (ties to the earlier day)."""
    spark = f.sparkSession
    day_number = ((F.dayofweek("order_date") + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")
    agg = f.where(F.col("order_date").isNotNull()).groupBy(day_number.alias("day_number")).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,4)").alias("total_sales")
    )
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("day_number")).withColumn(
        "day_name", F.element_at(names, F.col("day_number"))
    )
    week = days.join(agg, "day_number", "left")
    marks = week.where(F.col("total_sales").isNotNull()).agg(
        F.min_by("day_number", F.struct((-F.col("total_sales")).alias("t"), F.col("day_number").alias("d"))).alias("_busiest"),
        F.min_by("day_number", F.struct(F.col("total_sales").alias("t"), F.col("day_number").alias("d"))).alias("_weakest"),
    )
    out = week.crossJoin(marks)
    return out.select(
        "day_number", "day_name", "total_sales",
        F.coalesce(F.col("day_number") == F.col("_busiest"), F.lit(False)).alias("is_busiest"),
        F.coalesce(F.col("day_number") == F.col("_weakest"), F.lit(False)).alias("is_weakest"),
    ).orderBy("day_number")


WEEKDAY_SALES_SQL = CLEANED_FACT_CTE + """,
a AS (SELECT CAST(isodow(order_date) AS INTEGER) AS day_number, CAST(coalesce(sum(sales), 0) AS DECIMAL(38,4)) AS total_sales
      FROM f WHERE order_date IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(i AS INTEGER) AS day_number,
             ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i] AS day_name
      FROM range(1, 8) t(i)),
w AS (SELECT d.day_number, d.day_name, a.total_sales FROM d LEFT JOIN a USING (day_number)),
m AS (SELECT arg_min(day_number, (-total_sales, day_number)) AS b, arg_min(day_number, (total_sales, day_number)) AS k
      FROM w WHERE total_sales IS NOT NULL)
SELECT day_number, day_name, total_sales, coalesce(day_number = m.b, false) AS is_busiest,
       coalesce(day_number = m.k, false) AS is_weakest
FROM w CROSS JOIN m ORDER BY day_number"""


def ship_mode_share(f: DataFrame) -> DataFrame:
    """Lines per non-null ship mode and their fraction of those lines."""
    agg = f.where(F.col("ship_mode").isNotNull()).groupBy("ship_mode").agg(F.count(F.lit(1)).alias("lines"))
    total = agg.agg(F.sum("lines").alias("_all"))
    return agg.crossJoin(F.broadcast(total)).select(
        "ship_mode", "lines", (F.col("lines") / F.col("_all")).cast("double").alias("line_share")
    ).orderBy(F.col("line_share").desc(), "ship_mode")


SHIP_MODE_SHARE_SQL = CLEANED_FACT_CTE + """
SELECT ship_mode, count(*) AS lines, count(*) / sum(count(*)) OVER () AS line_share
FROM f WHERE ship_mode IS NOT NULL GROUP BY ship_mode"""


def ship_mode_lead_time(f: DataFrame) -> DataFrame:
    """Unrounded mean shipping days per non-null ship mode, fastest first."""
    agg = f.where(F.col("ship_mode").isNotNull()).groupBy("ship_mode").agg(
        F.avg("shipping_days").cast("double").alias("avg_shipping_days")
    )
    return agg.orderBy(F.col("avg_shipping_days").asc_nulls_last(), "ship_mode")


SHIP_MODE_LEAD_TIME_SQL = CLEANED_FACT_CTE + """
SELECT ship_mode, CAST(avg(shipping_days) AS DOUBLE) AS avg_shipping_days
FROM f WHERE ship_mode IS NOT NULL GROUP BY ship_mode"""


def spend_tier_pivot(f: DataFrame, high: float = 5000, medium: float = 1000) -> DataFrame:
    """Customer counts of the spend tiers as a segment-by-tier matrix; empty cells 0."""
    tiers = spend_tiers(f, high, medium).where(F.col("segment").isNotNull())
    wide = tiers.groupBy("segment").pivot("spend_tier", list(SPEND_TIERS)).agg(F.sum("customer_count"))
    return wide.select(
        "segment",
        *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t.lower().replace(" ", "_")) for t in SPEND_TIERS],
    )


SPEND_TIER_PIVOT_SQL = CLEANED_FACT_CTE + """,
c AS (SELECT segment, CASE WHEN sum(sales) >= 5000 THEN 'High Value' WHEN sum(sales) >= 1000 THEN 'Medium Value'
                           ELSE 'Low Value' END AS tier
      FROM f GROUP BY customer_id, customer_name, segment)
SELECT segment, count(*) FILTER (WHERE tier = 'High Value') AS high_value,
       count(*) FILTER (WHERE tier = 'Medium Value') AS medium_value,
       count(*) FILTER (WHERE tier = 'Low Value') AS low_value
FROM c WHERE segment IS NOT NULL GROUP BY segment"""


def category_levels(f: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Sorted distinct non-null values of the categorical columns, as (column_name, value)."""
    long = f.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("_l")).select("_l.column_name", "_l.value")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("column_name", "value")


CATEGORY_LEVELS_SQL = CLEANED_FACT_CTE + """
SELECT DISTINCT column_name, value FROM (
  UNPIVOT (SELECT ship_mode, segment, country, city, state, region, category, sub_category FROM f)
  ON ship_mode, segment, country, city, state, region, category, sub_category INTO NAME column_name VALUE value)
WHERE value IS NOT NULL"""


def unique_key_check(table: DataFrame, key: str) -> DataFrame:
    """Non-null key values that occur in more than one row, with their row count."""
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


UNIQUE_KEY_CHECK_SQL = CLEANED_FACT_CTE + """,
c AS (SELECT customer_id, arg_min({'n': customer_name}, row_id).n AS customer_name FROM f GROUP BY customer_id)
SELECT CAST(customer_name AS VARCHAR) AS key_value, count(*) AS row_count FROM c
WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING count(*) > 1"""


# ---------------------------------------------------------------- top-k and shares

def top_customers_by_name(f: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customer names by unrounded revenue (0 when all sales are null)."""
    agg = f.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,4)").alias("total_sales")
    )
    return top_n(agg, n, [F.col("total_sales").desc()], ["customer_name"])


TOP_CUSTOMERS_BY_NAME_SQL = CLEANED_FACT_CTE + """
SELECT customer_name, CAST(coalesce(sum(sales), 0) AS DECIMAL(38,4)) AS total_sales
FROM f WHERE customer_name IS NOT NULL GROUP BY customer_name ORDER BY total_sales DESC, customer_name LIMIT 10"""


def top_decile_share(f: DataFrame, fraction: float = 0.10) -> DataFrame:
    """k = max(1, floor(fraction * names)) and the share of all revenue held by the k
    customer names with the largest totals.

    k grows with the data, so the names are ranked with banded positions rather than
    one global sort in a single task."""
    names = f.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(F.sum("sales").alias("_s"))
    ranked = prefix_positions(
        names, [], [F.col("_s").desc_nulls_last(), F.col("customer_name").asc()],
        log_band("_s", descending=True), out_col="_pos",
    )
    k = names.agg(F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) * F.lit(fraction))).cast("bigint").alias("k"))
    top = ranked.crossJoin(F.broadcast(k)).where(F.col("_pos") < F.col("k")).agg(F.sum("_s").alias("_top"))
    total = f.agg(F.sum("sales").alias("_all"))
    return k.crossJoin(top).crossJoin(total).select(
        "k", F.try_divide(F.col("_top").cast("double"), F.col("_all").cast("double")).alias("top_share")
    )


TOP_DECILE_SHARE_SQL = CLEANED_FACT_CTE + """,
n AS (SELECT customer_name, sum(sales) AS s FROM f WHERE customer_name IS NOT NULL GROUP BY customer_name),
k AS (SELECT CAST(greatest(1, floor(count(*) * 0.10)) AS BIGINT) AS k FROM n),
r AS (SELECT s, row_number() OVER (ORDER BY s DESC NULLS LAST, customer_name) AS rn FROM n)
SELECT k, CAST((SELECT sum(s) FROM r WHERE rn <= (SELECT k FROM k)) AS DOUBLE) / CAST((SELECT sum(sales) FROM f) AS DOUBLE)
       AS top_share
FROM k"""


# ---------------------------------------------------------------- windows

def subcategory_rank(f: DataFrame) -> DataFrame:
    """Sub-categories ranked by unrounded sales within their category (rank and a row
    number).  The window runs over the small per-sub-category aggregate."""
    agg = f.groupBy("category", "sub_category").agg(F.sum("sales").alias("_s"))
    w = Window.partitionBy("category").orderBy(F.col("_s").desc_nulls_last())
    return agg.select(
        "category", "sub_category", money("_s").alias("total_sales"),
        F.rank().over(w).cast("int").alias("sales_rank"),
        F.row_number().over(w.orderBy(F.col("_s").desc_nulls_last(), F.col("sub_category").asc_nulls_first())).cast("int").alias("row_num"),
    )


SUBCATEGORY_RANK_SQL = CLEANED_FACT_CTE + """
SELECT category, sub_category, CAST(round(s, 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(rank() OVER (PARTITION BY category ORDER BY s DESC NULLS LAST) AS INTEGER) AS sales_rank,
       CAST(row_number() OVER (PARTITION BY category ORDER BY s DESC NULLS LAST, sub_category NULLS FIRST) AS INTEGER) AS row_num
FROM (SELECT category, sub_category, sum(sales) AS s FROM f GROUP BY category, sub_category)"""


def monthly_growth(f: DataFrame) -> DataFrame:
    """Month-over-month growth against the previous month present."""
    agg = f.groupBy(F.col("order_year_month").alias("year_month")).agg(F.sum("sales").alias("_s"))
    return growth_table(agg, "year_month", "total_sales", "prior_sales", "mom_growth_pct")


MONTHLY_GROWTH_SQL = CLEANED_FACT_CTE + """
SELECT year_month, CAST(round(s, 2) AS DECIMAL(38,2)) AS total_sales, CAST(round(p, 2) AS DECIMAL(38,2)) AS prior_sales,
       round((CAST(s AS DOUBLE) - CAST(p AS DOUBLE)) / nullif(CAST(p AS DOUBLE), 0) * 100, 2) AS mom_growth_pct
FROM (SELECT year_month, s, lag(s) OVER (ORDER BY year_month NULLS FIRST) AS p
      FROM (SELECT order_year_month AS year_month, sum(sales) AS s FROM f GROUP BY order_year_month))"""


def monthly_neighbors(f: DataFrame) -> DataFrame:
    """Each month's sales beside the previous and next month present."""
    agg = f.groupBy(F.col("order_year_month").alias("year_month")).agg(money(F.sum("sales")).alias("total_sales"))
    w = Window.orderBy(F.col("year_month").asc_nulls_first())
    return agg.select(
        "year_month", "total_sales",
        F.lag("total_sales").over(w).alias("prev_month_sales"),
        F.lead("total_sales").over(w).alias("next_month_sales"),
    ).orderBy(F.col("year_month").asc_nulls_first())


MONTHLY_NEIGHBORS_SQL = CLEANED_FACT_CTE + """
SELECT year_month, total_sales, lag(total_sales) OVER (ORDER BY year_month NULLS FIRST) AS prev_month_sales,
       lead(total_sales) OVER (ORDER BY year_month NULLS FIRST) AS next_month_sales
FROM (SELECT order_year_month AS year_month, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
      FROM f GROUP BY order_year_month)"""


def customer_segment_rank(f: DataFrame) -> DataFrame:
    """Every customer-summary row ranked by rounded lifetime spend within its segment
    (rank and dense rank, largest first, nulls last).  Customers grow with the data
    and there are only a few segments, so ranks come from banded positions over the
    distinct totals instead of one window task per segment."""
    cs = customer_summary(f).select("customer_id", "customer_name", "segment", "total_sales")
    return dense_and_competition_ranks(cs, ["segment"], "total_sales", True, "spend_rank", "spend_dense_rank")


CUSTOMER_SEGMENT_RANK_SQL = CLEANED_FACT_CTE + """
SELECT customer_id, customer_name, segment, total_sales,
       CAST(rank() OVER (PARTITION BY segment ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS spend_rank,
       CAST(dense_rank() OVER (PARTITION BY segment ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS spend_dense_rank
FROM (SELECT customer_id, customer_name, segment, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
      FROM f GROUP BY customer_id, customer_name, segment)"""


def top_customer_sequence(f: DataFrame, n: int = 5) -> DataFrame:
    """The lines of the ``n`` customers with the largest summary totals, numbered per
    customer by order date (nulls first).  The id list is at most ``n`` rows, so it
    is broadcast; the numbering uses banded positions because one of these customers
    may hold a large share of all lines."""
    top = top_n(customer_summary(f), n, [F.col("total_sales").desc_nulls_last()], ["customer_id", "customer_name", "segment"])
    ids = top.select("customer_id").distinct()
    lines = f.join(F.broadcast(ids), "customer_id", "left_semi").select(
        "row_id", "customer_id", "order_id", "order_date", cents().alias("sales")
    )
    # Summed per block of row ids and then per date, as a hot customer has many blocks.
    day = F.coalesce(F.datediff("order_date", F.lit("1970-01-01")), F.lit(-(1 << 30)))
    numbered = prefix_positions(
        lines, ["customer_id"], [F.col("order_date").asc_nulls_first(), F.col("row_id").asc()],
        block_band(day, "row_id"), out_col="_before", coarse=day,
    )
    return numbered.select(
        "row_id", "customer_id", "order_id", "order_date", "sales", (F.col("_before") + 1).cast("int").alias("order_seq")
    )


TOP_CUSTOMER_SEQUENCE_SQL = CLEANED_FACT_CTE + """,
cs AS (SELECT customer_id, customer_name, segment, round(sum(sales), 2) AS t FROM f GROUP BY ALL),
top AS (SELECT customer_id FROM cs ORDER BY t DESC NULLS LAST, customer_id NULLS FIRST, customer_name NULLS FIRST,
        segment NULLS FIRST LIMIT 5)
SELECT row_id, customer_id, order_id, order_date, CAST(round(sales, 2) AS DECIMAL(18,2)) AS sales,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, row_id) AS INTEGER) AS order_seq
FROM f WHERE customer_id IN (SELECT customer_id FROM top)"""
