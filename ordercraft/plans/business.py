"""The twelve business questions over the cleaned fact.

Money is summed exactly as decimals and rounded half-up to cents at the end.
Growth, share and rank windows run over aggregated rows (months, years, states,
categories), never over the fact itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.money import exact_mean_2dp, money
from ordercraft.plans.clean import CLEANED_FACT_CTE
from ordercraft.plans.common import top_n, with_share

SPEND_TIERS = ("High Value", "Medium Value", "Low Value")


def top_products(f: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` product names by total sales (ids sharing a name are one group)."""
    agg = f.groupBy("product_name").agg(money(F.sum("sales")).alias("total_sales"))
    return top_n(agg, n, [F.col("total_sales").desc_nulls_last()], ["product_name"])


TOP_PRODUCTS_SQL = CLEANED_FACT_CTE + """
SELECT product_name, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
FROM f GROUP BY product_name ORDER BY total_sales DESC NULLS LAST, product_name NULLS FIRST LIMIT 5"""


def top_customers(f: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (customer_name, segment) pairs by lifetime revenue."""
    agg = f.groupBy("customer_name", "segment").agg(money(F.sum("sales")).alias("total_sales"))
    return top_n(agg, n, [F.col("total_sales").desc_nulls_last()], ["customer_name", "segment"])


TOP_CUSTOMERS_SQL = CLEANED_FACT_CTE + """
SELECT customer_name, segment, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
FROM f GROUP BY customer_name, segment
ORDER BY total_sales DESC NULLS LAST, customer_name NULLS FIRST, segment NULLS FIRST LIMIT 10"""


def monthly_trend(f: DataFrame) -> DataFrame:
    """Sales per order month, oldest first (the null month first)."""
    agg = f.groupBy(F.col("order_year_month").alias("year_month")).agg(money(F.sum("sales")).alias("total_sales"))
    return agg.orderBy(F.col("year_month").asc_nulls_first())


MONTHLY_TREND_SQL = CLEANED_FACT_CTE + """
SELECT order_year_month AS year_month, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
FROM f GROUP BY order_year_month ORDER BY year_month NULLS FIRST"""


def region_share(f: DataFrame) -> DataFrame:
    """Sales per region and each region's share of all revenue, largest first."""
    agg = f.groupBy("region").agg(F.sum("sales").alias("_s"))
    out = with_share(agg, "_s", "revenue_share_pct")
    return out.select("region", money("_s").alias("total_sales"), "revenue_share_pct").orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("region").asc_nulls_first()
    )


REGION_SHARE_SQL = CLEANED_FACT_CTE + """
SELECT region, CAST(round(s, 2) AS DECIMAL(38,2)) AS total_sales,
       round(CAST(s AS DOUBLE) * 100 / nullif(CAST(sum(s) OVER () AS DOUBLE), 0), 2) AS revenue_share_pct
FROM (SELECT region, sum(sales) AS s FROM f GROUP BY region) ORDER BY total_sales DESC"""


def category_performance(f: DataFrame) -> DataFrame:
    """Per category: total sales, mean line sale and distinct orders."""
    return f.groupBy("category").agg(
        money(F.sum("sales")).alias("total_sales"),
        exact_mean_2dp(F.sum("sales"), F.count("sales")).alias("avg_sale"),
        F.countDistinct("order_id").alias("unique_orders"),
    )


CATEGORY_PERFORMANCE_SQL = CLEANED_FACT_CTE + """
SELECT category, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(round(sum(sales) / count(sales), 2) AS DECIMAL(38,2)) AS avg_sale,
       count(DISTINCT order_id) AS unique_orders
FROM f GROUP BY category"""


def top_products_by_average(f: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` product names by mean line sale, with their number of lines."""
    agg = f.groupBy("product_name").agg(
        exact_mean_2dp(F.sum("sales"), F.count("sales")).alias("avg_sale"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return top_n(agg, n, [F.col("avg_sale").desc_nulls_last()], ["product_name"])


TOP_PRODUCTS_BY_AVERAGE_SQL = CLEANED_FACT_CTE + """
SELECT product_name, CAST(round(sum(sales) / count(sales), 2) AS DECIMAL(38,2)) AS avg_sale,
       count(*) AS order_count
FROM f GROUP BY product_name ORDER BY avg_sale DESC NULLS LAST, product_name NULLS FIRST LIMIT 10"""


def spend_tier_column(spend, high: float = 5000, medium: float = 1000):
    """``High Value`` from ``high``, ``Medium Value`` from ``medium``, else (null
    included) ``Low Value``."""
    return (
        F.when(spend >= F.lit(high), F.lit(SPEND_TIERS[0]))
        .when(spend >= F.lit(medium), F.lit(SPEND_TIERS[1]))
        .otherwise(F.lit(SPEND_TIERS[2]))
    )


def spend_tiers(f: DataFrame, high: float = 5000, medium: float = 1000) -> DataFrame:
    """Customers, as (id, name, segment) groups, tiered by unrounded lifetime spend;
    customer count and rounded spend per (segment, tier)."""
    customers = f.groupBy("customer_id", "customer_name", "segment").agg(F.sum("sales").alias("spend"))
    tiered = customers.withColumn("spend_tier", spend_tier_column(F.col("spend"), high, medium))
    out = tiered.groupBy("segment", "spend_tier").agg(
        F.count(F.lit(1)).alias("customer_count"),
        money(F.sum("spend")).alias("total_segment_spend"),
    )
    return out.orderBy(F.col("segment").asc_nulls_first(), "spend_tier")


SPEND_TIERS_SQL = CLEANED_FACT_CTE + """
SELECT segment, spend_tier, count(*) AS customer_count,
       CAST(round(sum(spend), 2) AS DECIMAL(38,2)) AS total_segment_spend
FROM (SELECT segment, CASE WHEN sum(sales) >= 5000 THEN 'High Value'
                           WHEN sum(sales) >= 1000 THEN 'Medium Value' ELSE 'Low Value' END AS spend_tier,
             sum(sales) AS spend
      FROM f GROUP BY customer_id, customer_name, segment)
GROUP BY segment, spend_tier ORDER BY segment NULLS FIRST, spend_tier"""


def order_value(f: DataFrame) -> DataFrame:
    """Mean order value per (order_year, segment): orders are summed first, per
    (order_id, order_year, segment), then averaged."""
    orders = f.groupBy("order_id", "order_year", "segment").agg(F.sum("sales").alias("_order_total"))
    out = orders.groupBy("order_year", "segment").agg(
        exact_mean_2dp(F.sum("_order_total"), F.count("_order_total")).alias("avg_order_value")
    )
    return out.orderBy(F.col("order_year").asc_nulls_first(), F.col("segment").asc_nulls_first())


ORDER_VALUE_SQL = CLEANED_FACT_CTE + """
SELECT order_year, segment, CAST(round(sum(t) / count(t), 2) AS DECIMAL(38,2)) AS avg_order_value
FROM (SELECT order_id, order_year, segment, sum(sales) AS t FROM f GROUP BY order_id, order_year, segment)
GROUP BY order_year, segment ORDER BY order_year NULLS FIRST, segment NULLS FIRST"""


def state_pareto(f: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` states by sales with share and cumulative share.  The cumulative
    share adds the rounded shares of every state whose sum is at least this one's,
    so tied states share a value.  The window runs over the per-state aggregate."""
    agg = with_share(f.groupBy("state").agg(F.sum("sales").alias("_s")), "_s", "share_pct")
    running = Window.orderBy(F.col("_s").desc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = agg.withColumn("cumulative_share_pct", F.round(F.sum("share_pct").over(running), 2))
    out = out.select("state", money("_s").alias("total_sales"), "share_pct", "cumulative_share_pct", "_s")
    return top_n(out, n, [F.col("_s").desc_nulls_last()], ["state"]).drop("_s")


STATE_PARETO_SQL = CLEANED_FACT_CTE + """
SELECT state, total_sales, share_pct, cumulative_share_pct FROM (
  SELECT state, s, CAST(round(s, 2) AS DECIMAL(38,2)) AS total_sales, share_pct,
         round(sum(share_pct) OVER (ORDER BY s DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)
           AS cumulative_share_pct
  FROM (SELECT state, s, round(CAST(s AS DOUBLE) * 100 / nullif(CAST(sum(s) OVER () AS DOUBLE), 0), 2) AS share_pct
        FROM (SELECT state, sum(sales) AS s FROM f GROUP BY state)))
ORDER BY s DESC NULLS LAST, state NULLS FIRST LIMIT 10"""


def subcategory_share(f: DataFrame) -> DataFrame:
    """Sales per (category, sub_category) and the share of its category's revenue;
    lines without a category are left out."""
    agg = f.where(F.col("category").isNotNull()).groupBy("category", "sub_category").agg(F.sum("sales").alias("_s"))
    out = with_share(agg, "_s", "revenue_share_pct", within=["category"])
    return out.orderBy("category", F.col("_s").desc_nulls_last()).select(
        "category", "sub_category", money("_s").alias("total_sales"), "revenue_share_pct"
    )


SUBCATEGORY_SHARE_SQL = CLEANED_FACT_CTE + """
SELECT category, sub_category, CAST(round(s, 2) AS DECIMAL(38,2)) AS total_sales,
       round(CAST(s AS DOUBLE) * 100 / nullif(CAST(sum(s) OVER (PARTITION BY category) AS DOUBLE), 0), 2)
         AS revenue_share_pct
FROM (SELECT category, sub_category, sum(sales) AS s FROM f WHERE category IS NOT NULL GROUP BY category, sub_category)
ORDER BY category, s DESC NULLS LAST"""


def ship_mode_performance(f: DataFrame) -> DataFrame:
    """Per ship mode: distinct orders, mean shipping days (per line) and total sales,
    largest sales first."""
    out = f.groupBy("ship_mode").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.round(F.avg("shipping_days"), 2).alias("avg_shipping_days"),
        money(F.sum("sales")).alias("total_sales"),
    )
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("ship_mode").asc_nulls_first())


SHIP_MODE_PERFORMANCE_SQL = CLEANED_FACT_CTE + """
SELECT ship_mode, count(DISTINCT order_id) AS order_count, round(avg(shipping_days), 2) AS avg_shipping_days,
       CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
FROM f GROUP BY ship_mode ORDER BY total_sales DESC NULLS LAST"""


def growth_table(agg: DataFrame, period: str, total: str, prior: str, growth: str) -> DataFrame:
    """Rounded totals with the previous row's total and the growth in percent,
    comparing unrounded sums with the previous row present (not the previous
    calendar period).  ``agg`` has one row per period, so the window is small."""
    w = Window.orderBy(F.col(period).asc_nulls_first())
    with_prior = agg.withColumn("_p", F.lag("_s").over(w))
    pct = F.try_divide((F.col("_s") - F.col("_p")).cast("double"), F.col("_p").cast("double")) * F.lit(100.0)
    return with_prior.select(
        period, money("_s").alias(total), money("_p").alias(prior), F.round(pct, 2).alias(growth)
    ).orderBy(F.col(period).asc_nulls_first())


def yearly_growth(f: DataFrame) -> DataFrame:
    """Year-over-year sales growth, oldest year first."""
    agg = f.groupBy("order_year").agg(F.sum("sales").alias("_s"))
    return growth_table(agg, "order_year", "total_sales", "prior_year_sales", "yoy_growth_pct")


YEARLY_GROWTH_SQL = CLEANED_FACT_CTE + """
SELECT order_year, CAST(round(s, 2) AS DECIMAL(38,2)) AS total_sales, CAST(round(p, 2) AS DECIMAL(38,2)) AS prior_year_sales,
       round((CAST(s AS DOUBLE) - CAST(p AS DOUBLE)) / nullif(CAST(p AS DOUBLE), 0) * 100, 2) AS yoy_growth_pct
FROM (SELECT order_year, s, lag(s) OVER (ORDER BY order_year NULLS FIRST) AS p
      FROM (SELECT order_year, sum(sales) AS s FROM f GROUP BY order_year))
ORDER BY order_year NULLS FIRST"""

# The twelve questions of the business report, in report order, with default arguments.
BUSINESS_QUESTIONS = {
    "bq01_top_products": top_products,
    "bq02_top_customers": top_customers,
    "bq03_monthly_trend": monthly_trend,
    "bq04_region_share": region_share,
    "bq05_category_performance": category_performance,
    "bq06_top_products_by_average": top_products_by_average,
    "bq07_spend_tiers": spend_tiers,
    "bq08_order_value": order_value,
    "bq09_state_pareto": state_pareto,
    "bq10_subcategory_share": subcategory_share,
    "bq11_ship_mode_performance": ship_mode_performance,
    "bq12_yearly_growth": yearly_growth,
}
