"""Data-quality and distribution queries over the raw lines and the cleaned fact:
profiles, missing values, cleaning steps one at a time, outlier fences, histograms,
density, box plots and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.operators import cleaning as C
from ordercraft.operators import distributions as D
from ordercraft.operators import profiling as P
from ordercraft.plans.clean import CLEANED_FACT_CTE, SALES_TRIMMED_SQL, cleaning_stages, date_sql, title_sql
from ordercraft.schema import CATEGORICAL_COLUMNS, RAW_COLUMNS, RAW_TEXT_COLUMNS
from ordercraft.session import stage_table

DESCRIBED_FACT_COLUMNS = (
    "row_id", "postal_code", "sales", "order_year", "order_month", "shipping_days", "sales_capped", "shipping_days_capped",
)
CORRELATED_COLUMNS = ("sales", "sales_capped", "postal_code", "shipping_days", "order_year", "order_month")


def _sql_list(items) -> str:
    return ", ".join(items)


# ---------------------------------------------------------------- profiles of the raw lines

def column_profile(raw: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of every raw column, with the row count."""
    return P.column_profile(raw.select(*RAW_COLUMNS))


COLUMN_PROFILE_SQL = (
    "WITH c AS (SELECT count(*) AS r, "
    + _sql_list(f"count({c}) AS c{i}" for i, c in enumerate(RAW_COLUMNS))
    + " FROM order_lines_raw) SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
        f"'{'bigint' if c == 'row_id' else 'string'}' AS data_type, c{i} AS non_null_count, r AS row_count FROM c"
        for i, c in enumerate(RAW_COLUMNS)
    )
    + ")"
)


def describe_text(raw: DataFrame) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency per raw text column."""
    return P.describe_text(raw, RAW_TEXT_COLUMNS)


DESCRIBE_TEXT_SQL = f"""
WITH u AS (UNPIVOT (SELECT {_sql_list(RAW_TEXT_COLUMNS)} FROM order_lines_raw)
           ON {_sql_list(RAW_TEXT_COLUMNS)} INTO NAME column_name VALUE value),
n AS (SELECT column_name, value, count(*) AS k FROM u GROUP BY ALL),
s AS (SELECT column_name, sum(k) AS cnt, count(*) AS uniq, arg_min(value, (-k, value)) AS top, max(k) AS freq
      FROM n GROUP BY column_name),
names AS (SELECT unnest([{_sql_list(f"'{c}'" for c in RAW_TEXT_COLUMNS)}]) AS column_name)
SELECT names.column_name, CAST(coalesce(cnt, 0) AS BIGINT) AS count, CAST(coalesce(uniq, 0) AS BIGINT) AS "unique",
       top, CAST(freq AS BIGINT) AS freq
FROM names LEFT JOIN s USING (column_name)"""


def missing_report(raw: DataFrame) -> DataFrame:
    """Null count and percent per raw column with gaps, largest first."""
    return P.missing_report(raw.select(*RAW_COLUMNS))


MISSING_REPORT_SQL = (
    "WITH c AS (SELECT count(*) AS r, "
    + _sql_list(f"count_if({c} IS NULL) AS m{i}" for i, c in enumerate(RAW_COLUMNS))
    + " FROM order_lines_raw), u AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, m{i} AS missing_count, r FROM c" for i, c in enumerate(RAW_COLUMNS))
    + ") SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count, round(missing_count * 100.0 / r, 2) AS missing_pct"
    " FROM u WHERE missing_count > 0 ORDER BY missing_count DESC"
)


def missingness_map(raw: DataFrame, width: int = 10000) -> DataFrame:
    """Null counts per band of ``width`` row ids and raw column."""
    return P.missingness_map(raw.select(*RAW_COLUMNS), width)


MISSINGNESS_MAP_SQL = (
    "WITH b AS (SELECT CAST(floor(row_id / 10000) AS BIGINT) AS band, "
    + _sql_list(f"count_if({c} IS NULL) AS m{i}" for i, c in enumerate(RAW_COLUMNS))
    + " FROM order_lines_raw GROUP BY 1), u AS ("
    + " UNION ALL ".join(f"SELECT band, '{c}' AS column_name, m{i} AS missing_count FROM b" for i, c in enumerate(RAW_COLUMNS))
    + ") SELECT band, column_name, CAST(missing_count AS BIGINT) AS missing_count FROM u WHERE missing_count > 0"
)


# ---------------------------------------------------------------- cleaning steps one at a time

def impute_group_mode(raw: DataFrame) -> DataFrame:
    """Raw lines with postal codes parsed and missing ones filled by the (city, state) mode."""
    return C.impute_postal_codes(raw.select(*RAW_COLUMNS))


IMPUTE_GROUP_MODE_SQL = CLEANED_FACT_CTE + "SELECT * FROM imputed"


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """Imputed lines without repeats, keeping the lowest row_id of each group."""
    return C.dedup_keep_first(impute_group_mode(raw), "row_id")


DEDUP_KEEP_FIRST_SQL = CLEANED_FACT_CTE + "SELECT * FROM deduplicated"


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Every imputed line that has a duplicate, in compared-column order.

    The duplicates are a small share of the lines; they are staged once so the
    ordering samples and sorts only them instead of re-running the imputation and
    the join."""
    members = stage_table(C.duplicate_members(impute_group_mode(raw), "row_id"), "duplicate-rows")
    keys = [c for c in members.columns if c != "row_id"]
    return members.orderBy(*[F.col(c).asc_nulls_first() for c in keys], F.col("row_id"))


DUPLICATE_ROWS_SQL = CLEANED_FACT_CTE + f"""
SELECT i.* FROM imputed i JOIN (
  SELECT {_sql_list(RAW_TEXT_COLUMNS)} FROM imputed GROUP BY ALL HAVING count(*) > 1) d
ON {' AND '.join(f'i.{c} IS NOT DISTINCT FROM d.{c}' for c in RAW_TEXT_COLUMNS)}"""


def coerce_types(raw: DataFrame) -> DataFrame:
    """Every raw line with dates, postal code and sales parsed; bad values null."""
    return C.coerce_types(raw.select(*RAW_COLUMNS))


COERCE_TYPES_SQL = f"""
SELECT row_id, order_id, {date_sql('order_date')} AS order_date, {date_sql('ship_date')} AS ship_date,
       ship_mode, customer_id, customer_name, segment, country, city, state,
       CASE WHEN regexp_full_match(postal_code, '[0-9]+(\\.0+)?')
            THEN TRY_CAST(regexp_extract(postal_code, '^([0-9]+)', 1) AS BIGINT) END AS postal_code,
       region, product_id, category, sub_category, product_name,
       CASE WHEN regexp_full_match({SALES_TRIMMED_SQL}, '-?[0-9]+(\\.[0-9]{{1,4}})?')
            THEN TRY_CAST({SALES_TRIMMED_SQL} AS DECIMAL(18,4)) END AS sales
FROM order_lines_raw"""


def normalize_text(raw: DataFrame) -> DataFrame:
    """row_id and the eight categorical columns stripped and title-cased."""
    return C.normalize_text(raw.select("row_id", *CATEGORICAL_COLUMNS))


NORMALIZE_TEXT_SQL = (
    "SELECT row_id, " + _sql_list(f"{title_sql(c)} AS {c}" for c in CATEGORICAL_COLUMNS) + " FROM order_lines_raw"
)


def date_features(raw: DataFrame) -> DataFrame:
    """row_id and the five date features of every raw line."""
    typed = C.coerce_types(raw.select("row_id", "order_date", "ship_date"))
    return typed.select("row_id", *C.date_feature_columns())


DATE_FEATURES_SQL = f"""
SELECT row_id, CAST(year(od) AS INTEGER) AS order_year, CAST(month(od) AS INTEGER) AS order_month,
       strftime(od, '%Y-%m') AS order_year_month, dayname(od) AS order_day_of_week,
       CAST(date_diff('day', od, sd) AS INTEGER) AS shipping_days
FROM (SELECT row_id, {date_sql('order_date')} AS od, {date_sql('ship_date')} AS sd FROM order_lines_raw)"""


def iqr_outliers(raw: DataFrame) -> DataFrame:
    """Fences, outlier count and rate for sales and shipping days (cleaning steps 1-5)."""
    return C.iqr_fences(cleaning_stages(raw).typed, ("sales", "shipping_days"))


IQR_OUTLIERS_SQL = CLEANED_FACT_CTE + """,
long AS (SELECT 'sales' AS column_name, CAST(sales AS DOUBLE) AS v FROM featured
         UNION ALL SELECT 'shipping_days', CAST(shipping_days AS DOUBLE) FROM featured),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count(*) AS rows
      FROM long GROUP BY column_name),
b AS (SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, rows FROM q)
SELECT b.column_name, q1, q3, iqr, lower, upper, CAST(count_if(v < lower OR v > upper) AS BIGINT) AS outlier_count,
       count_if(v < lower OR v > upper) / max(rows) AS outlier_rate
FROM b JOIN long USING (column_name) GROUP BY b.column_name, q1, q3, iqr, lower, upper"""


def iqr_flag_and_cap(raw: DataFrame) -> DataFrame:
    """row_id, sales and shipping days with their outlier flags and capped copies."""
    return flags_of_fact(cleaning_stages(raw).fact)


def flags_of_fact(fact: DataFrame) -> DataFrame:
    """The outlier columns of a cleaned fact with their row_id and values."""
    return fact.select(
        "row_id", "sales", "sales_outlier_flag", "sales_capped",
        "shipping_days", "shipping_days_outlier_flag", "shipping_days_capped",
    )


IQR_FLAG_AND_CAP_SQL = CLEANED_FACT_CTE + """
SELECT row_id, sales, sales_outlier_flag, sales_capped, shipping_days, shipping_days_outlier_flag, shipping_days_capped FROM f"""


# ---------------------------------------------------------------- fact statistics

def describe_numeric(f: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of the fact's numeric columns."""
    return P.describe_numeric(f, DESCRIBED_FACT_COLUMNS)


DESCRIBE_NUMERIC_SQL = CLEANED_FACT_CTE + ", long AS (" + " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM f" for i, c in enumerate(DESCRIBED_FACT_COLUMNS)
) + """)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY pos, column_name ORDER BY pos"""


def sales_histogram(f: DataFrame, bins: int = 50) -> DataFrame:
    """Line sales in ``bins`` equal-width bins."""
    return D.histogram(f, "sales", bins)


SALES_HISTOGRAM_SQL = CLEANED_FACT_CTE + """,
s AS (SELECT CASE WHEN min(sales) = max(sales) THEN min(sales) - 0.5 ELSE min(sales) END::DOUBLE AS lo,
             CASE WHEN min(sales) = max(sales) THEN max(sales) + 0.5 ELSE max(sales) END::DOUBLE AS hi
      FROM f HAVING count(sales) > 0),
w AS (SELECT lo, (hi - lo) / 50 AS width FROM s),
c AS (SELECT least(floor((sales::DOUBLE - lo) / width), 49)::INTEGER AS bin, count(*) AS n
      FROM f CROSS JOIN w WHERE sales IS NOT NULL GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * width AS bin_start, lo + g.bin * width + width AS bin_end,
       coalesce(n, 0)::BIGINT AS line_count
FROM w CROSS JOIN (SELECT range AS bin FROM range(50)) g LEFT JOIN c ON c.bin = g.bin"""


def sales_density(f: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of line sales on ``points`` points, scaled to a 50-bin histogram."""
    return D.kernel_density(f, "sales", points, 50)


SALES_DENSITY_SQL = CLEANED_FACT_CTE + """,
v AS (SELECT sales::DOUBLE AS x FROM f WHERE sales IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT g.range::INTEGER AS point, lo + g.range * (hi - lo) / 199 AS x, n, sd * pow(n, -0.2) AS h, lo, hi
      FROM s CROSS JOIN range(200) g WHERE n >= 2 AND sd > 0 AND hi > lo)
SELECT point, p.x, sum(exp(-pow(p.x - v.x, 2) / (2 * h * h))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density,
       sum(exp(-pow(p.x - v.x, 2) / (2 * h * h))) / (any_value(n) * any_value(h) * sqrt(2 * pi()))
         * any_value(n) * (any_value(hi) - any_value(lo)) / 50 AS scaled_count
FROM p CROSS JOIN v GROUP BY point, p.x"""


def shipping_days_histogram(f: DataFrame) -> DataFrame:
    """Lines per whole number of shipping days."""
    return D.value_counts(f, "shipping_days", "line_count")


SHIPPING_DAYS_HISTOGRAM_SQL = CLEANED_FACT_CTE + """
SELECT shipping_days, count(*) AS line_count FROM f WHERE shipping_days IS NOT NULL GROUP BY shipping_days"""


def sales_box_stats(f: DataFrame) -> DataFrame:
    """Box-plot numbers of sales on the raw scale and on the log(1 + sales) scale."""
    raw_scale = f.select(F.lit("raw").alias("scale"), F.col("sales").cast("double").alias("value"))
    log_scale = f.where(F.col("sales") > -1).select(F.lit("log1p").alias("scale"), F.log1p(F.col("sales").cast("double")).alias("value"))
    return D.box_stats(raw_scale.unionByName(log_scale), "value", by=["scale"])


SALES_BOX_STATS_SQL = CLEANED_FACT_CTE + """,
v AS (SELECT 'raw' AS scale, sales::DOUBLE AS x FROM f WHERE sales IS NOT NULL
      UNION ALL SELECT 'log1p', ln(1 + sales::DOUBLE) FROM f WHERE sales > -1),
q AS (SELECT scale, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY scale)
SELECT q.scale, n, q1, median, q3, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM q JOIN v USING (scale) GROUP BY q.scale, n, q1, median, q3"""


def category_box_stats(f: DataFrame) -> DataFrame:
    """Box-plot numbers of line sales per category, highest median first."""
    lines = f.where(F.col("category").isNotNull() & F.col("sales").isNotNull())
    out = D.box_stats(lines, "sales", by=["category"])
    return out.select("category", "n", "q1", "median", "q3", "whisker_low", "whisker_high").orderBy(
        F.col("median").desc(), "category"
    )


CATEGORY_BOX_STATS_SQL = CLEANED_FACT_CTE + """,
v AS (SELECT category, sales::DOUBLE AS x FROM f WHERE category IS NOT NULL AND sales IS NOT NULL),
q AS (SELECT category, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY category)
SELECT q.category, n, q1, median, q3, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM q JOIN v USING (category) GROUP BY q.category, n, q1, median, q3 ORDER BY median DESC"""


def correlation_matrix(f: DataFrame) -> DataFrame:
    """Pearson correlations between sales, capped sales, postal code, shipping days, year and month."""
    return D.correlation_matrix(f, CORRELATED_COLUMNS)


CORRELATION_MATRIX_SQL = CLEANED_FACT_CTE + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{a}' AS column_x, '{b}' AS column_y, CASE WHEN regr_count({b}::DOUBLE, {a}::DOUBLE) >= 2 "
    f"AND regr_sxx({b}::DOUBLE, {a}::DOUBLE) > 0 AND regr_syy({b}::DOUBLE, {a}::DOUBLE) > 0 THEN "
    + ("1.0" if a == b else f"regr_sxy({b}::DOUBLE, {a}::DOUBLE) / sqrt(regr_sxx({b}::DOUBLE, {a}::DOUBLE) * regr_syy({b}::DOUBLE, {a}::DOUBLE))")
    + " END AS correlation FROM f"
    for a in CORRELATED_COLUMNS for b in CORRELATED_COLUMNS
) + ")"
