"""The cleaned fact: raw order lines to the 27-column ``order_lines`` table.

The plan has one full shuffle, the deduplication; the postal-code mode lookup is a
map-side combined aggregate joined by broadcast while it is small, and the exact quartiles behind the
outlier fences are small aggregations.  The deduplicated, typed lines are staged
once as Parquet in the shared checkpoint folder because both the fences and the
fact rows read them; everything else is row-wise and runs inside whole-stage code
generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.parse import parse_whole_number
from ordercraft.operators.cleaning import (
    add_date_features,
    coerce_types,
    dedup_keep_first,
    flag_and_cap,
    impute_postal_codes,
    fence_bounds,
    normalize_text,
)
from ordercraft.schema import FACT_COLUMNS, RAW_COLUMNS
from ordercraft.session import drop_staged, stage_table

COPIES = "copies"


def duplicate_counts() -> tuple[Column, Column]:
    """Rows that had a duplicate, and rows that deduplication removed, from ``copies``."""
    n = F.col(COPIES)
    found = F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("bigint")
    return found, F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint")


@dataclass(frozen=True)
class CleaningStages:
    """The intermediate frames of the cleaning, for audits and reviews."""

    typed: DataFrame  # steps 1 to 5, with ``copies``, how many equal lines each one had
    fences: DataFrame  # step 6: interquartile fences
    fact: DataFrame  # the 27-column result
    counted: DataFrame  # the fact with ``copies``

    def drop(self) -> None:
        """Delete the staged lines, once the fact is saved elsewhere."""
        drop_staged(self.typed, self.fences)


def cleaning_stages(raw: DataFrame) -> CleaningStages:
    """Run the six cleaning steps over raw lines (``row_id`` plus 17 text columns)."""
    raw = raw.select(*RAW_COLUMNS)
    imputed = impute_postal_codes(raw)
    deduplicated = dedup_keep_first(imputed, "row_id", copies=COPIES, row_count=raw.count())
    # The typed lines feed the fence quantiles and the fact rows; staging them once
    # keeps the deduplication shuffle from running once per branch.
    typed = stage_table(add_date_features(normalize_text(coerce_types(deduplicated))), "typed-lines")
    # One row per column; staged so later reads of the fact do not recompute them.
    fences = stage_table(fence_bounds(typed, ("sales", "shipping_days")), "fences")
    counted = flag_and_cap(typed, fences, ("sales", "shipping_days")).select(*FACT_COLUMNS, COPIES)
    return CleaningStages(typed, fences, counted.select(*FACT_COLUMNS), counted)


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Raw order lines to the cleaned 27-column fact (one row per kept ``row_id``)."""
    return cleaning_stages(raw).fact


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: postal codes still missing after imputation, rows that have a
    duplicate, rows removed by deduplication, and null order plus ship dates after
    parsing (over the deduplicated rows)."""
    return audit_of_stages(cleaning_stages(raw))


def audit_of_stages(st: CleaningStages) -> DataFrame:
    """:func:`cleaning_audit` over already built stages: one pass over the kept lines, as
    equal lines have the same postal code."""
    found, removed = duplicate_counts()
    return st.typed.agg(
        F.coalesce(F.sum(F.when(F.col("postal_code").isNull(), F.col(COPIES))), F.lit(0)).cast("bigint").alias("postal_code_missing"),
        found.alias("duplicate_rows"), removed.alias("rows_removed"),
        (F.count_if(F.col("order_date").isNull()) + F.count_if(F.col("ship_date").isNull())).cast("bigint").alias("unparsed_dates"),
    )


def imputation_review(raw: DataFrame) -> DataFrame:
    """Lines whose raw postal code was null or not a whole number, with raw city and
    state and the code imputation gave them (null when none was found)."""
    flagged = raw.select(*RAW_COLUMNS).withColumn("_was_missing", parse_whole_number("postal_code").isNull())
    # The flag rides through the imputation, which keeps every input column.
    imputed = impute_postal_codes(flagged)
    return imputed.where("_was_missing").select("row_id", "city", "state", F.col("postal_code").cast("bigint"))


# Reference SQL (DuckDB dialect) of the cleaned fact over a view ``order_lines_raw``.
# It ends with the relation ``f``; query SQL elsewhere appends its own SELECT.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def title_sql(c: str) -> str:
    stripped = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (
        f"array_to_string(list_transform(regexp_extract_all({stripped}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda r: upper(substring(r, 1, 1)) || lower(substring(r, 2))), '')"
    )


def date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
    )


SALES_TRIMMED_SQL = f"regexp_replace(sales, '^{_WS}+|{_WS}+$', '', 'g')"

def cleaned_fact_cte(source: str = "order_lines_raw", preamble: str = "") -> str:
    """The cleaned-fact CTE chain over relation ``source``; ``preamble`` adds CTEs
    (ending with a comma) that ``source`` may refer to."""
    return CLEANED_FACT_TEMPLATE.replace("{preamble}", preamble).replace("{source}", source)


CLEANED_FACT_TEMPLATE = f"""
WITH {{preamble}} p1 AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(postal_code, '[0-9]+(\\.0+)?')
         THEN TRY_CAST(regexp_extract(postal_code, '^([0-9]+)', 1) AS BIGINT) END AS postal_code)
  FROM {{source}}
),
mode_counts AS (
  SELECT city, state, postal_code, count(*) AS n FROM p1
  WHERE postal_code IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
  GROUP BY city, state, postal_code
),
mode_pick AS (
  SELECT city, state, arg_min(postal_code, (-n, postal_code)) AS fill FROM mode_counts GROUP BY city, state
),
imputed AS (
  SELECT p1.* REPLACE (coalesce(p1.postal_code, m.fill) AS postal_code)
  FROM p1 LEFT JOIN mode_pick m ON p1.city = m.city AND p1.state = m.state
),
deduplicated AS (
  SELECT min(row_id) AS row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
         segment, country, city, state, postal_code, region, product_id, category, sub_category,
         product_name, sales
  FROM imputed
  GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
           city, state, postal_code, region, product_id, category, sub_category, product_name, sales
),
typed AS (
  SELECT row_id, order_id, {date_sql('order_date')} AS order_date, {date_sql('ship_date')} AS ship_date,
         {title_sql('ship_mode')} AS ship_mode, customer_id, customer_name, {title_sql('segment')} AS segment,
         {title_sql('country')} AS country, {title_sql('city')} AS city, {title_sql('state')} AS state,
         postal_code, {title_sql('region')} AS region, product_id, {title_sql('category')} AS category,
         {title_sql('sub_category')} AS sub_category, product_name,
         CASE WHEN regexp_full_match({SALES_TRIMMED_SQL}, '-?[0-9]+(\\.[0-9]{{1,4}})?')
              THEN TRY_CAST({SALES_TRIMMED_SQL} AS DECIMAL(18,4)) END AS sales
  FROM deduplicated
),
featured AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
         strftime(order_date, '%Y-%m') AS order_year_month, dayname(order_date) AS order_day_of_week,
         CAST(date_diff('day', order_date, ship_date) AS INTEGER) AS shipping_days
  FROM typed
),
quartiles AS (
  SELECT quantile_cont(CAST(sales AS DOUBLE), 0.25) AS s_q1, quantile_cont(CAST(sales AS DOUBLE), 0.75) AS s_q3,
         quantile_cont(CAST(shipping_days AS DOUBLE), 0.25) AS d_q1, quantile_cont(CAST(shipping_days AS DOUBLE), 0.75) AS d_q3
  FROM featured
),
fences AS (
  SELECT s_q1 - 1.5 * (s_q3 - s_q1) AS s_lo, s_q3 + 1.5 * (s_q3 - s_q1) AS s_hi,
         d_q1 - 1.5 * (d_q3 - d_q1) AS d_lo, d_q3 + 1.5 * (d_q3 - d_q1) AS d_hi
  FROM quartiles
),
f AS (
  SELECT featured.*,
         coalesce(CAST(sales AS DOUBLE) < s_lo OR CAST(sales AS DOUBLE) > s_hi, false) AS sales_outlier_flag,
         CASE WHEN sales IS NOT NULL THEN least(greatest(CAST(sales AS DOUBLE), least(greatest(s_lo, 0), s_hi)),
              greatest(greatest(s_lo, 0), s_hi)) END AS sales_capped,
         coalesce(shipping_days < d_lo OR shipping_days > d_hi, false) AS shipping_days_outlier_flag,
         CASE WHEN shipping_days IS NOT NULL THEN least(greatest(CAST(shipping_days AS DOUBLE),
              least(greatest(d_lo, 0), d_hi)), greatest(greatest(d_lo, 0), d_hi)) END AS shipping_days_capped
  FROM featured CROSS JOIN fences
)
"""

CLEANED_FACT_CTE = cleaned_fact_cte()
CLEANED_FACT_SQL = CLEANED_FACT_CTE + "SELECT * FROM f"

CLEANING_AUDIT_SQL = CLEANED_FACT_CTE + """,
g AS (SELECT count(*) AS n FROM imputed
      GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state,
               postal_code, region, product_id, category, sub_category, product_name, sales)
SELECT (SELECT count_if(postal_code IS NULL) FROM imputed)::BIGINT AS postal_code_missing,
       (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM g)::BIGINT AS duplicate_rows,
       (SELECT coalesce(sum(n - 1), 0) FROM g)::BIGINT AS rows_removed,
       (SELECT count_if(order_date IS NULL) + count_if(ship_date IS NULL) FROM typed)::BIGINT AS unparsed_dates"""

IMPUTATION_REVIEW_SQL = CLEANED_FACT_CTE + """
SELECT p1.row_id, p1.city, p1.state, imputed.postal_code FROM p1 JOIN imputed USING (row_id) WHERE p1.postal_code IS NULL"""
