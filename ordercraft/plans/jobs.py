"""Jobs that write: the cleaned fact table, CSV export, views, the star-schema
warehouse, its bootstrap, and the business report.

Each job computes the cleaned fact once.  Later steps read the written table back
(or files staged in the session's shared checkpoint folder), so the
cleaning plan never runs twice and every step after a write has a short lineage."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordercraft.plans import business as _business
from ordercraft.plans.business import BUSINESS_QUESTIONS
from ordercraft.plans.clean import CLEANED_FACT_CTE, clean_order_lines, cleaning_stages, duplicate_counts
from ordercraft.plans.explore import dim_customers, dim_products, unique_key_check
from ordercraft.plans.views import VIEW_SQL
from ordercraft.schema import FACT_SCHEMA
from ordercraft.sources.csv_files import read_csv, write_csv
from ordercraft.sources.csv_text import read_csv_exports
from ordercraft.sources.warehouse import CATALOG_LOCK, Version, Warehouse

log = logging.getLogger(__name__)

FACT_TABLE = "order_lines"
CUSTOMERS_TABLE = "customers"
PRODUCTS_TABLE = "products"
WAREHOUSE_TABLES = (FACT_TABLE, CUSTOMERS_TABLE, PRODUCTS_TABLE)


class DuplicateKeyError(ValueError):
    """A dimension has a repeated non-null key."""


@dataclass(frozen=True)
class CleaningReport:
    fact: DataFrame  # the saved fact table, read back by name
    report: DataFrame  # one row: postal codes, dates left null; duplicates found and removed


def clean_and_save(raw: DataFrame, target: Warehouse | Version, table: str = FACT_TABLE, partition_by=("order_year",)) -> CleaningReport:
    """Clean raw lines, save the fact as ``table`` (replacing it) and report the
    nulls left in postal_code, order_date and ship_date and the duplicate rows found
    and removed.  Spark counts them while it writes the table, so the report takes no pass
    of its own; it is logged as well.
    The table is partitioned by order year so year filters skip whole folders."""
    st = cleaning_stages(raw)
    found, removed = duplicate_counts()
    counts = Observation(f"cleaning of {table}")
    counted = st.counted.observe(
        counts,
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in ("postal_code", "order_date", "ship_date")],
        found.alias("duplicate_rows_found"), removed.alias("duplicate_rows_removed"),
    )
    saved = target.save_table(counted.select(*st.fact.columns), table, partition_by).select(*st.fact.columns)
    st.drop()
    log.info("%s cleaned: %s", table, counts.get)
    report = raw.sparkSession.createDataFrame([tuple(counts.get.values())], ", ".join(f"{c} bigint" for c in counts.get))
    return CleaningReport(saved, report)


def table_overwrite(fact: DataFrame, warehouse: Warehouse, name: str = FACT_TABLE, partition_by=()) -> DataFrame:
    """Save ``fact`` as table ``name``, replacing any earlier one, and return the
    table read back by name (optionally partitioned, e.g. by order_year)."""
    saved = warehouse.save_table(fact, name, partition_by)
    return saved.select(*fact.columns)


def load_export_files(spark: SparkSession, path: str, warehouse: Warehouse, name: str = FACT_TABLE) -> DataFrame:
    """Clean the CSV export files under ``path`` and save them as table ``name``, replacing
    any earlier one.  Malformed lines go to the table ``<name>_quarantine`` with their file
    and text."""
    parsed = read_csv_exports(spark, path)
    warehouse.save_table(parsed.quarantine, f"{name}_quarantine")
    return table_overwrite(clean_order_lines(parsed.rows), warehouse, name)


def csv_export(fact: DataFrame, path: str) -> DataFrame:
    """Write ``fact`` as CSV files (header per file, replacing the folder) and return
    the folder read back with the fact's declared schema.  Raises if the read-back
    row count differs from the source."""
    write_csv(fact, path)
    back = read_csv(fact.sparkSession, path, FACT_SCHEMA).select(*fact.columns)
    source_rows = fact.count()
    written_rows = back.count()
    if source_rows != written_rows:
        raise RuntimeError(f"CSV export of {path} read back {written_rows} rows, expected {source_rows}")
    return back


def create_views(version: Version, fact_table: str = FACT_TABLE) -> None:
    """Create or replace the five summary views over the version's fact."""
    for name, sql in VIEW_SQL.items():
        version.create_view(name, sql.format(fact=version.qualified(fact_table)))


def register_views(warehouse: Warehouse, fact_table: str = FACT_TABLE) -> DataFrame:
    """Create or replace the five summary views over the saved fact; returns
    (view_name, row_count) counted through the views themselves."""
    version = warehouse.current(fact_table)
    create_views(version, fact_table)
    return version.row_counts(list(VIEW_SQL)).select(F.col("name").alias("view_name"), "row_count")


def save_dimensions(fact: DataFrame, version: Version) -> None:
    """Save the customer and product dimensions; neither is written if a key repeats."""
    dimensions = {CUSTOMERS_TABLE: (dim_customers(fact), "customer_id"), PRODUCTS_TABLE: (dim_products(fact), "product_id")}
    for dim, key in dimensions.values():
        repeated = unique_key_check(dim, key).limit(5).collect()
        if repeated:
            raise DuplicateKeyError(f"{key} repeats in the dimension: {[r.key_value for r in repeated]}")
    for name, (dim, _) in dimensions.items():
        version.save_table(dim, name)


def build_warehouse(raw: DataFrame, warehouse: Warehouse, source: str = "") -> DataFrame:
    """Build the star schema from raw lines: the cleaned fact, the customer and product
    dimensions (checked for unique keys before they are written), and the five
    views.  They replace those of the last build all at once.  Returns (table_name,
    row_count) of the three written tables."""
    with warehouse.new_version(source) as new:
        save_dimensions(clean_and_save(raw, new, FACT_TABLE).fact, new)
        create_views(new)
        new.count_tables()
    return raw.sparkSession.createDataFrame([(t, new.tables[t]) for t in WAREHOUSE_TABLES], "table_name string, row_count bigint")


def warehouse_summary(warehouse: Warehouse) -> DataFrame:
    """Tables and views of the warehouse: object_type, name and, for tables, the row
    count; views first, then tables, each by name."""
    version = warehouse.current()
    objects = version.objects() if version else []
    listing = warehouse.spark.createDataFrame(objects, "object_type string, name string")
    counts = version.row_counts([n for t, n in objects if t == "table"]) if version else listing.select("name", F.lit(0).alias("row_count"))
    out = listing.join(counts, "name", "left").select("object_type", "name", F.col("row_count").cast("bigint"))
    return out.orderBy(F.when(F.col("object_type") == "view", 0).otherwise(1), "name")


def warehouse_is_complete(warehouse: Warehouse, source: str) -> bool:
    """True when the warehouse in use was built from ``source`` and every table and view
    is there with the row count that the build recorded."""
    if warehouse.source() != source:
        return False
    try:
        version = warehouse.current()
        complete = set(WAREHOUSE_TABLES) <= set(version.tables) and set(VIEW_SQL) <= set(version.views)
        return complete and {r.name: r.row_count for r in version.row_counts(list(version.tables)).collect()} == version.tables
    except (AnalysisException, Py4JJavaError):  # files are missing
        return False


def warehouse_bootstrap(raw: DataFrame, warehouse: Warehouse, source: str) -> DataFrame:
    """Build the warehouse only when it is missing, incomplete or built from another
    source; otherwise reuse it.  A run stopped half-way publishes nothing, so the next run
    builds every table.  Returns the warehouse summary."""
    if not warehouse_is_complete(warehouse, source):
        build_warehouse(raw, warehouse, source)
    return warehouse_summary(warehouse)


def business_report(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run the twelve business questions with default arguments over one cleaned
    fact, write each result as a table named after the question (replacing earlier
    results) and return (question, row_count) counted from the written tables.

    Cleaning stages the typed lines as Parquet, so each question scans only its own
    columns instead of cleaning again."""
    stages = cleaning_stages(raw)
    with warehouse.new_version() as new:
        for question, fn in BUSINESS_QUESTIONS.items():
            new.save_table(fn(stages.fact), question)
    stages.drop()
    return new.row_counts(list(BUSINESS_QUESTIONS)).select(F.col("name").alias("question"), "row_count")


def run_sql(spark: SparkSession, warehouse: Warehouse, sql: str, params: dict | None = None) -> DataFrame:
    """Run caller SQL over the tables and views in use, all of one version, with named bind values
    (``:name`` markers, usable in WHERE, HAVING and LIMIT)."""
    with CATALOG_LOCK:  # table names are resolved here; the caller's database stays
        before = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(warehouse.current().database)
        try:
            return spark.sql(sql, args=params or {})
        finally:
            spark.catalog.setCurrentDatabase(before)


def export_folder(warehouse: Warehouse, name: str) -> str:
    """A folder for exported files beside the warehouse tables."""
    return os.path.join(warehouse.root, "exports", name)


# Reference SQL (DuckDB) of the job outputs over the raw lines.
_TABLE_COUNTS = """
SELECT 'order_lines' AS table_name, count(*) AS row_count FROM f
UNION ALL SELECT 'customers', count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM f
UNION ALL SELECT 'products', count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM f"""

BUILD_WAREHOUSE_SQL = CLEANED_FACT_CTE + _TABLE_COUNTS

_VIEW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({sql.format(fact='f')})) AS row_count"
    for name, sql in VIEW_SQL.items()
)

REGISTER_VIEWS_SQL = CLEANED_FACT_CTE + _VIEW_COUNTS

WAREHOUSE_SUMMARY_SQL = CLEANED_FACT_CTE + ", t AS (" + _TABLE_COUNTS + ") " + " UNION ALL ".join(
    f"SELECT 'view' AS object_type, '{name}' AS name, CAST(NULL AS BIGINT) AS row_count" for name in sorted(VIEW_SQL)
) + " UNION ALL SELECT 'table', table_name, row_count FROM t"

_QUESTION_SQL = {
    "bq01_top_products": _business.TOP_PRODUCTS_SQL,
    "bq02_top_customers": _business.TOP_CUSTOMERS_SQL,
    "bq03_monthly_trend": _business.MONTHLY_TREND_SQL,
    "bq04_region_share": _business.REGION_SHARE_SQL,
    "bq05_category_performance": _business.CATEGORY_PERFORMANCE_SQL,
    "bq06_top_products_by_average": _business.TOP_PRODUCTS_BY_AVERAGE_SQL,
    "bq07_spend_tiers": _business.SPEND_TIERS_SQL,
    "bq08_order_value": _business.ORDER_VALUE_SQL,
    "bq09_state_pareto": _business.STATE_PARETO_SQL,
    "bq10_subcategory_share": _business.SUBCATEGORY_SHARE_SQL,
    "bq11_ship_mode_performance": _business.SHIP_MODE_PERFORMANCE_SQL,
    "bq12_yearly_growth": _business.YEARLY_GROWTH_SQL,
}

BUSINESS_REPORT_SQL = CLEANED_FACT_CTE + " UNION ALL ".join(
    f"SELECT '{name}' AS question, (SELECT count(*) FROM ({sql[len(CLEANED_FACT_CTE):]})) AS row_count"
    for name, sql in _QUESTION_SQL.items()
)

CLEANING_REPORT_SQL = CLEANED_FACT_CTE + """,
g AS (SELECT count(*) AS n FROM imputed
      GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state,
               postal_code, region, product_id, category, sub_category, product_name, sales)
SELECT count(*) AS fact_rows, count_if(postal_code IS NULL) AS postal_code_nulls,
       count_if(order_date IS NULL) AS order_date_nulls, count_if(ship_date IS NULL) AS ship_date_nulls,
       (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM g)::BIGINT AS duplicate_rows_found,
       (SELECT coalesce(sum(n - 1), 0) FROM g)::BIGINT AS duplicate_rows_removed
FROM f"""
