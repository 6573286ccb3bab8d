"""Runnable queries: each function takes a SparkSession and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Queries over the cleaned fact clean ``order_lines_raw`` once per session and again when its
files have changed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordercraft.plans import business, explore, forecast, insight, jobs, nightly, operations, quality, views
from ordercraft.plans import incremental as refresh
from ordercraft.operators.cleaning import iqr_fences
from ordercraft.plans.clean import CLEANED_FACT_CTE, CleaningStages, audit_of_stages, cleaning_stages, imputation_review
from ordercraft.plans.incremental import RefreshState
from ordercraft.sources.csv_text import export_load_audit as audit_exports
from ordercraft.sources.csv_text import header_columns, header_name_clashes, parse_csv_lines
from ordercraft.sources.tables import folder_id, input_id, read_order_csv_text, read_order_line_updates, read_order_lines_raw
from ordercraft.sources.warehouse import CATALOG_LOCK, Warehouse
from ordercraft.streaming.monthly_sales import run_monthly_sales_stream


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_order_lines_raw(spark, folder)


# Cleaning stages already built in this process, per (application, input files).
_STAGES: dict[tuple, CleaningStages] = {}


def cleaned_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The 27-column cleaned fact over the folder's raw lines.

    Cleaning stages the deduplicated, typed lines and the fences as Parquet in the
    shared checkpoint folder, so the fact is a scan of those files.  The plan is
    kept per session and input, so the queries of one session clean the raw lines
    once - as a warehouse would - instead of once per query, without caching the
    fact in executor memory."""
    return cleaned_stages(spark, folder).fact


def cleaned_stages(spark: SparkSession, folder: str) -> CleaningStages:
    """The cleaning stages of the folder's raw lines, built once per session."""
    key = (spark.sparkContext.applicationId, input_id(spark, folder, ["order_lines_raw"]))
    stages = _STAGES.get(key)
    if stages is None:
        stages = cleaning_stages(read_order_lines_raw(spark, folder))
        _STAGES[key] = stages
    return stages


def _on_fact(fn, **kwargs):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(cleaned_fact(spark, folder), **kwargs)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


# Summary views
customer_summary = _on_fact(views.customer_summary)
product_summary = _on_fact(views.product_summary)
monthly_summary = _on_fact(views.monthly_summary)
category_summary = _on_fact(views.category_summary)
order_summary = _on_fact(views.order_summary)

# Business questions
top_products = _on_fact(business.top_products)
top_customers = _on_fact(business.top_customers)
monthly_trend = _on_fact(business.monthly_trend)
region_share = _on_fact(business.region_share)
category_performance = _on_fact(business.category_performance)
top_products_by_average = _on_fact(business.top_products_by_average)
spend_tiers = _on_fact(business.spend_tiers)
order_value = _on_fact(business.order_value)
state_pareto = _on_fact(business.state_pareto)
subcategory_share = _on_fact(business.subcategory_share)
ship_mode_performance = _on_fact(business.ship_mode_performance)
yearly_growth = _on_fact(business.yearly_growth)

# Exploration
preview_rows = _on_fact(explore.preview_rows)
project_lines = _on_fact(explore.project_lines)
limit_lines = _on_fact(explore.limit_lines)
top_lines_in_region = _on_fact(explore.top_lines_in_region)
top_lines = _on_fact(explore.top_lines)
top_lines_by_ship_mode = _on_fact(explore.top_lines_by_ship_mode)
seeded_sample = _on_fact(explore.seeded_sample)
dim_customers = _on_fact(explore.dim_customers)
dim_products = _on_fact(explore.dim_products)
star_join = _on_fact(explore.star_join)
above_average_customers = _on_fact(explore.above_average_customers)
category_totals = _on_fact(explore.category_totals)
states_above_threshold = _on_fact(explore.states_above_threshold)
region_category_sales = _on_fact(explore.region_category_sales)
region_totals = _on_fact(explore.region_totals)
ship_mode_orders = _on_fact(explore.ship_mode_orders)
category_stats = _on_fact(explore.category_stats)
headline_kpis = _on_fact(explore.headline_kpis)
weekday_sales = _on_fact(explore.weekday_sales)
ship_mode_share = _on_fact(explore.ship_mode_share)
ship_mode_lead_time = _on_fact(explore.ship_mode_lead_time)
spend_tier_pivot = _on_fact(explore.spend_tier_pivot)
category_levels = _on_fact(explore.category_levels)
top_customers_by_name = _on_fact(explore.top_customers_by_name)
top_decile_share = _on_fact(explore.top_decile_share)
subcategory_rank = _on_fact(explore.subcategory_rank)
monthly_growth = _on_fact(explore.monthly_growth)
monthly_neighbors = _on_fact(explore.monthly_neighbors)
customer_segment_rank = _on_fact(explore.customer_segment_rank)
top_customer_sequence = _on_fact(explore.top_customer_sequence)


customer_retention = _on_fact(insight.customer_retention)
products_bought_together = _on_fact(insight.products_bought_together)
sales_forecast = _on_fact(forecast.sales_forecast)
customer_value_forecast = _on_fact(forecast.customer_value_forecast)
shipping_backlog = _on_fact(operations.shipping_backlog)
dimension_conflicts = _on_fact(operations.dimension_conflicts)


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's deliveries changed the sales already reported per order month."""
    return operations.sales_restatements(raw_lines(spark, folder), read_order_line_updates(spark, folder))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Save the dashboard figures as a table, replacing the old one, and read it back."""
    return saved_tables(spark, folder).save_table(insight.dashboard_cube(cleaned_fact(spark, folder)), "dashboard_cube")


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Update lines delivered over 90 days after their order date, per delivery month."""
    return insight.late_lines(read_order_line_updates(spark, folder), raw_lines(spark, folder))


def export_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file, what became of its lines, and the total sales read."""
    return audit_exports(read_order_csv_text(spark, folder))


def customer_name_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names that occur on more than one row of the customer dimension."""
    return explore.unique_key_check(explore.dim_customers(cleaned_fact(spark, folder)), "customer_name")


# Cleaning steps over the raw lines
def cleaning_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of the cleaning steps."""
    return audit_of_stages(cleaned_stages(spark, folder))


def imputation_review_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that arrived without a usable postal code and the code they received."""
    return imputation_review(raw_lines(spark, folder))


def fact_before_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning steps 1 to 5 (typed, normalised, with date features)."""
    return cleaned_stages(spark, folder).typed


# Data quality and distributions
def _on_raw(fn, **kwargs):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(raw_lines(spark, folder), **kwargs)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


column_profile = _on_raw(quality.column_profile)
describe_text = _on_raw(quality.describe_text)
missing_report = _on_raw(quality.missing_report)
missingness_map = _on_raw(quality.missingness_map)
impute_group_mode = _on_raw(quality.impute_group_mode)
dedup_keep_first = _on_raw(quality.dedup_keep_first)
duplicate_rows = _on_raw(quality.duplicate_rows)
coerce_types = _on_raw(quality.coerce_types)
normalize_text = _on_raw(quality.normalize_text)
date_features = _on_raw(quality.date_features)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Fences, outlier count and rate for sales and shipping days."""
    return iqr_fences(cleaned_stages(spark, folder).typed, ("sales", "shipping_days"))


def iqr_flag_and_cap(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, sales and shipping days with their outlier flags and capped copies."""
    return quality.flags_of_fact(cleaned_fact(spark, folder))


describe_numeric = _on_fact(quality.describe_numeric)
sales_histogram = _on_fact(quality.sales_histogram)
sales_density = _on_fact(quality.sales_density)
shipping_days_histogram = _on_fact(quality.shipping_days_histogram)
sales_box_stats = _on_fact(quality.sales_box_stats)
category_box_stats = _on_fact(quality.category_box_stats)
correlation_matrix = _on_fact(quality.correlation_matrix)


# Sources, sinks and warehouse jobs
INPUT_TABLES = ("order_lines_raw", "order_line_updates", "order_csv_text")


def sales_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The star-schema warehouse of one input folder."""
    return Warehouse(spark, database=f"sales_warehouse_{folder_id(spark, folder)}")


def saved_tables(spark: SparkSession, folder: str) -> Warehouse:
    """Where single results of an input folder are saved, apart from its warehouse."""
    return Warehouse(spark, database=f"sales_tables_{folder_id(spark, folder)}")


def built_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The folder's warehouse, built first if it is missing, incomplete or older than the raw
    lines.  Jobs that need it at the same time wait for one build."""
    wh, source = sales_warehouse(spark, folder), input_id(spark, folder, ["order_lines_raw"])
    with CATALOG_LOCK:
        if not jobs.warehouse_is_complete(wh, source):
            jobs.build_warehouse(raw_lines(spark, folder), wh, source)
    return wh


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records parsed from the raw CSV export lines; malformed lines are left out
    (see :func:`ordercraft.sources.csv_text.parse_csv_lines` for the quarantine)."""
    return parse_csv_lines(read_order_csv_text(spark, folder)).rows


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines with a wrong field count, with file name and line number."""
    return parse_csv_lines(read_order_csv_text(spark, folder)).quarantine


def csv_scan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines read, headers, empty lines, rows parsed and lines quarantined."""
    return parse_csv_lines(read_order_csv_text(spark, folder)).stats


def snake_case_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Header names of the export files and their snake_case column names."""
    names = header_columns(read_order_csv_text(spark, folder))
    clashes = header_name_clashes(names).limit(5).collect()
    if clashes:
        raise ValueError(f"headers map to one column name: {[tuple(r) for r in clashes]}")
    return names


def clean_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw lines, save the fact table and return it read back by name."""
    return jobs.clean_and_save(raw_lines(spark, folder), saved_tables(spark, folder)).fact


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Save the cleaned fact as table order_lines (replacing it) and read it back."""
    return jobs.table_overwrite(cleaned_fact(spark, folder), saved_tables(spark, folder), jobs.FACT_TABLE)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned fact as CSV files and return the files read back."""
    wh = saved_tables(spark, folder)
    return jobs.csv_export(cleaned_fact(spark, folder), jobs.export_folder(wh, "order_lines_csv"))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema from the raw lines; (table_name, row_count)."""
    with CATALOG_LOCK:
        return jobs.build_warehouse(raw_lines(spark, folder), sales_warehouse(spark, folder), input_id(spark, folder, ["order_lines_raw"]))


def warehouse_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse when missing or incomplete, then list it."""
    with CATALOG_LOCK:
        return jobs.warehouse_bootstrap(raw_lines(spark, folder), sales_warehouse(spark, folder), input_id(spark, folder, ["order_lines_raw"]))


def warehouse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and views of the warehouse built from the folder's raw lines."""
    return jobs.warehouse_summary(built_warehouse(spark, folder))


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """(Re)register the five summary views over the warehouse fact; (view_name, row_count)."""
    wh = built_warehouse(spark, folder)
    with CATALOG_LOCK:
        return jobs.register_views(wh)


def business_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the twelve business questions as tables; (question, row_count)."""
    return jobs.business_report(raw_lines(spark, folder), Warehouse(spark, database=f"sales_reports_{folder_id(spark, folder)}"))


# Example of a parameterised query: regional sales of one segment above a threshold.
REGION_SEGMENT_SQL = """
SELECT region, count(DISTINCT order_id) AS orders, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
FROM order_lines
WHERE segment = :segment AND order_year >= :from_year
GROUP BY region
HAVING sum(sales) > :min_sales
ORDER BY total_sales DESC
LIMIT :top"""


# The example query with the binds filled in, as reference SQL (DuckDB) over the raw lines.
REGION_SEGMENT_REFERENCE_SQL = CLEANED_FACT_CTE + """
SELECT region, count(DISTINCT order_id) AS orders, CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS total_sales
FROM f WHERE segment = 'Consumer' AND order_year >= 2016
GROUP BY region HAVING sum(sales) > 1000 ORDER BY total_sales DESC LIMIT 3"""


def parameterized_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run a parameterised SQL query (binds in WHERE, HAVING and LIMIT) over the warehouse."""
    wh = built_warehouse(spark, folder)
    params = {"segment": "Consumer", "from_year": 2016, "min_sales": 1000, "top": 3}
    return jobs.run_sql(spark, wh, REGION_SEGMENT_SQL, params)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every pending update batch and return the refreshed cleaned fact.  The state
    belongs to the base lines, so a later delivery adds to the batches applied before."""
    wh = Warehouse(spark, database=f"sales_refresh_{folder_id(spark, folder)}")
    state = RefreshState(spark, f"{wh.root}/state_{input_id(spark, folder, ['order_lines_raw'])}")
    fact = refresh.incremental_refresh(raw_lines(spark, folder), read_order_line_updates(spark, folder), state)
    return wh.save_table(fact, "order_lines")


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the nightly warehouse up to date with corrections and new export files."""
    # The applied corrections belong to the base lines, so other base lines start anew.
    wh = Warehouse(spark, database=f"sales_nightly_{input_id(spark, folder, ['order_lines_raw'])[:12]}")
    with CATALOG_LOCK:
        return nightly.nightly_refresh(
            raw_lines(spark, folder), read_order_line_updates(spark, folder), read_order_csv_text(spark, folder), wh, input_id(spark, folder, INPUT_TABLES)
        )


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the update batches into monthly sales of the current lines."""
    wh = Warehouse(spark, database="sales_streams")
    return run_monthly_sales_stream(
        spark,
        raw_lines(spark, folder),
        os.path.join(folder, "order_line_updates*.parquet"),
        f"{wh.root}/monthly_totals_{input_id(spark, folder, INPUT_TABLES[:2])}",
        updates_base_path=folder,
    )


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save the cleaned fact and report its rows, the nulls left in postal_code,
    order_date and ship_date, and the duplicate rows found and removed."""
    return jobs.clean_and_save(raw_lines(spark, folder), saved_tables(spark, folder)).report


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered update batch: lines, new lines, corrections and order months touched."""
    return refresh.refresh_changes(raw_lines(spark, folder), read_order_line_updates(spark, folder))
