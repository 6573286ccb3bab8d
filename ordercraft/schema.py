"""Column names and declared schemas of the order-line tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 text columns of a raw order line, in export order (after row_id).
RAW_TEXT_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id",
    "category", "sub_category", "product_name", "sales",
]
RAW_COLUMNS = ["row_id", *RAW_TEXT_COLUMNS]

# Categorical columns that are stripped and title-cased during cleaning.
CATEGORICAL_COLUMNS = [
    "ship_mode", "segment", "country", "city", "state", "region", "category", "sub_category",
]

# Header names of the CSV export, in column order.
CSV_HEADER_NAMES = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "Country", "City", "State", "Postal Code", "Region",
    "Product ID", "Category", "Sub-Category", "Product Name", "Sales",
]

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)

UPDATES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("delivered_at", T.TimestampType())]
    + list(RAW_SCHEMA.fields)
)

CSV_TEXT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

MONEY = T.DecimalType(18, 4)

# The 27 columns of the cleaned fact table.
FACT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", MONEY),
    T.StructField("order_year", T.IntegerType()),
    T.StructField("order_month", T.IntegerType()),
    T.StructField("order_year_month", T.StringType()),
    T.StructField("order_day_of_week", T.StringType()),
    T.StructField("shipping_days", T.IntegerType()),
    T.StructField("sales_outlier_flag", T.BooleanType()),
    T.StructField("sales_capped", T.DoubleType()),
    T.StructField("shipping_days_outlier_flag", T.BooleanType()),
    T.StructField("shipping_days_capped", T.DoubleType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
