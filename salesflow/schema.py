"""Column layouts, Spark schemas and the business constants of the sales pipeline.

Business constants are module-level defaults; every operator that uses one
takes it as a parameter so a caller can override it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Required dimension headers of a wide weekly export, in their usual order.
DIMENSION_HEADERS = (
    "Customer Gender",
    "Customer Age",
    "Product Category",
    "Sub Category",
    "State",
    "Country",
    "Measure",
)

# Snake-case column name for each dimension header.
DIMENSION_COLUMNS = {
    "Customer Gender": "customer_gender",
    "Customer Age": "customer_age",
    "Product Category": "product_category",
    "Sub Category": "sub_category",
    "State": "state",
    "Country": "country",
    "Measure": "measure",
}

# Measure labels expected in the `Measure` column and the fact column each one fills.
MEASURES = {
    "Revenue": "revenue",
    "Cost": "cost",
    "Quantity": "quantity",
    "Unit Cost": "unit_cost",
    "Unit Price": "unit_price",
}

MEASURE_COLUMNS = ("cost", "quantity", "revenue", "unit_cost", "unit_price")

# Business key of a fact row: one segment in one week.
BUSINESS_KEY = (
    "customer_gender",
    "customer_age",
    "product_category",
    "sub_category",
    "state",
    "country",
    "week_start_date",
)

# City names that exports sometimes file in the State column.
CITIES_FILED_AS_STATE = ("Chicago", "Miami")

# Age band edges (closed on the right) and their labels: (0,24], (24,34], ... (64,120].
AGE_EDGES = (0, 24, 34, 44, 54, 64, 120)
AGE_LABELS = ("17-24", "25-34", "35-44", "45-54", "55-64", "65+")

GEO_CITY = "City Filed as State"
GEO_CLEAN = "Clean"
STATE_MISSING = "No State"
STATE_PRESENT = "Has State"

# Exclusion reasons of the audit, in the order they are tested.
REASON_NO_STATE = "Excluded: no state"
REASON_CITY = "Excluded: city as state"
REASON_ZERO_REVENUE = "Flagged: zero revenue"
REASON_OUT_OF_SCOPE = "Excluded: sub-category not in scope"

FACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_gender", T.StringType()),
        T.StructField("customer_age", T.IntegerType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("week_start_date", T.DateType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("sale_year", T.IntegerType()),
        T.StructField("sale_quarter", T.IntegerType()),
        T.StructField("sale_month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("week_num", T.IntegerType()),
        T.StructField("gross_profit", T.DoubleType()),
        T.StructField("margin_pct", T.DoubleType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("geo_flag", T.StringType()),
        T.StructField("state_flag", T.StringType()),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

WEEKLY_FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("customer_gender", T.StringType()),
        T.StructField("customer_age", T.IntegerType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("week_start_date", T.DateType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("uploaded_by", T.StringType()),
    ]
)

SHEET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)
