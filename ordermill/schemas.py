"""Fixed schemas: stored input tables and the field names of the landed files."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored tables as they land for the jobs.
ORDER_LINES_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "product_id", "quantity", "price", "discount", "profit", "source_file", "received_at",
)
CUSTOMERS_COLUMNS = (
    "customer_id", "customer_name", "email", "phone", "address", "segment", "country",
    "city", "state", "postal_code", "region",
)
PRODUCTS_COLUMNS = ("product_id", "category", "sub_category", "product_name", "state", "unit_price")
INPUT_COLUMNS = {
    "order_lines": ORDER_LINES_COLUMNS,
    "customers": CUSTOMERS_COLUMNS,
    "products": PRODUCTS_COLUMNS,
}
TEXT_COLUMNS = {
    "order_lines": {"order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                    "product_id", "price", "source_file"},
    "customers": set(CUSTOMERS_COLUMNS),
    "products": {"product_id", "category", "sub_category", "product_name", "state"},
}

# Field names of order files, in order, with the column each binds to.
ORDER_FIELDS = (
    ("Row ID", "row_id", T.LongType()),
    ("Order ID", "order_id", T.StringType()),
    ("Order Date", "order_date", T.StringType()),
    ("Ship Date", "ship_date", T.StringType()),
    ("Ship Mode", "ship_mode", T.StringType()),
    ("Customer ID", "customer_id", T.StringType()),
    ("Product ID", "product_id", T.StringType()),
    ("Quantity", "quantity", T.LongType()),
    ("Price", "price", T.StringType()),
    ("Discount", "discount", T.DoubleType()),
    ("Profit", "profit", T.DoubleType()),
)
ORDER_FILE_SCHEMA = T.StructType([T.StructField(f, t, True) for f, _, t in ORDER_FIELDS])

# Header of customer workbooks, columns A to K.
CUSTOMER_HEADER = (
    "Customer ID", "Customer Name", "email", "phone", "address", "Segment", "Country",
    "City", "State", "Postal Code", "Region",
)

# Header of product CSV files, which must match exactly and in this order.
PRODUCT_HEADER = ("Product ID", "Category", "Sub-Category", "Product Name", "State",
                  "Price per product")
