"""Typed order lines and the master table every report is built on.

The master table is the fact table (order lines) inner-joined to both
dimensions on exact keys. Dimensions are deliberately not deduplicated: a key
listed twice multiplies its lines, which is what the reports have always
shown. Small dimensions are broadcast by Spark's own size check; for large ones
the lines of a customer or product are dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import day_first_date, plain_price, profit_decimal
from ordermill.functions.sql_text import day_first_date_sql, plain_price_sql, profit_sql
from ordermill.operators.skew import split_hot_join, spread_join

TYPED_ORDER_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "product_id", "quantity", "price", "discount", "profit",
)
CUSTOMER_COLUMNS = (
    "customer_name", "email", "phone", "address", "segment", "country", "city",
    "customer_state", "postal_code", "region",
)
PRODUCT_COLUMNS = ("category", "sub_category", "product_name", "product_state", "unit_price")
MASTER_COLUMNS = TYPED_ORDER_COLUMNS + CUSTOMER_COLUMNS + PRODUCT_COLUMNS + ("year",)

# From this many rows on, a dimension is taken as too large to broadcast.
LARGE_DIMENSION = 200_000


def normalize_orders(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type raw order lines: both dates, the price and the profit; one row per input row.

    ``carry`` names further raw columns to pass through unchanged.
    """
    return lines.select(
        "row_id",
        "order_id",
        day_first_date("order_date").alias("order_date"),
        day_first_date("ship_date").alias("ship_date"),
        "ship_mode",
        "customer_id",
        "product_id",
        "quantity",
        plain_price("price").alias("price"),
        "discount",
        profit_decimal("profit").alias("profit"),
        *carry,
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Customers with the state column renamed so it cannot clash with products."""
    return customers.select(
        "customer_id", "customer_name", "email", "phone", "address", "segment",
        "country", "city", F.col("state").alias("customer_state"), "postal_code", "region",
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """Products with the state column renamed so it cannot clash with customers."""
    return products.select(
        "product_id", "category", "sub_category", "product_name",
        F.col("state").alias("product_state"), "unit_price",
    )


def _join(df: DataFrame, dim: DataFrame, key: str, hot_key_share: float | None) -> DataFrame:
    if hot_key_share is not None:
        return split_hot_join(df, dim, key, hot_key_share)
    if not dim.isStreaming and dim.limit(LARGE_DIMENSION).count() == LARGE_DIMENSION:
        return spread_join(df, dim, key, by=("row_id",))
    return df.join(dim, key, "inner")


def join_customers(typed_lines: DataFrame, customers: DataFrame,
                   hot_key_share: float | None = None) -> DataFrame:
    """Inner equi-join on customer_id; null and unknown keys drop out, repeats multiply."""
    return _join(typed_lines, customer_dimension(customers), "customer_id", hot_key_share)


def join_products(df: DataFrame, products: DataFrame,
                  hot_key_share: float | None = None) -> DataFrame:
    """Inner equi-join on product_id; null and unknown keys drop out, repeats multiply."""
    return _join(df, product_dimension(products), "product_id", hot_key_share)


def build_master(lines: DataFrame, customers: DataFrame, products: DataFrame,
                 hot_key_share: float | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The master table: typed lines joined to customers and products, plus the order year.

    By default small dimensions are left to Spark, which broadcasts them, and the
    lines of each key of a large one are spread over tasks. ``hot_key_share`` instead
    joins keys holding at least that share of the lines through a broadcast
    of only their dimension rows, for dimensions too large to broadcast whole.
    ``carry`` keeps further order-line columns after the master columns.
    """
    typed = normalize_orders(lines, carry)
    joined = join_products(join_customers(typed, customers, hot_key_share), products,
                           hot_key_share)
    return joined.withColumn("year", F.year("order_date")).select(*MASTER_COLUMNS, *carry)


def register_master(master: DataFrame, name: str = "master_table") -> DataFrame:
    """Expose the master table to SQL under ``name`` and return it."""
    master.createOrReplaceTempView(name)
    return master


# Reference SQL (DuckDB) for the typing rules and the master table, over views
# named order_lines, customers and products.
TYPED_LINES_CTE = f"""
typed AS (
  SELECT row_id, order_id,
         {day_first_date_sql("order_date")} AS order_date,
         {day_first_date_sql("ship_date")} AS ship_date,
         ship_mode, customer_id, product_id, quantity,
         {plain_price_sql("price")} AS price,
         discount,
         {profit_sql("profit")} AS profit
  FROM order_lines
)"""

MASTER_CTE = TYPED_LINES_CTE + r""",
master AS (
  SELECT t.row_id, t.order_id, t.order_date, t.ship_date, t.ship_mode, t.customer_id,
         t.product_id, t.quantity, t.price, t.discount, t.profit,
         c.customer_name, c.email, c.phone, c.address, c.segment, c.country, c.city,
         c.state AS customer_state, c.postal_code, c.region,
         p.category, p.sub_category, p.product_name, p.state AS product_state, p.unit_price,
         CAST(year(t.order_date) AS INTEGER) AS year
  FROM typed t
  JOIN customers c ON t.customer_id = c.customer_id
  JOIN products p ON t.product_id = p.product_id
)"""

NORMALIZE_ORDERS_SQL = "WITH " + TYPED_LINES_CTE + "\nSELECT * FROM typed"
MASTER_TABLE_SQL = "WITH " + MASTER_CTE + "\nSELECT * FROM master"

JOIN_CUSTOMERS_SQL = "WITH " + TYPED_LINES_CTE + """
SELECT t.*, c.customer_name, c.email, c.phone, c.address, c.segment, c.country, c.city,
       c.state AS customer_state, c.postal_code, c.region
FROM typed t JOIN customers c ON t.customer_id = c.customer_id"""

JOIN_PRODUCTS_SQL = "WITH " + TYPED_LINES_CTE + """
SELECT t.*, p.category, p.sub_category, p.product_name, p.state AS product_state, p.unit_price
FROM typed t JOIN products p ON t.product_id = p.product_id"""
