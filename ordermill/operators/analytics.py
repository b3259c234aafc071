"""Further profit, quantity and timing breakdowns over order lines and the master table.

All are grouped aggregations: Spark aggregates partially on each map task
before the shuffle, so a hot customer or product sends one partial row per
task instead of all its lines. Ranked lists use ``rank() <= k`` filters that
Spark plans with a partial per-task group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import (day_first_date, money, plain_price, profit_decimal,
                                 strip_white_space)
from ordermill.functions.sql_text import plain_price_sql, profit_sql
from ordermill.operators.master import MASTER_CTE, TYPED_LINES_CTE
from ordermill.operators.reports import profit_total


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order over the raw lines: lines, total parsed price, rounded total profit.

    Prices are summed exactly as decimals of their text and converted once, so
    the total does not depend on how lines are spread over tasks. The few that
    no such decimal holds (over 20 integer or 12 fraction digits) are added as doubles.
    """
    price = plain_price("price")
    text = strip_white_space("price")
    exact = F.when(text.rlike(r"^[+-]?[0-9]{1,20}(\.[0-9]{1,12})?\z"), text.try_cast("decimal(38,12)"))
    total = F.sum(exact).cast("double")
    rest = F.sum(F.when(exact.isNull(), price))
    return (lines.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(total + rest, total, rest).alias("total_price"),
                 money(F.sum(profit_decimal("profit"))).alias("TotalProfit")))


def profit_by_customer_id(master: DataFrame) -> DataFrame:
    """All-time profit per customer key (namesakes kept apart), highest first."""
    return (master.groupBy("customer_id")
            .agg(profit_total(), F.count(F.lit(1)).alias("n_lines"))
            .orderBy(F.col("TotalProfit").desc_nulls_last(), F.col("customer_id")))


def _profit_and_lines(master: DataFrame, *keys) -> DataFrame:
    return master.groupBy(*keys).agg(profit_total(), F.count(F.lit(1)).alias("n_lines"))


def profit_by_ship_mode_year(master: DataFrame) -> DataFrame:
    """Profit and lines per raw ship-mode text and order year."""
    return _profit_and_lines(master, F.col("ship_mode").alias("ShipMode"), "year")


def profit_by_category_subcategory(master: DataFrame) -> DataFrame:
    """All-time profit and lines per category and sub-category, text compared exactly."""
    return _profit_and_lines(master, F.col("category").alias("Category"),
                             F.col("sub_category").alias("SubCategory"))


def profit_by_region_year(master: DataFrame) -> DataFrame:
    """Profit and lines per customer region and order year."""
    return _profit_and_lines(master, F.col("region").alias("Region"), "year")


def profit_by_segment_year(master: DataFrame) -> DataFrame:
    """Profit and lines per customer segment and order year."""
    return _profit_and_lines(master, F.col("segment").alias("Segment"), "year")


def profit_by_country(master: DataFrame) -> DataFrame:
    """Profit and lines per country text as given (codes and names stay apart)."""
    return _profit_and_lines(master, F.col("country").alias("Country"))


def profit_by_month(master: DataFrame) -> DataFrame:
    """Profit per calendar month of the order date, in time order, null month first."""
    return (master.groupBy("year", F.month("order_date").alias("month"))
            .agg(profit_total())
            .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()))


def quantity_by_category_year(master: DataFrame) -> DataFrame:
    """Units (returns negative) and lines per category and order year."""
    return (master.groupBy(F.col("category").alias("Category"), "year")
            .agg(F.sum("quantity").alias("total_quantity"),
                 F.count(F.lit(1)).alias("n_lines")))


def loss_lines_by_discount(master: DataFrame) -> DataFrame:
    """Per discount level: lines, loss-making lines, their share and rounded profit."""
    n_loss = F.count_if(F.col("profit") < 0)
    return (master.groupBy("discount")
            .agg(F.count(F.lit(1)).alias("n_lines"), n_loss.alias("n_loss"), profit_total())
            .select("discount", "n_lines", "n_loss",
                    (F.col("n_loss") / F.col("n_lines")).cast("double").alias("loss_share"),
                    "TotalProfit"))


def discount_band_margin(master: DataFrame) -> DataFrame:
    """Per discount band and category: lines with both a price and a profit, and profit over price.

    Bands: none up to 0, low up to 0.2, medium up to 0.5, high above; a line
    without a discount is in no band.
    """
    discount, priced = F.col("discount"), F.col("price").isNotNull() & F.col("profit").isNotNull()
    band = (F.when(discount.isNull() | F.isnan(discount), None).when(discount <= 0, "none")
            .when(discount <= 0.2, "low").when(discount <= 0.5, "medium").otherwise("high"))
    return (master.groupBy(band.alias("DiscountBand"), F.col("category").alias("Category"))
            .agg(F.count_if(priced).alias("n_lines"),
                 F.try_divide(F.sum(F.when(priced, F.col("profit"))).cast("double"),
                              F.sum(F.when(priced, F.col("price")))).alias("margin")))


DISCOUNT_BAND_MARGIN_SQL = "WITH " + MASTER_CTE + """
SELECT CASE WHEN discount IS NULL OR isnan(discount) THEN NULL WHEN discount <= 0 THEN 'none'
            WHEN discount <= 0.2 THEN 'low' WHEN discount <= 0.5 THEN 'medium' ELSE 'high' END AS DiscountBand,
       category AS Category, count(*) FILTER (WHERE price IS NOT NULL AND profit IS NOT NULL) AS n_lines,
       CAST(sum(profit) FILTER (WHERE price IS NOT NULL) AS DOUBLE)
       / nullif(sum(price) FILTER (WHERE profit IS NOT NULL), 0) AS margin
FROM master GROUP BY ALL"""


def top_customers_per_year(master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable customer names of each year, ties at the boundary kept."""
    totals = (master.where(F.col("customer_name").isNotNull() & F.col("year").isNotNull())
              .groupBy("year", F.col("customer_name").alias("CustomerName"))
              .agg(F.sum("profit").alias("total"))
              .where(F.col("total").isNotNull()))
    ranked = totals.withColumn(
        "rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("total").desc())))
    return (ranked.where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int").alias("rank"), "CustomerName",
                    money("total").alias("TotalProfit")))


def top_products_by_lines(master: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product names with most master rows, ties at the boundary kept.

    Spark plans ``rank() <= k`` over the unpartitioned ranking with a partial
    group limit on every task, so only each task's top rows (ties kept) meet
    in the final single-partition ranking.
    """
    counts = (master.where(F.col("product_name").isNotNull())
              .groupBy(F.col("product_name").alias("ProductName"))
              .agg(F.count(F.lit(1)).alias("n_lines")))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.col("n_lines").desc())))
    return (ranked.where(F.col("rank") <= k)
            .select("ProductName", "n_lines", F.col("rank").cast("int").alias("rank")))


def yoy_profit_by_category(master: DataFrame) -> DataFrame:
    """Per category and year: rounded profit, the previous year's and the exact change."""
    totals = (master.where(F.col("year").isNotNull())
              .groupBy(F.col("category").alias("Category"), "year")
              .agg(F.sum("profit").alias("total")))
    prev = totals.select(F.col("Category").alias("p_category"),
                         (F.col("year") + 1).alias("p_year"), F.col("total").alias("p_total"))
    joined = totals.join(prev, F.col("Category").eqNullSafe(F.col("p_category"))
                         & (F.col("year") == F.col("p_year")), "left")
    return joined.select("Category", "year", money("total").alias("TotalProfit"),
                         money("p_total").alias("PrevProfit"),
                         money(F.col("total") - F.col("p_total")).alias("Change"))


def customer_order_span(lines: DataFrame) -> DataFrame:
    """Per customer key: first and last order date, distinct orders and lines."""
    d = day_first_date("order_date")
    return (lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min(d).alias("first_order_date"), F.max(d).alias("last_order_date"),
                 F.countDistinct("order_id").alias("n_orders"),
                 F.count(F.lit(1)).alias("n_lines")))


def ship_delay_by_mode(lines: DataFrame) -> DataFrame:
    """Days from order to shipment per raw ship mode, over lines where both dates parse."""
    typed = lines.select("ship_mode", day_first_date("order_date").alias("o"),
                         day_first_date("ship_date").alias("s"))
    delay = F.datediff("s", "o")
    return (typed.where(F.col("o").isNotNull() & F.col("s").isNotNull())
            .groupBy("ship_mode")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min(delay).alias("min_days"),
                 F.max(delay).alias("max_days"), F.avg(delay).alias("avg_days")))


# Reference SQL (DuckDB) over views order_lines, customers, products.
_M = "WITH " + MASTER_CTE + "\n"
_T = "WITH " + TYPED_LINES_CTE + "\n"
_MONEY = "CAST(round(sum(profit), 2) AS DOUBLE)"

ORDER_TOTALS_SQL = f"""SELECT order_id, count(*) AS n_lines,
       CAST(sum({plain_price_sql("price", "DECIMAL(38,12)")}) AS DOUBLE) AS total_price,
       CAST(round(sum({profit_sql("profit")}), 2) AS DOUBLE) AS TotalProfit
FROM order_lines GROUP BY ALL"""

PROFIT_BY_CUSTOMER_ID_SQL = _M + f"""SELECT customer_id, {_MONEY} AS TotalProfit, count(*) AS n_lines
FROM master GROUP BY ALL ORDER BY TotalProfit DESC NULLS LAST, customer_id"""

PROFIT_BY_SHIP_MODE_YEAR_SQL = _M + f"""SELECT ship_mode AS ShipMode, year, {_MONEY} AS TotalProfit,
       count(*) AS n_lines
FROM master GROUP BY ALL"""

PROFIT_BY_CATEGORY_SUBCATEGORY_SQL = _M + f"""SELECT category AS Category, sub_category AS SubCategory,
       {_MONEY} AS TotalProfit, count(*) AS n_lines
FROM master GROUP BY ALL"""

PROFIT_BY_REGION_YEAR_SQL = _M + f"""SELECT region AS Region, year, {_MONEY} AS TotalProfit,
       count(*) AS n_lines
FROM master GROUP BY ALL"""

PROFIT_BY_SEGMENT_YEAR_SQL = _M + f"""SELECT segment AS Segment, year, {_MONEY} AS TotalProfit,
       count(*) AS n_lines
FROM master GROUP BY ALL"""

PROFIT_BY_COUNTRY_SQL = _M + f"""SELECT country AS Country, {_MONEY} AS TotalProfit, count(*) AS n_lines
FROM master GROUP BY ALL"""

PROFIT_BY_MONTH_SQL = _M + f"""SELECT year, CAST(month(order_date) AS INTEGER) AS month,
       {_MONEY} AS TotalProfit
FROM master GROUP BY ALL ORDER BY year NULLS FIRST, month NULLS FIRST"""

QUANTITY_BY_CATEGORY_YEAR_SQL = _M + """SELECT category AS Category, year,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS n_lines
FROM master GROUP BY ALL"""

LOSS_LINES_BY_DISCOUNT_SQL = _M + f"""SELECT discount, count(*) AS n_lines,
       count(*) FILTER (WHERE profit < 0) AS n_loss,
       CAST(count(*) FILTER (WHERE profit < 0) AS DOUBLE) / count(*) AS loss_share,
       {_MONEY} AS TotalProfit
FROM master GROUP BY ALL"""

TOP_CUSTOMERS_PER_YEAR_SQL = _M + """, totals AS (
  SELECT year, customer_name AS CustomerName, sum(profit) AS total
  FROM master WHERE customer_name IS NOT NULL AND year IS NOT NULL
  GROUP BY ALL HAVING sum(profit) IS NOT NULL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS rank FROM totals
)
SELECT year, rank, CustomerName, CAST(round(total, 2) AS DOUBLE) AS TotalProfit
FROM ranked WHERE rank <= 10"""

TOP_PRODUCTS_BY_LINES_SQL = _M + """, counts AS (
  SELECT product_name AS ProductName, count(*) AS n_lines
  FROM master WHERE product_name IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY n_lines DESC) AS INTEGER) AS rank FROM counts
)
SELECT ProductName, n_lines, rank FROM ranked WHERE rank <= 20"""

YOY_PROFIT_BY_CATEGORY_SQL = _M + """, totals AS (
  SELECT category AS Category, year, sum(profit) AS total
  FROM master WHERE year IS NOT NULL GROUP BY ALL
)
SELECT a.Category, a.year, CAST(round(a.total, 2) AS DOUBLE) AS TotalProfit,
       CAST(round(b.total, 2) AS DOUBLE) AS PrevProfit,
       CAST(round(a.total - b.total, 2) AS DOUBLE) AS Change
FROM totals a LEFT JOIN totals b
  ON a.Category IS NOT DISTINCT FROM b.Category AND b.year = a.year - 1"""

CUSTOMER_ORDER_SPAN_SQL = _T + """SELECT customer_id, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(DISTINCT order_id) AS n_orders,
       count(*) AS n_lines
FROM typed WHERE customer_id IS NOT NULL GROUP BY ALL"""

SHIP_DELAY_BY_MODE_SQL = _T + """SELECT ship_mode, count(*) AS n_lines,
       CAST(min(ship_date - order_date) AS INTEGER) AS min_days,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_days,
       avg(ship_date - order_date) AS avg_days
FROM typed WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL"""


def profit_by_product(master: DataFrame) -> DataFrame:
    """All-time profit and lines per product name, highest profit first."""
    return (_profit_and_lines(master, F.col("product_name").alias("ProductName"))
            .orderBy(F.col("TotalProfit").desc_nulls_last(), F.col("ProductName").asc_nulls_first()))


def profit_by_state_year(master: DataFrame) -> DataFrame:
    """Profit and lines per customer state and order year."""
    return _profit_and_lines(master, F.col("customer_state").alias("State"), "year")


def repeat_customers_by_year(lines: DataFrame) -> DataFrame:
    """Per order year: customer keys ordering, those who also ordered the year before, and the rate.

    Lines are reduced to distinct (customer, year) pairs first, so a customer
    with a huge number of lines contributes one row per year to the join.
    """
    pairs = (lines.select("customer_id", F.year(day_first_date("order_date")).alias("year"))
             .where(F.col("customer_id").isNotNull() & F.col("year").isNotNull()).distinct())
    before = pairs.select("customer_id", (F.col("year") + 1).alias("year"),
                          F.lit(True).alias("ordered_before"))
    flagged = pairs.join(before, ["customer_id", "year"], "left")
    return (flagged.groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.count("ordered_before").alias("n_repeat"))
            .withColumn("repeat_rate", (F.col("n_repeat") / F.col("n_customers")).cast("double")))


PROFIT_BY_PRODUCT_SQL = _M + f"""SELECT product_name AS ProductName, {_MONEY} AS TotalProfit,
       count(*) AS n_lines
FROM master GROUP BY ALL ORDER BY TotalProfit DESC NULLS LAST, ProductName NULLS FIRST"""

PROFIT_BY_STATE_YEAR_SQL = _M + f"""SELECT customer_state AS State, year, {_MONEY} AS TotalProfit,
       count(*) AS n_lines
FROM master GROUP BY ALL"""

REPEAT_CUSTOMERS_BY_YEAR_SQL = _T + """, pairs AS (
  SELECT DISTINCT customer_id, CAST(year(order_date) AS INTEGER) AS year FROM typed
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT a.year, count(*) AS n_customers, count(b.customer_id) AS n_repeat,
       CAST(count(b.customer_id) AS DOUBLE) / count(*) AS repeat_rate
FROM pairs a LEFT JOIN pairs b ON a.customer_id = b.customer_id AND b.year = a.year - 1
GROUP BY a.year"""
