"""What customers do over time: returns against purchases, and the value of each quarter's new customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import SUM_TYPE, day_first_date, money
from ordermill.functions.sql_text import day_first_date_sql
from ordermill.operators.master import TYPED_LINES_CTE, normalize_orders
from ordermill.operators.quality import BUSINESS_COLUMNS

PAIR = ("customer_id", "product_id")


def returns_with_purchase(lines: DataFrame) -> DataFrame:
    """Every returned line (quantity below 0) with the customer's latest purchase of the product up to that day.

    Lines sent again count once. Purchases of one day reduce to the last by row and
    order id, and the search runs over days, so a pair of customer and product with
    a huge number of lines is still a short list. A return without a date, a key or
    an earlier purchase has nulls for the purchase.
    """
    dated = lines.withColumn("day", day_first_date("order_date"))
    bought = F.max(F.when(F.col("quantity") > 0, F.struct("row_id", "order_id", F.col("day").alias("date"))))
    days = (dated.where("quantity != 0 and day is not null and customer_id is not null and product_id is not null")
            .groupBy(*PAIR, "day").agg(bought.alias("bought")))
    so_far = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = days.select(*PAIR, "day", F.last("bought", ignorenulls=True).over(so_far).alias("purchase"))
    returned = dated.where("quantity < 0").select(*BUSINESS_COLUMNS, "day").distinct()
    return (returned.join(latest.where("purchase is not null"), [*PAIR, "day"], "left")
            .select("row_id", "order_id", *PAIR, "quantity", F.col("day").alias("return_date"),
                    F.col("purchase.row_id").alias("purchase_row_id"), F.col("purchase.order_id").alias("purchase_order_id"),
                    F.col("purchase.date").alias("purchase_date"), F.date_diff("day", "purchase.date").alias("days")))


RETURNS_WITH_PURCHASE_SQL = f"""WITH contents AS (
  SELECT DISTINCT {", ".join(BUSINESS_COLUMNS)} FROM order_lines
), dated AS (
  SELECT *, {day_first_date_sql("order_date")} AS day, row_number() OVER () AS line FROM contents
)
SELECT r.row_id, r.order_id, r.customer_id, r.product_id, r.quantity, r.day AS return_date,
       p.row_id AS purchase_row_id, p.order_id AS purchase_order_id, p.day AS purchase_date,
       CAST(r.day - p.day AS INTEGER) AS days
FROM dated r LEFT JOIN dated p
  ON p.quantity > 0 AND p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.day <= r.day
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY r.line ORDER BY p.day DESC NULLS LAST, p.row_id DESC, p.order_id DESC NULLS LAST) = 1"""


def customer_cohort_value(lines: DataFrame) -> DataFrame:
    """Per quarter in which customers first ordered, and quarters since: customers, those ordering, profit so far.

    Every cohort has a row for each quarter up to the latest one with orders, also
    where it ordered nothing. Lines without a customer or an order date don't count.
    """
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    active = (normalize_orders(lines).where("customer_id is not null and order_date is not null")
              .groupBy("customer_id", quarter.alias("quarter")).agg(F.sum("profit").cast(SUM_TYPE).alias("profit")))
    first = F.min("quarter").over(Window.partitionBy("customer_id"))
    cells = (active.withColumn("first", first).groupBy("first", "quarter")
             .agg(F.count(F.lit(1)).alias("n_active"), F.sum("profit").cast(SUM_TYPE).alias("profit")))
    # From here on there is a row per cohort and quarter at most, so one task can hold them all.
    latest = cells.withColumn("latest", F.max("quarter").over(Window.partitionBy(F.lit(0))))
    cohorts = latest.where("quarter = first").select(
        "first", F.col("n_active").alias("n_customers"), F.explode(F.sequence("first", "latest")).alias("quarter"))
    to_date = Window.partitionBy("first").orderBy("quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.make_date(F.floor(F.col("first") / 4).cast("int"), F.col("first") % 4 * 3 + 1, F.lit(1))
    return (cohorts.join(cells, ["first", "quarter"], "left")
            .select(start.alias("cohort"), (F.col("quarter") - F.col("first")).alias("age"), "n_customers",
                    F.coalesce("n_active", F.lit(0)).alias("n_active"),
                    money(F.coalesce(F.sum("profit").over(to_date), F.lit(0).cast(SUM_TYPE))).alias("cumulative_profit")))


CUSTOMER_COHORT_VALUE_SQL = "WITH " + TYPED_LINES_CTE + """, dated AS (
  SELECT customer_id, profit, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter
  FROM typed WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), won AS (
  SELECT customer_id, min(quarter) AS cohort FROM dated GROUP BY customer_id
), cohorts AS (
  SELECT cohort, count(*) AS n_customers FROM won GROUP BY cohort
), ages AS (
  SELECT cohort, n_customers, unnest(range(date_diff('quarter', cohort, (SELECT max(quarter) FROM dated)) + 1)) AS age
  FROM cohorts
), aged AS (
  SELECT customer_id, profit, cohort, date_diff('quarter', cohort, quarter) AS age FROM dated JOIN won USING (customer_id)
)
SELECT a.cohort, CAST(a.age AS INTEGER) AS age, a.n_customers,
       count(DISTINCT d.customer_id) FILTER (WHERE d.age = a.age) AS n_active,
       CAST(round(coalesce(sum(d.profit), 0), 2) AS DOUBLE) AS cumulative_profit
FROM ages a JOIN aged d ON d.cohort = a.cohort AND d.age <= a.age
GROUP BY a.cohort, a.age, a.n_customers"""
