"""From delivered profit to reported profit: what repeats, gaps and fan-out add or take away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import day_first_date, profit_decimal
from ordermill.functions.money import SUM_TYPE
from ordermill.functions.sql_text import day_first_date_sql, profit_sql
from ordermill.operators.master import MASTER_CTE
from ordermill.operators.quality import BUSINESS_COLUMNS


def profit_bridge_by_year(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per order year: the steps from the profit of distinct lines to the profit in the reports.

    ``distinct_profit`` counts each line content once and ``repeated_profit`` its
    further copies. ``dropped_profit`` belongs to lines without a customer or
    product row, and ``fanout_profit`` is what lines add again for keys listed more
    than once. All are exact sums, and distinct + repeated - dropped + fan-out is
    the reported profit. The number of dimension rows per key serves as a weight,
    so no line is multiplied, and profits are added up per key before the join,
    so an account with a large share of all lines arrives there as a few rows.
    """
    profit, n = F.col("profit"), F.col("n")
    contents = lines.groupBy(*BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    totals = (contents.select(F.year(day_first_date("order_date")).alias("year"), "customer_id", "product_id",
                              profit_decimal("profit").alias("profit"), "n")
              .groupBy("year", "customer_id", "product_id")
              .agg(F.sum(profit).alias("once"), F.sum(profit * n).cast(SUM_TYPE).alias("every")))
    for dimension, key in ((customers, "customer_id"), (products, "product_id")):
        listed = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(f"{key}_rows"))
        totals = totals.join(listed, key, "left")
    matches = F.coalesce(F.col("customer_id_rows") * F.col("product_id_rows"), F.lit(0))
    every = F.col("every")
    steps = {
        "distinct_profit": F.col("once"),
        "repeated_profit": every - F.col("once"),
        "dropped_profit": F.when(matches == 0, every),
        "fanout_profit": F.when(matches > 0, every * (matches - 1)),
        "reported_profit": every * matches,
    }
    return totals.groupBy("year").agg(*(
        F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_TYPE).alias(name) for name, amount in steps.items()))


# Reference SQL (DuckDB): it numbers the copies of each line and joins the master rows out.
PROFIT_BRIDGE_BY_YEAR_SQL = "WITH " + MASTER_CTE + f""",
numbered AS (
  SELECT CAST(year({day_first_date_sql("order_date")}) AS INTEGER) AS year, {profit_sql("profit")} AS profit,
         row_number() OVER (PARTITION BY {", ".join(BUSINESS_COLUMNS)}) AS copy,
         customer_id IN (SELECT customer_id FROM customers) IS TRUE
         AND product_id IN (SELECT product_id FROM products) IS TRUE AS known
  FROM order_lines
), delivered AS (
  SELECT year, sum(profit) FILTER (WHERE copy = 1) AS once, sum(profit) FILTER (WHERE copy > 1) AS again,
         sum(profit) FILTER (WHERE NOT known) AS dropped, sum(profit) FILTER (WHERE known) AS kept
  FROM numbered GROUP BY year
), reported AS (SELECT year, sum(profit) AS profit FROM master GROUP BY year)
SELECT d.year, CAST(coalesce(once, 0) AS DECIMAL(38,6)) AS distinct_profit,
       CAST(coalesce(again, 0) AS DECIMAL(38,6)) AS repeated_profit,
       CAST(coalesce(dropped, 0) AS DECIMAL(38,6)) AS dropped_profit,
       CAST(coalesce(r.profit, 0) - coalesce(kept, 0) AS DECIMAL(38,6)) AS fanout_profit,
       CAST(coalesce(r.profit, 0) AS DECIMAL(38,6)) AS reported_profit
FROM delivered d LEFT JOIN reported r ON d.year IS NOT DISTINCT FROM r.year"""
