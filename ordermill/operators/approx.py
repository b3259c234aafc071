"""Sketch-backed estimates: distinct customers, profit quantiles and heavy products.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches across tasks, so a group's state stays a fixed size however many
rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import day_first_date
from ordermill.operators.master import MASTER_CTE, TYPED_LINES_CTE

# Relative standard deviation of the distinct-count sketch (about 16k registers).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_by_year(lines: DataFrame) -> DataFrame:
    """Estimated distinct customer keys ordering in each order year (null year included)."""
    return (lines.groupBy(F.year(day_first_date("order_date")).alias("year"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                 .alias("n_customers_est")))


def approx_profit_quantiles_by_category(master: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line profit per category."""
    q = F.percentile_approx(F.col("profit").cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    return (master.groupBy(F.col("category").alias("Category")).agg(q.alias("q"))
            .select("Category", *[F.col("q")[i].alias(n) for i, n in
                                  enumerate(("p50", "p90", "p99"))]))


def heavy_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product keys holding at least ``min_share`` of all order lines, with their share.

    Counts are exact: per-product counts are aggregated partially on every
    task, and only the single total line count reaches the driver.
    """
    total = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    if total == 0:
        return counts.select("product_id", F.lit(0.0).alias("est_share")).limit(0)
    return (counts.where(F.col("product_id").isNotNull() & (F.col("n") >= F.lit(min_share * total)))
            .select("product_id", (F.col("n") / F.lit(float(total))).alias("est_share")))


# Reference SQL (DuckDB): exact counts and quantiles the estimates are held against
# within their tolerances, and the exact heavy-product shares.
APPROX_DISTINCT_CUSTOMERS_BY_YEAR_SQL = "WITH " + TYPED_LINES_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS n_customers_est
FROM typed GROUP BY ALL"""

APPROX_PROFIT_QUANTILES_BY_CATEGORY_SQL = "WITH " + MASTER_CTE + """
SELECT category AS Category,
       CAST(quantile_disc(CAST(profit AS DOUBLE), 0.5) AS DOUBLE) AS p50,
       CAST(quantile_disc(CAST(profit AS DOUBLE), 0.9) AS DOUBLE) AS p90,
       CAST(quantile_disc(CAST(profit AS DOUBLE), 0.99) AS DOUBLE) AS p99
FROM master GROUP BY ALL"""

APPROX_HEAVY_PRODUCTS_SQL = """SELECT product_id,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM order_lines) AS est_share
FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_lines)"""
