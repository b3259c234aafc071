"""The seven reports over the master table, declared once and reused.

Each report is a grouping (or a row-level projection) of the master table. A
declaration names its output columns so that computing, validating and
publishing all agree on one definition. Profit totals are exact decimal sums,
rounded to cents half away from zero only at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.operators.master import MASTER_CTE


def profit_total(alias: str = "TotalProfit") -> Column:
    """Rounded exact sum of the decimal profit; null when every profit is null."""
    return money(F.sum("profit")).alias(alias)


def customer_product_counts(master: DataFrame) -> DataFrame:
    """Customer-product counts: master rows per customer name and product name (lines, not units)."""
    return (master.groupBy(F.col("customer_name").alias("CustomerName"),
                           F.col("product_name").alias("ProductName"))
            .agg(F.count(F.lit(1)).alias("Count")))


def order_info(master: DataFrame) -> DataFrame:
    """Order info: every master row with its order, rounded profit, customer and product group."""
    return master.select(
        F.col("order_id").alias("OrderID"),
        money("profit").alias("Profit"),
        F.col("customer_name").alias("CustomerName"),
        F.col("country").alias("Country"),
        F.col("category").alias("Category"),
        F.col("sub_category").alias("SubCategory"),
    )


def agg_table_year(master: DataFrame) -> DataFrame:
    """Yearly aggregate table: profit per year, category, sub-category and customer name, by year."""
    return (master.groupBy("year", F.col("category").alias("Category"),
                           F.col("sub_category").alias("SubCategory"),
                           F.col("customer_name").alias("CustomerName"))
            .agg(profit_total("Profit"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("Category").asc_nulls_first(),
                     F.col("SubCategory").asc_nulls_first(),
                     F.col("CustomerName").asc_nulls_first()))


def profit_by_year(master: DataFrame) -> DataFrame:
    """Profit per order year, null year first."""
    return (master.groupBy("year").agg(profit_total())
            .orderBy(F.col("year").asc_nulls_first()))


def profit_by_year_category(master: DataFrame) -> DataFrame:
    """Profit per order year and category, ordered by both."""
    return (master.groupBy("year", F.col("category").alias("Category"))
            .agg(profit_total())
            .orderBy(F.col("year").asc_nulls_first(), F.col("Category").asc_nulls_first()))


def profit_by_customer(master: DataFrame) -> DataFrame:
    """All-time profit per customer name, highest first; namesakes merge."""
    return (master.groupBy(F.col("customer_name").alias("CustomerName"))
            .agg(profit_total())
            .orderBy(F.col("TotalProfit").desc_nulls_last(),
                     F.col("CustomerName").asc_nulls_first()))


def profit_by_customer_year(master: DataFrame) -> DataFrame:
    """Profit per customer name and year; by year, then highest profit first."""
    return (master.groupBy(F.col("customer_name").alias("CustomerName"), "year")
            .agg(profit_total())
            .select("CustomerName", "year", "TotalProfit")
            .orderBy(F.col("year").asc_nulls_first(), F.col("TotalProfit").desc_nulls_last(),
                     F.col("CustomerName").asc_nulls_first()))


def report_preview(master: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the customer-product counts in a fixed order: most lines first, then by names."""
    return (customer_product_counts(master)
            .orderBy(F.col("Count").desc(), F.col("CustomerName").asc_nulls_first(),
                     F.col("ProductName").asc_nulls_first())
            .limit(n))


@dataclass(frozen=True)
class Report:
    """A named report: how to compute it and which columns it must carry."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    # Master columns the report reads; the union is what a run keeps cached.
    reads: tuple[str, ...]


REPORTS: tuple[Report, ...] = (
    Report("customer_product_counts", customer_product_counts,
           ("CustomerName", "ProductName", "Count"), ("customer_name", "product_name")),
    Report("order_info", order_info,
           ("OrderID", "Profit", "CustomerName", "Country", "Category", "SubCategory"),
           ("order_id", "profit", "customer_name", "country", "category", "sub_category")),
    Report("agg_table_year", agg_table_year,
           ("year", "Category", "SubCategory", "CustomerName", "Profit"),
           ("year", "category", "sub_category", "customer_name", "profit")),
    Report("profit_by_year", profit_by_year, ("year", "TotalProfit"), ("year", "profit")),
    Report("profit_by_year_category", profit_by_year_category,
           ("year", "Category", "TotalProfit"), ("year", "category", "profit")),
    Report("profit_by_customer", profit_by_customer,
           ("CustomerName", "TotalProfit"), ("customer_name", "profit")),
    Report("profit_by_customer_year", profit_by_customer_year,
           ("CustomerName", "year", "TotalProfit"), ("customer_name", "year", "profit")),
)

REPORTS_BY_NAME = {r.name: r for r in REPORTS}


def report_columns() -> tuple[str, ...]:
    """Master columns read by at least one report, in master-table order."""
    needed = {c for r in REPORTS for c in r.reads}
    order = ("order_id", "profit", "customer_name", "country", "category",
             "sub_category", "product_name", "year")
    return tuple(c for c in order if c in needed)


# Reference SQL (DuckDB) for each report over views order_lines, customers, products.
_M = "WITH " + MASTER_CTE + "\n"

CUSTOMER_PRODUCT_COUNTS_SQL = _M + """SELECT customer_name AS CustomerName, product_name AS ProductName,
       count(*) AS Count
FROM master GROUP BY ALL"""

ORDER_INFO_SQL = _M + """SELECT order_id AS OrderID, CAST(round(profit, 2) AS DOUBLE) AS Profit,
       customer_name AS CustomerName, country AS Country, category AS Category,
       sub_category AS SubCategory
FROM master"""

AGG_TABLE_YEAR_SQL = _M + """SELECT year, category AS Category, sub_category AS SubCategory,
       customer_name AS CustomerName, CAST(round(sum(profit), 2) AS DOUBLE) AS Profit
FROM master GROUP BY ALL
ORDER BY year NULLS FIRST, Category NULLS FIRST, SubCategory NULLS FIRST, CustomerName NULLS FIRST"""

PROFIT_BY_YEAR_SQL = _M + """SELECT year, CAST(round(sum(profit), 2) AS DOUBLE) AS TotalProfit
FROM master GROUP BY ALL ORDER BY year NULLS FIRST"""

PROFIT_BY_YEAR_CATEGORY_SQL = _M + """SELECT year, category AS Category,
       CAST(round(sum(profit), 2) AS DOUBLE) AS TotalProfit
FROM master GROUP BY ALL ORDER BY year NULLS FIRST, Category NULLS FIRST"""

PROFIT_BY_CUSTOMER_SQL = _M + """SELECT customer_name AS CustomerName,
       CAST(round(sum(profit), 2) AS DOUBLE) AS TotalProfit
FROM master GROUP BY ALL ORDER BY TotalProfit DESC NULLS LAST, CustomerName NULLS FIRST"""

PROFIT_BY_CUSTOMER_YEAR_SQL = _M + """SELECT customer_name AS CustomerName, year,
       CAST(round(sum(profit), 2) AS DOUBLE) AS TotalProfit
FROM master GROUP BY ALL
ORDER BY year NULLS FIRST, TotalProfit DESC NULLS LAST, CustomerName NULLS FIRST"""

REPORT_PREVIEW_SQL = _M + """SELECT customer_name AS CustomerName, product_name AS ProductName,
       count(*) AS Count
FROM master GROUP BY ALL
ORDER BY Count DESC, CustomerName NULLS FIRST, ProductName NULLS FIRST
LIMIT 20"""
