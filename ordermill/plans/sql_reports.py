"""The profit reports by year, year and category, customer, and customer and year, as Spark SQL over the ``master_table`` view.

Analysts who prefer SQL query the registered master table directly; these
statements give the same rows as the DataFrame reports, because Catalyst
plans both into the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.master import register_master

# Spark SQL over the view master_table.
SPARK_SQL = {
    "profit_by_year": """
        SELECT year, CAST(round(sum(profit), 2) AS DOUBLE) AS TotalProfit
        FROM master_table GROUP BY year ORDER BY year ASC NULLS FIRST""",
    "profit_by_year_category": """
        SELECT year, category AS Category, CAST(round(sum(profit), 2) AS DOUBLE) AS TotalProfit
        FROM master_table GROUP BY year, category
        ORDER BY year ASC NULLS FIRST, Category ASC NULLS FIRST""",
    "profit_by_customer": """
        SELECT customer_name AS CustomerName, CAST(round(sum(profit), 2) AS DOUBLE) AS TotalProfit
        FROM master_table GROUP BY customer_name
        ORDER BY TotalProfit DESC NULLS LAST, CustomerName ASC NULLS FIRST""",
    "profit_by_customer_year": """
        SELECT customer_name AS CustomerName, year, CAST(round(sum(profit), 2) AS DOUBLE) AS TotalProfit
        FROM master_table GROUP BY customer_name, year
        ORDER BY year ASC NULLS FIRST, TotalProfit DESC NULLS LAST, CustomerName ASC NULLS FIRST""",
}


def sql_report(spark: SparkSession, name: str, master: DataFrame | None = None) -> DataFrame:
    """Run one report's SQL; registers ``master`` as master_table first when given."""
    if master is not None:
        register_master(master)
    return spark.sql(SPARK_SQL[name])
