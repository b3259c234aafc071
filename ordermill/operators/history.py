"""History of the customer master: which details were valid when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.schemas import CUSTOMERS_COLUMNS
from ordermill.sources.files import decode_customer_workbooks
from ordermill.sources.landing import of_source, without_resent

DETAILS = CUSTOMERS_COLUMNS[1:]


def delivered_customers(files: DataFrame) -> DataFrame:
    """Customer rows of all landed workbooks with their file, place in it and landing time.

    Workbooks sent again are left out.
    """
    workbooks = without_resent(of_source(files, "customers"))
    rows = decode_customer_workbooks(workbooks).where(F.col("position").isNotNull())
    return (rows.join(workbooks.select("file_path", "landed_at"), "file_path")
            .select("landed_at", "file_path", "position", *CUSTOMERS_COLUMNS))


def customer_versions(rows: DataFrame) -> DataFrame:
    """Per customer and version of their details: the details, valid_from and valid_to.

    Workbooks that landed at one time are one delivery, whose last row for a
    customer counts, by file name and then row order. A version begins with a
    customer's first delivery and with each later one that changes any detail, and
    ends where the next begins; the current one has no end. A customer missing from
    a delivery keeps their details, and rows without a customer key are ignored.
    Only one row per customer and delivery reaches the comparison.
    """
    stated = (rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "landed_at")
              .agg(F.max_by(F.struct(*DETAILS), F.struct("file_path", "position")).alias("details")))
    in_time = Window.partitionBy("customer_id").orderBy("landed_at")
    return (stated.withColumn("before", F.lag("details").over(in_time))
            .where(~F.col("details").eqNullSafe(F.col("before")))
            .select("customer_id", "details.*", F.col("landed_at").alias("valid_from"),
                    F.lead("landed_at").over(in_time).alias("valid_to")))
