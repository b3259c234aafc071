"""Read every landed file of a source with its reader, and report the files that give nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.schemas import CUSTOMERS_COLUMNS, ORDER_FIELDS, PRODUCTS_COLUMNS
from ordermill.sources import files as wf
from ordermill.sources import orders_json as oj
from ordermill.session import checkpointed
from ordermill.sources.landing import SOURCES, of_source

DATA_COLUMNS = {
    "orders": tuple(c for _, c, _ in ORDER_FIELDS),
    "customers": CUSTOMERS_COLUMNS,
    "products": PRODUCTS_COLUMNS,
}


class Decoded:
    """Every landed file of the three sources decoded once.

    ``orders`` has one row per file (its objects as an array and a status);
    ``customers`` and ``products`` have one row per record plus one status
    row per file. Scans, file statuses and the load summary all derive from
    these frames, so a caller that materialises them decodes each file once.
    """

    def __init__(self, orders: DataFrame, customers: DataFrame, products: DataFrame):
        self.orders, self.customers, self.products = orders, customers, products

    @classmethod
    def of(cls, files: DataFrame) -> "Decoded":
        return cls(oj.decode_order_files(of_source(files, "orders")),
                   wf.decode_customer_workbooks(of_source(files, "customers")),
                   wf.decode_product_csv(of_source(files, "products")))

    def materialised(self) -> "Decoded":
        """The frames evaluated once and kept in the shared checkpoint folder."""
        return Decoded(*map(checkpointed, (self.orders, self.customers, self.products)))

    def scan(self, source: str) -> DataFrame:
        if source == "orders":
            return oj.scan_decoded(self.orders)
        if source == "customers":
            return wf.records_of(self.customers, CUSTOMERS_COLUMNS)
        return wf.typed_products(wf.records_of(self.products, PRODUCTS_COLUMNS))

    def statuses(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            self.orders.select("file_path", "status"),
            wf.file_statuses(self.customers), wf.file_statuses(self.products)])


def file_account(files: DataFrame, decoded: Decoded) -> DataFrame:
    """Every file once: file_path, source, n_rows read from it, and for none the reason."""
    read = [decoded.orders.select("file_path", F.when(F.col("status") == "ok", F.size("records")).otherwise(0)
                                  .cast("bigint").alias("n_rows"), "status")]
    for records in (decoded.customers, decoded.products):
        read.append(records.groupBy("file_path").agg(F.count_if(F.col("status").isNull()).alias("n_rows"),
                                                     F.max("status").alias("status")))
    return (files.select("file_path", "source").join(reduce(DataFrame.unionByName, read), "file_path")
            .select("file_path", "source", "n_rows", F.when(F.col("n_rows") == 0, F.col("status")).alias("reason")))


def scan_orders(files: DataFrame) -> DataFrame:
    return oj.scan_order_files(of_source(files, "orders"))


def scan_customers(files: DataFrame) -> DataFrame:
    return wf.scan_customer_workbooks(of_source(files, "customers"))


def scan_products(files: DataFrame) -> DataFrame:
    return wf.scan_product_csv(of_source(files, "products"))


SCANNERS = {"orders": scan_orders, "customers": scan_customers, "products": scan_products}


def file_statuses(files: DataFrame) -> DataFrame:
    """Per landed file of the three sources: what its reader made of it."""
    return Decoded.of(files).statuses()


def unreadable_from(files: DataFrame, decoded: Decoded) -> DataFrame:
    meta = files.select("file_path", "source", "file_format")
    bad = decoded.statuses().where(F.col("status") != "ok")
    return (meta.join(bad, "file_path")
            .select("file_path", "source", "file_format", F.col("status").alias("reason")))


def quarantine_unreadable_files(files: DataFrame) -> DataFrame:
    """Landed files whose reader yields no rows, with the first reason that holds."""
    return unreadable_from(files, Decoded.of(files))


def _summary(name: str, scanned: DataFrame) -> DataFrame:
    cols = DATA_COLUMNS[name]
    wide = scanned.agg(F.count(F.lit(1)).alias("n_rows"),
                       *[F.count(c).alias(f"c_{c}") for c in cols])
    nulls = F.array_sort(F.filter(
        F.array(*[F.when(F.col(f"c_{c}") == 0, F.lit(c)) for c in cols]),
        lambda x: x.isNotNull()))
    return wide.select(
        F.lit(name).alias("source"), "n_rows",
        F.when(F.col("n_rows") > 0, nulls).otherwise(F.array().cast("array<string>"))
        .alias("null_columns"),
        ((F.col("n_rows") > 0) & (F.size(nulls) == len(cols))).alias("unreadable"))


def guarded_load(files: DataFrame, decoded: Decoded | None = None) -> DataFrame:
    """Per source: files, rows read, all-null columns, status and the run verdict."""
    spark = files.sparkSession
    decoded = decoded or Decoded.of(files)
    n_files = files.groupBy("source").agg(F.count(F.lit(1)).alias("n_files"))
    sums = reduce(DataFrame.unionByName, [_summary(s, decoded.scan(s)) for s in SOURCES])
    every = spark.createDataFrame([(s,) for s in SOURCES], "source string")
    out = every.join(n_files, "source", "left").join(sums, "source", "left")
    n_f = F.coalesce("n_files", F.lit(0)).cast("bigint")
    status = (F.when(n_f == 0, "missing").when(F.col("n_rows") == 0, "empty")
              .when(F.col("unreadable"), "unreadable").otherwise("ok"))
    staged = out.select("source", n_f.alias("n_files"), "n_rows", "null_columns",
                        status.alias("status"))
    # Three rows, one per source: the verdict is shared by all of them.
    everyone = Window.partitionBy()
    return staged.withColumn("ok_to_run", F.min(F.col("status") == "ok").over(everyone))
