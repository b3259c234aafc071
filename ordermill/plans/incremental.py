"""Keep the yearly aggregate table (agg_table_year) current by merging batches of newly received order lines.

The stored table holds exact unrounded profit sums and line counts per
(year, Category, SubCategory, CustomerName), one folder per order year. Merging a
batch adds it to the years it has lines of and writes those anew; the files of
other years stay as they are.

A batch counts as merged only once its entry is in the batch log. The entry names
the folder that is current for every year, and the order files whose lines are
in. A rerun after a stop resumes from the last entry, so nothing is added twice;
folders that no entry names are never read.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ordermill.functions import money
from ordermill.operators.master import build_master
from ordermill.session import checkpointed

log = logging.getLogger(__name__)

KEYS = ("year", "Category", "SubCategory", "CustomerName")
STORE_SCHEMA = ("year int, Category string, SubCategory string, CustomerName string, "
                "profit_sum decimal(38,6), n_lines bigint")


def batch_totals(master: DataFrame) -> DataFrame:
    """Unrounded sums and counts of one batch's master rows at the yearly aggregate table's grain."""
    return (master.groupBy("year", F.col("category").alias("Category"),
                           F.col("sub_category").alias("SubCategory"),
                           F.col("customer_name").alias("CustomerName"))
            .agg(F.sum("profit").cast("decimal(38,6)").alias("profit_sum"),
                 F.count(F.lit(1)).alias("n_lines")))


def merge_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: add the batch to existing keys and insert its new keys."""
    return (stored.unionByName(batch).groupBy(*KEYS)
            .agg(F.sum("profit_sum").cast("decimal(38,6)").alias("profit_sum"),
                 F.sum("n_lines").cast("bigint").alias("n_lines")))


ENTRY_SCHEMA = "seq int, batch_id string, years map<string, string>, files string"
FILE_SCHEMA = "source_file string, received_at timestamp_ntz"


class TotalsStore:
    """Versioned totals per order year under one folder, with a log of merged batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log_path = f"{self.folder}/_batches"
        self._entries: list | None = None

    def merged(self) -> list:
        """Logged batches in merge order; read from storage once per store object."""
        if self._entries is None:
            try:
                self._entries = (self.spark.read.schema(ENTRY_SCHEMA).option("recursiveFileLookup", "true")
                                 .parquet(self.log_path).orderBy("seq").collect())
            except AnalysisException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._entries = []
        return self._entries

    def _years(self) -> dict[str, str]:
        """The current folder of every order year; at most one per year."""
        entries = self.merged()
        return entries[-1].years if entries else {}

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def current(self) -> DataFrame:
        return self._read(list(self._years().values()), STORE_SCHEMA)

    def merged_files(self) -> DataFrame:
        """(source_file, received_at) of every order file whose lines are in the totals."""
        return self._read([e.files for e in self.merged() if e.files], FILE_SCHEMA)

    def merge(self, batch_id: str, batch: DataFrame, files: DataFrame | None = None) -> bool:
        """Merge one batch unless it is already logged; returns whether it was merged.

        ``files`` names the order files it came from.
        """
        entries, years = self.merged(), self._years()
        if any(e.batch_id == batch_id for e in entries):
            log.info("batch %s already merged; skipped", batch_id)
            return False
        name = f"{len(entries):06d}-{uuid.uuid4().hex}"
        order_year = F.coalesce(F.col("year").cast("string"), F.lit("none"))
        touched = [r[0] for r in batch.select(order_year).distinct().collect()]
        stored = self._read([years[y] for y in touched if y in years], STORE_SCHEMA)
        (merge_totals(stored, batch).withColumn("order_year", order_year)
         .write.mode("errorifexists").partitionBy("order_year").parquet(f"{self.folder}/v-{name}"))
        if files is not None:
            files.select("source_file", "received_at").write.parquet(f"{self.folder}/_files/{name}")
        row = Row(seq=len(entries), batch_id=batch_id,
                  years=years | {y: f"{self.folder}/v-{name}/order_year={y}" for y in touched},
                  files=f"{self.folder}/_files/{name}" if files is not None else None)
        self.spark.createDataFrame([row], ENTRY_SCHEMA).write.mode("errorifexists").parquet(f"{self.log_path}/entry-{name}")
        self._entries = entries + [row]
        return True

    def report(self) -> DataFrame:
        """The stored table as yearly aggregate rows plus line counts, profit rounded to cents."""
        return self.current().select(*KEYS, money("profit_sum").alias("Profit"), "n_lines")


def _month_key(c: str = "received_at"):
    """Calendar month of the receive time as stored, e.g. '2016-03'."""
    return F.date_format(F.col(c).cast("timestamp_ntz"), "yyyy-MM")


def merge_by_received_month(lines: DataFrame, customers: DataFrame, products: DataFrame,
                            store: TotalsStore) -> DataFrame:
    """Merge order lines month by month of arrival, in time order, into ``store``.

    A run merges the lines of those order files that no earlier run has merged, so
    files that arrive later in a month already merged are added by the next run,
    whatever their time. Every month's batch totals come from one pass over the new
    lines; the months are then upserted one at a time, oldest first, each logged
    before the next starts.
    """
    origin = ["source_file", "received_at"]
    lines = lines.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    if store.merged():
        lines = lines.join(store.merged_files(), origin, "left_anti")
    keyed = lines.withColumn("received_month", _month_key())
    files = checkpointed(keyed.select("received_month", *origin).distinct())
    months = [r.received_month for r in files.select("received_month").distinct().orderBy("received_month").collect()]
    if months:
        master = build_master(keyed, customers, products, carry=("received_month",))
        monthly = checkpointed(master.groupBy("received_month", "year", F.col("category").alias("Category"),
                                              F.col("sub_category").alias("SubCategory"),
                                              F.col("customer_name").alias("CustomerName"))
                               .agg(F.sum("profit").cast("decimal(38,6)").alias("profit_sum"),
                                    F.count(F.lit(1)).alias("n_lines")))
        for month in months:
            of_month = F.col("received_month") == month
            store.merge(f"{month} #{len(store.merged())}", monthly.where(of_month).drop("received_month"), files.where(of_month))
    return store.report()
