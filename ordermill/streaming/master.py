"""The master table from three streams: order lines, customers and products.

The rows that have arrived are kept as plain tables beside the result. Each batch
joins only what is new: new lines with all master data so far, and earlier lines
with new master data. So a line waits for its master data without limit, later
master data also reaches earlier lines, and no line is written to a state store.

Lines are dealt over ``parts`` by their content, and every customers and products
row is held once per part: a customer with most of the lines is spread over that
many tasks, also where adaptive execution is off.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.master import MASTER_COLUMNS, customer_dimension, normalize_orders, product_dimension
from ordermill.streaming.store import stored_entries

PARTS = 8


def spread_master(lines: DataFrame, customers: DataFrame, products: DataFrame, parts: int = PARTS) -> DataFrame:
    """The rows of ``build_master`` with every key's lines dealt over ``parts``; also for plain tables.

    Products come first: a waiting line then carries five more columns, not ten.
    """
    part = F.pmod(F.xxhash64(*lines.columns), F.lit(parts)).cast("int")
    typed = normalize_orders(lines.withColumn("_part", part), carry=("_part",))
    in_each_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part")
    joined = (typed.join(product_dimension(products).select("*", in_each_part), ["product_id", "_part"])
              .join(customer_dimension(customers).select("*", in_each_part), ["customer_id", "_part"]))
    return joined.withColumn("year", F.year("order_date")).select(*MASTER_COLUMNS)


class MasterTableSink:
    """A ``foreachBatch`` target that keeps arrived rows and appends the master rows they complete.

    ``batch`` has one struct column per input, filled for the rows of that input. Each
    attempt writes a folder of its own, which counts once a log entry names it; a
    batch that is already logged is skipped, so a replay after a restart adds nothing.
    """

    def __init__(self, folder: str, parts: int = PARTS):
        self.folder = folder.rstrip("/")
        self.log_path = f"{self.folder}/_batches"
        self.parts = parts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = {r.batch_id: r.folder for r in stored_entries(spark, self.log_path)}
        if batch_id in done:
            return
        folder = f"{self.folder}/b-{batch_id:012d}-{uuid.uuid4().hex}"
        new, old = {}, {}
        for name in batch.columns:
            rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            rows.write.parquet(f"{folder}/{name}")
            new[name] = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
            old[name] = (spark.read.schema(rows.schema).parquet(*[f"{path}/{name}" for path in done.values()])
                         if done else spark.createDataFrame([], rows.schema))
        customers, products = (old[name].union(new[name]) for name in ("customers", "products"))
        complete = [(new["lines"], customers, products)]
        if not new["customers"].isEmpty():
            complete.append((old["lines"], new["customers"], products))
        if not new["products"].isEmpty():
            complete.append((old["lines"], old["customers"], new["products"]))
        rows = reduce(DataFrame.union, [spread_master(*inputs, self.parts) for inputs in complete])
        rows.write.parquet(f"{folder}/master")
        (spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string")
         .write.parquet(f"{self.log_path}/{uuid.uuid4().hex}"))


def start_master_table(lines: DataFrame, customers: DataFrame, products: DataFrame, out: str, checkpoint: str,
                       parts: int = PARTS, available_now: bool = True) -> StreamingQuery:
    """Append each master row to ``out`` once, when the last of its three rows has arrived."""
    inputs = {"lines": lines, "customers": customers, "products": products}
    arrived = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     [df.select(F.struct(*df.columns).alias(name)) for name, df in inputs.items()])
    writer = (arrived.writeStream.queryName("master_table").option("checkpointLocation", checkpoint)
              .foreachBatch(MasterTableSink(out, parts)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_master_table(spark: SparkSession, out: str) -> DataFrame:
    """The master rows appended so far."""
    out = out.rstrip("/")
    return spark.read.parquet(*[f"{r.folder}/master" for r in stored_entries(spark, f"{out}/_batches")] or [out])
