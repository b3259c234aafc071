"""Compare two snapshots of a keyed report and classify each key's change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.master import build_master
from ordermill.operators.reports import profit_by_customer


def diff_snapshots(old: DataFrame, new: DataFrame, key: str, value: str) -> DataFrame:
    """Full outer join on ``key`` (null is a key too): added, removed, changed or same."""
    o = old.select(F.col(key).alias("k_old"), F.col(value).alias("old_total"), F.lit(True).alias("in_old"))
    n = new.select(F.col(key).alias("k_new"), F.col(value).alias("new_total"), F.lit(True).alias("in_new"))
    j = o.join(n, F.col("k_old").eqNullSafe(F.col("k_new")), "full")
    change = (F.when(F.col("in_old").isNull(), "added")
              .when(F.col("in_new").isNull(), "removed")
              .when(~F.col("old_total").eqNullSafe(F.col("new_total")), "changed")
              .otherwise("same"))
    return j.select(F.when(F.col("in_old").isNotNull(), F.col("k_old")).otherwise(F.col("k_new"))
                    .alias(key), "old_total", "new_total", change.alias("change"))


def restatements(history: DataFrame, run_dates: list[dt.date], keys: tuple[str, ...], value: str) -> DataFrame:
    """The rows of many snapshots with ``Change``, the difference to the run before, to the cent.

    It is null where that run has no such row, or where either figure is null.
    ``run_dates`` names all runs, also one whose snapshot has no rows.
    """
    before = history.sparkSession.createDataFrame(
        list(zip(run_dates, [None, *run_dates], strict=False)), "run_date date, before date")
    in_time = Window.partitionBy(*keys).orderBy("run_date")
    cents = F.col(value).cast("decimal(38,2)")
    last = F.when(F.lag("run_date").over(in_time) == F.col("before"), F.lag(cents).over(in_time))
    return (history.join(F.broadcast(before), "run_date")
            .select("run_date", *keys, value, (cents - last).cast("double").alias("Change")))


def profit_by_customer_received_before(lines: DataFrame, customers: DataFrame,
                                       products: DataFrame, cutoff) -> DataFrame:
    """Profit per customer name as it stood when only lines received before ``cutoff`` had arrived."""
    bound = F.lit(str(cutoff)).cast("timestamp_ntz")
    early = lines.where(F.col("received_at").cast("timestamp_ntz") < bound)
    return profit_by_customer(build_master(early, customers, products))


def profit_by_customer_change(lines: DataFrame, customers: DataFrame, products: DataFrame,
                              cutoff) -> DataFrame:
    """How each customer name's all-time profit changed with the lines received from ``cutoff`` on."""
    old = profit_by_customer_received_before(lines, customers, products, cutoff)
    new = profit_by_customer(build_master(lines, customers, products))
    return diff_snapshots(old, new, "CustomerName", "TotalProfit")
