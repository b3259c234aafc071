"""Stored results survive interrupted writes: leftovers without data are ignored."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import rows_of
from ordermill.operators.master import build_master
from ordermill.operators.reports import agg_table_year
from ordermill.plans.incremental import TotalsStore, merge_by_received_month
from ordermill.sources.tables import read_inputs
from ordermill.streaming.store import KeyedSnapshotSink

TOTALS = ("year int, Category string, SubCategory string, CustomerName string, "
          "profit_sum decimal(38,6), n_lines bigint")


def test_totals_store_ignores_interrupted_entry(spark, tmp_path):
    folder = str(tmp_path / "totals")
    # What an entry write that died before committing leaves behind.
    os.makedirs(os.path.join(folder, "_batches", "entry-000000-interrupted"))
    store = TotalsStore(spark, folder)
    batch = spark.createDataFrame([(2017, "A", "B", None, Decimal("1.5"), 2)], TOTALS)
    assert store.merge("2017-01", batch)
    assert store.merge("2017-02", batch)
    assert rows_of(TotalsStore(spark, folder).report()) == [(2017, "A", "B", None, 3.0, 4)]


def test_snapshot_sink_upserts_and_skips_replays(spark, tmp_path):
    folder = str(tmp_path / "sink")
    os.makedirs(os.path.join(folder, "_versions", "batch-000000000000-interrupted"))
    sink = KeyedSnapshotSink(folder, ("k",))
    schema = "k string, v bigint"
    sink(spark.createDataFrame([("a", 1), (None, 2)], schema), 0)
    sink(spark.createDataFrame([("a", 5), ("b", 1)], schema), 1)
    # A replay of batch 1 after a restart changes nothing.
    sink(spark.createDataFrame([("a", 99)], schema), 1)
    got = sorted(rows_of(sink.read(spark, schema)), key=str)
    assert got == sorted([("a", 5), (None, 2), ("b", 1)], key=str)


def test_a_batch_rewrites_only_the_years_it_touches(spark, tmp_path):
    store = TotalsStore(spark, str(tmp_path))
    one = lambda year, profit: (year, "A", "B", "C", Decimal(profit), 1)
    store.merge("1", spark.createDataFrame([one(2015, 1), one(2016, 2), one(None, 3)], TOTALS))
    before = store.merged()[-1].years
    store.merge("2", spark.createDataFrame([one(2016, 5), one(2017, 7)], TOTALS))
    after = store.merged()[-1].years
    assert {y for y in after if after[y] != before.get(y)} == {"2016", "2017"}
    assert {r.year: (r.Profit, r.n_lines) for r in TotalsStore(spark, str(tmp_path)).report().collect()} == {
        2015: (1.0, 1), 2016: (7.0, 2), 2017: (7.0, 1), None: (3.0, 1)}


def test_files_that_arrive_at_a_merged_time_are_added(spark, odd, tmp_path):
    """Lines are cut by their file, so that two runs share months and receive times."""
    lines, customers, products = read_inputs(spark, odd)
    lines = lines.where("received_at < TIMESTAMP_NTZ '2014-05-01'")
    first = F.pmod(F.xxhash64("source_file"), F.lit(3)) != 0
    same_time = lines.withColumn("received_at", F.date_trunc("month", "received_at").cast("timestamp_ntz"))
    for part in (same_time.where(first), same_time, same_time):
        got = merge_by_received_month(part, customers, products, TotalsStore(spark, str(tmp_path)))
    expected = rows_of(agg_table_year(build_master(lines, customers, products)))
    assert sorted(rows_of(got.drop("n_lines")), key=str) == sorted(expected, key=str)
