"""The joins made for hot keys equal the plain inner join."""

from conftest import rows_of
from pyspark.sql import functions as F

from ordermill.operators import master, skew
from ordermill.operators.master import build_master
from ordermill.sources.tables import read_inputs


def _sorted(df):
    return sorted(rows_of(df), key=lambda t: tuple("" if x is None else str(x) for x in t))


def test_master_with_hot_key_split_equals_plain(spark, odd):
    lines, customers, products = read_inputs(spark, odd)
    plain = build_master(lines, customers, products)
    split = build_master(lines, customers, products, hot_key_share=0.02)
    assert _sorted(split) == _sorted(plain)


def test_hot_keys_bounded(spark):
    # Made-up fact rows for the test: key a holds 60%, b 30%, c and a null key 5% each.
    rows = [("a",)] * 12 + [("b",)] * 6 + [("c",)] + [(None,)]
    fact = spark.createDataFrame(rows, "k string")
    assert sorted(skew.hot_keys(fact, "k", 0.25)) == ["a", "b"]
    assert skew.hot_keys(fact, "k", 0.9) == []
    dim = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "k string, v int")
    joined = skew.split_hot_join(fact, dim, "k", 0.25)
    assert _sorted(joined) == _sorted(fact.join(dim, "k"))
    assert joined.count() == 12 * 2 + 6 + 1


def _made_up_inputs(spark):
    """Inputs made up for the test: nine in ten lines are of customer a, who is listed twice."""
    customer = F.when(F.col("id") % 10 > 0, "a").when(F.col("id") % 20 > 0, "b")
    lines = spark.range(2000).select(
        F.col("id").alias("row_id"), F.lit("o").alias("order_id"), F.lit("3/2/2018").alias("order_date"),
        F.lit("5/2/2018").alias("ship_date"), F.lit("post").alias("ship_mode"), customer.alias("customer_id"),
        F.when(F.col("id") % 3 > 0, "p").otherwise("q").alias("product_id"), F.lit(1).alias("quantity"),
        F.lit("2.5").alias("price"), F.lit(0.0).alias("discount"), F.lit(1.5).alias("profit"))
    details = "customer_name email phone address segment country city state postal_code region".split()
    customers = spark.createDataFrame([(k, *[f"{k}{n}"] * 10) for n, k in enumerate("aabc")], ["customer_id", *details])
    products = spark.createDataFrame([(k, k, k, k, k, 2.5) for k in "pr"],
                                     "product_id string, category string, sub_category string, product_name string, "
                                     "state string, unit_price double")
    return lines, customers, products


def test_master_with_large_dimensions_equals_plain(spark, monkeypatch):
    inputs = _made_up_inputs(spark)
    plain = _sorted(build_master(*inputs))
    monkeypatch.setattr(master, "LARGE_DIMENSION", 1)
    spread = build_master(*inputs)
    assert spread.columns == list(master.MASTER_COLUMNS)
    assert _sorted(spread) == plain


def test_lines_of_one_customer_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(master, "LARGE_DIMENSION", 1)
    lines, customers, _ = _made_up_inputs(spark)
    joined = master.join_customers(lines, customers).where(F.col("customer_id") == "a")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(tasks) == 2 * 1800
    assert max(tasks) < 0.8 * sum(tasks)
