"""The streamed master table equals the joined one, whatever arrives first and across restarts."""

from pyspark.sql import functions as F

from conftest import rows_of
from ordermill.operators.master import build_master
from ordermill.sources.tables import read_inputs
from ordermill.streaming import master as sm


def _sorted(df):
    return sorted(rows_of(df), key=lambda t: tuple("" if x is None else str(x) for x in t))


def test_a_batch_that_comes_again_adds_nothing(spark, odd, tmp_path):
    """And rows of earlier batches are joined once with what arrives later."""
    inputs = dict(zip(("lines", "customers", "products"), read_inputs(spark, odd)))
    sink = sm.MasterTableSink(str(tmp_path / "out"))
    for number, name in enumerate(inputs):
        columns = [(F.struct("*") if n == name else F.lit(None).cast(df.select(F.struct("*")).schema[0].dataType)).alias(n)
                   for n, df in inputs.items()]
        for _ in range(2):
            sink(inputs[name].select(*columns), number)
    assert _sorted(sm.read_master_table(spark, str(tmp_path / "out"))) == _sorted(build_master(*inputs.values()))


def test_a_hot_customer_is_spread_over_tasks(spark, odd):
    lines, customers, products = read_inputs(spark, odd)
    key = customers.where("customer_id is not null").first().customer_id
    hot = lines.withColumn("customer_id", F.lit(key))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        per_task = [r["count"] for r in sm.spread_master(hot, customers, products, parts=16)
                    .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(per_task) == build_master(hot, customers, products).count()
    assert len(per_task) > 3 and max(per_task) < sum(per_task) / 2
