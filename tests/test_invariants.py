"""Results do not depend on how the input is partitioned or how many shuffle partitions run."""

import pytest

from conftest import rows_of
from ordermill.operators import reports as r
from ordermill.operators.master import build_master
from ordermill.sources.tables import read_inputs


def _sorted(df):
    return sorted(rows_of(df), key=lambda t: tuple("" if x is None else str(x) for x in t))


@pytest.mark.parametrize("report", [x.name for x in r.REPORTS])
def test_reports_ignore_partitioning(spark, odd, report):
    lines, customers, products = read_inputs(spark, odd)
    build = r.REPORTS_BY_NAME[report].build
    base = _sorted(build(build_master(lines, customers, products)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = lines.repartition(13, "row_id")
        again = _sorted(build(build_master(shuffled, customers.repartition(5), products)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert again == base


def test_counts_add_up(spark, odd):
    master = build_master(*read_inputs(spark, odd))
    counts = rows_of(r.customer_product_counts(master).agg({"Count": "sum"}))[0][0]
    assert counts == r.order_info(master).count() == master.count()
