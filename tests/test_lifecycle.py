"""Returns, customer cohorts and delivery alerts agree with their reference SQL and with cases worked out by hand."""

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of
from ordermill.operators import deliveries, lifecycle
from ordermill.plans import jobs
from ordermill.sources.tables import read_table

SCHEMA = ("row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, "
          "product_id string, quantity bigint, price string, discount double, profit double, source_file string, "
          "received_at timestamp_ntz")


def _line(row_id, date, customer="c", product="p", quantity=1, order="o", profit=1.0, received=dt.datetime(2020, 1, 1)):
    return (row_id, order, date, date, "Air", customer, product, quantity, "1", 0.0, profit, "f", received)


@pytest.mark.parametrize("which", ["odd", "sf001"])
@pytest.mark.parametrize("name,sql", [("returns_with_purchase", lifecycle.RETURNS_WITH_PURCHASE_SQL),
                                      ("customer_cohort_value", lifecycle.CUSTOMER_COHORT_VALUE_SQL),
                                      ("delivery_quality_alerts", deliveries.DELIVERY_QUALITY_ALERTS_SQL)])
def test_matches_sql(spark, which, name, sql, request):
    folder = request.getfixturevalue(which)
    assert duck(folder, sql)[1]
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)


def test_returns_find_the_latest_purchase(spark):
    lines = spark.createDataFrame([
        _line(1, "1/1/2017"), _line(2, "5/1/2017", order=None), _line(2, "5/1/2017", order="a"), _line(1, "5/1/2017", order="z"),
        _line(9, "7/1/2017"), _line(3, "5/1/2017", quantity=0),
        _line(10, "5/1/2017", quantity=-1), _line(10, "5/1/2017", quantity=-1), _line(11, "6/1/2017", quantity=-2),
        _line(12, "31/12/2016", quantity=-1), _line(13, "no date", quantity=-1), _line(14, None, quantity=-1),
        _line(15, "8/1/2017", customer=None, quantity=-1), _line(16, "8/1/2017", product="P", quantity=-1),
        _line(17, "8/1/2017", customer=None)], SCHEMA)
    found = lifecycle.returns_with_purchase(lines.union(lines))
    assert {r.row_id: (r.purchase_row_id, r.purchase_order_id, r.days) for r in found.collect()} == {
        10: (2, "a", 0), 11: (2, "a", 1), 12: (None,) * 3, 13: (None,) * 3, 14: (None,) * 3, 15: (None,) * 3, 16: (None,) * 3}
    assert found.count() == 7
    assert lifecycle.returns_with_purchase(lines.limit(0)).count() == 0


def test_cohorts_have_a_row_for_every_quarter(spark):
    lines = spark.createDataFrame([
        _line(1, "31/3/2017", "a", profit=1.005), _line(2, "1/10/2017", "a", profit=-3.0), _line(3, "1/1/2017", "b", profit=None),
        _line(4, "1/7/2017", "c", profit=None), _line(5, "1/7/2017", None), _line(6, "32/7/2019", "a")], SCHEMA)
    first, third = dt.date(2017, 1, 1), dt.date(2017, 7, 1)
    assert sorted(rows_of(lifecycle.customer_cohort_value(lines))) == [
        (first, 0, 2, 2, 1.01), (first, 1, 2, 0, 1.01), (first, 2, 2, 0, 1.01), (first, 3, 2, 1, -2.0),
        (third, 0, 1, 1, 0.0), (third, 1, 1, 0, 0.0)]
    assert lifecycle.customer_cohort_value(lines.limit(0)).count() == 0


def test_alerts_add_up_to_the_audit(spark, odd):
    audit = {r.column_name: r.n_missing + r.n_unparsable for r in jobs.audit_missing(spark, odd).collect()}
    months = deliveries.delivery_quality_alerts(read_table(spark, odd, "order_lines"))
    assert {r.column_name: r.n for r in months.groupBy("column_name").agg(F.sum("n_bad").alias("n")).collect()} == audit
