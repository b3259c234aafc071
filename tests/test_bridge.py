"""The steps from delivered to reported profit."""

from decimal import Decimal

import pytest

from conftest import assert_same_rows, rows_of
from ordermill.operators.bridge import PROFIT_BRIDGE_BY_YEAR_SQL, profit_bridge_by_year
from ordermill.plans import jobs
from ordermill.sources.tables import read_inputs


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    df = jobs.profit_bridge_by_year(spark, folder)
    assert_same_rows(df, folder, PROFIT_BRIDGE_BY_YEAR_SQL)
    for r in df.collect():
        assert r.distinct_profit + r.repeated_profit - r.dropped_profit + r.fanout_profit == r.reported_profit


def test_reported_profit_is_that_of_the_report(spark, odd):
    bridge = {r.year: r.reported_profit for r in jobs.profit_bridge_by_year(spark, odd).collect()}
    report = {r.year: r.TotalProfit for r in jobs.profit_by_year(spark, odd).collect()}
    assert {y: float(round(v, 2)) for y, v in bridge.items() if y in report} == pytest.approx(report, abs=0.0051)


def test_each_step(spark, odd):
    lines, customers, products = (df.limit(0) for df in read_inputs(spark, odd))
    made = [(1, "1/2/2015", "a", "x", 10.005), (1, "1/2/2015", "a", "x", 10.005), (2, "1/2/2015", "b", "x", -1.5),
            (3, "1/2/2015", "nobody", "x", 4.0), (4, "1/2/2015", "a", None, 8.0), (5, "1/2/2015", "a", "x", None),
            (6, "no date", "a", "y", 2.0), (7, "1/2/2016", "a", "x", None)]
    lines = lines.unionByName(spark.createDataFrame(
        made, "row_id long, order_date string, customer_id string, product_id string, profit double"), allowMissingColumns=True)
    # Customer a is listed twice and product x three times.
    listed = lambda df, key, ids: df.unionByName(spark.createDataFrame([(i,) for i in ids], f"{key} string"), allowMissingColumns=True)
    got = profit_bridge_by_year(lines, listed(customers, "customer_id", ["a", "a", "b", None]), listed(products, "product_id", "xxxy"))
    d = lambda *values: tuple(Decimal(v).quantize(Decimal("1e-6")) for v in values)
    assert set(rows_of(got)) == {
        (2015, *d("20.505", "10.005", "12", "97.05", "115.56")), (None, *d("2", "0", "0", "2", "4")), (2016, *d(*["0"] * 5))}

