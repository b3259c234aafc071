"""Breakdowns over order lines and the master table agree with their reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of
from ordermill.operators import analytics as a
from ordermill.plans import jobs

EXACT = [
    ("profit_by_customer_id", a.PROFIT_BY_CUSTOMER_ID_SQL, True),
    ("profit_by_ship_mode_year", a.PROFIT_BY_SHIP_MODE_YEAR_SQL, False),
    ("profit_by_category_subcategory", a.PROFIT_BY_CATEGORY_SUBCATEGORY_SQL, False),
    ("profit_by_region_year", a.PROFIT_BY_REGION_YEAR_SQL, False),
    ("profit_by_segment_year", a.PROFIT_BY_SEGMENT_YEAR_SQL, False),
    ("profit_by_country", a.PROFIT_BY_COUNTRY_SQL, False),
    ("profit_by_month", a.PROFIT_BY_MONTH_SQL, True),
    ("quantity_by_category_year", a.QUANTITY_BY_CATEGORY_YEAR_SQL, False),
    ("loss_lines_by_discount", a.LOSS_LINES_BY_DISCOUNT_SQL, False),
    ("top_customers_per_year", a.TOP_CUSTOMERS_PER_YEAR_SQL, False),
    ("top_products_by_lines", a.TOP_PRODUCTS_BY_LINES_SQL, False),
    ("yoy_profit_by_category", a.YOY_PROFIT_BY_CATEGORY_SQL, False),
    ("customer_order_span", a.CUSTOMER_ORDER_SPAN_SQL, False),
    ("profit_by_product", a.PROFIT_BY_PRODUCT_SQL, True),
    ("profit_by_state_year", a.PROFIT_BY_STATE_YEAR_SQL, False),
    ("repeat_customers_by_year", a.REPEAT_CUSTOMERS_BY_YEAR_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", EXACT)
def test_breakdown_matches_sql(spark, odd, name, sql, ordered):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql, ordered=ordered)


def _close(got, expected, float_cols):
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for i, (x, y) in enumerate(zip(g, e)):
            if i in float_cols and x is not None and y is not None:
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert x == y


def test_order_totals(spark, odd):
    cols, expected = duck(odd, a.ORDER_TOTALS_SQL)
    df = jobs.order_totals(spark, odd)
    assert df.columns == cols
    _close(rows_of(df), expected, {2})


def test_ship_delay_by_mode(spark, odd):
    cols, expected = duck(odd, a.SHIP_DELAY_BY_MODE_SQL)
    df = jobs.ship_delay_by_mode(spark, odd)
    assert df.columns == cols
    _close(rows_of(df), expected, {4})


def test_top_customers_keep_ties(spark):
    from pyspark.sql import Row
    rows = [Row(year=2017, customer_name=f"n{i}", profit=v)
            for i, v in enumerate([5, 5, 4, 3, 3, 3, 1])]
    from decimal import Decimal
    df = spark.createDataFrame([(r.year, r.customer_name, Decimal(r.profit)) for r in rows],
                               "year int, customer_name string, profit decimal(18,6)")
    got = sorted(rows_of(a.top_customers_per_year(df, k=3)))
    assert [(g[1], g[2]) for g in got] == [(1, "n0"), (1, "n1"), (3, "n2")]
    got = sorted(rows_of(a.top_customers_per_year(df, k=4)))
    assert [g[1] for g in got] == [1, 1, 3, 4, 4, 4]


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_discount_band_margin(spark, which, request):
    folder = request.getfixturevalue(which)
    cols, expected = duck(folder, a.DISCOUNT_BAND_MARGIN_SQL)
    df = jobs.discount_band_margin(spark, folder)
    assert df.columns == cols and len(expected) > 4
    _close(rows_of(df), expected, {3})


def test_discount_bands(spark):
    rows = [(d, "c", p, 1) for d, p in ((None, 2.0), (float("nan"), 2.0), (-0.1, 4.0), (0.0, 4.0), (0.2, 5.0), (0.2000001, 5.0),
                                        (0.5, None), (0.51, 0.0), (0.9, 0.0))]
    df = spark.createDataFrame(rows, "discount double, category string, price double, profit int").withColumn(
        "profit", F.col("profit").cast("decimal(18,6)"))
    assert {(r.DiscountBand, r.n_lines, r.margin) for r in a.discount_band_margin(df).collect()} == {
        (None, 2, 0.5), ("none", 2, 0.25), ("low", 1, 0.2), ("medium", 1, 0.2), ("high", 2, None)}
