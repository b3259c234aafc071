"""Hand-computed results on a small edge fixture, and the basic input checks.

All rows here are made up for the test.
"""

import pytest

from conftest import rows_of
from ordermill.operators import quality as q
from ordermill.operators import reports as r
from ordermill.operators.master import build_master

LINE_SCHEMA = ("row_id bigint, order_id string, order_date string, ship_date string, "
               "ship_mode string, customer_id string, product_id string, quantity bigint, "
               "price string, discount double, profit double, source_file string, "
               "received_at timestamp_ntz")
CUSTOMER_SCHEMA = ", ".join(f"{c} string" for c in (
    "customer_id", "customer_name", "email", "phone", "address", "segment", "country", "city",
    "state", "postal_code", "region"))
PRODUCT_SCHEMA = ("product_id string, category string, sub_category string, "
                  "product_name string, state string, unit_price double")


@pytest.fixture(scope="module")
def edge_master(spark):
    customers = [("C1", "Ada", "Norway"), ("C2", "Ada", "Chile"), ("C3", None, "Kenya"),
                 ("C4", "Bo", "Peru")]
    products = [("P1", "Furniture", "Chairs", "Stool", "North"),
                ("P2", "Technology", "Phones", "Handset", "North"),
                ("P2", "Technology", "Phones", "Handset", "South")]
    orders = [("O1", "21/8/2016", "C1", "P1", "10.50", 1.005),
              ("O1", "21/8/2016", "C1", "P2", "20", 10.0),
              ("O2", "05/01/2017", "C2", "P1", "abc", -2.675),
              ("O3", "31/2/2017", "C3", "P1", "7", 4.0),
              ("O4", "1/1/2018", "C3", "P1", None, None),
              ("O5", "2/3/2017", "C9", "P1", "1", 100.0),
              ("O6", "2/3/2017", "C1", None, "1", 200.0),
              ("O7", "3/3/2017", "C1", "P1", "1", 0.004),
              ("O8", "4/3/2017", "C1", "P1", "1", 0.004)]
    lines = spark.createDataFrame(
        [(i, o, d, d, "Same Day", c, p, 1, price, 0.0, profit, "f.json", None)
         for i, (o, d, c, p, price, profit) in enumerate(orders)], LINE_SCHEMA)
    cust = spark.createDataFrame(
        [(k, n, None, None, None, None, country, None, None, None, None)
         for k, n, country in customers], CUSTOMER_SCHEMA)
    prod = spark.createDataFrame([p + (1.0,) for p in products], PRODUCT_SCHEMA)
    return build_master(lines, cust, prod).cache()


def _multiset(rows):
    return sorted(rows, key=lambda t: tuple("" if x is None else str(x) for x in t))


def test_customer_product_counts(edge_master):
    assert _multiset(rows_of(r.customer_product_counts(edge_master))) == _multiset(
        [("Ada", "Stool", 4), ("Ada", "Handset", 2), (None, "Stool", 2)])


def test_order_info(edge_master):
    assert _multiset(rows_of(r.order_info(edge_master))) == _multiset([
        ("O1", 1.01, "Ada", "Norway", "Furniture", "Chairs"),
        ("O1", 10.0, "Ada", "Norway", "Technology", "Phones"),
        ("O1", 10.0, "Ada", "Norway", "Technology", "Phones"),
        ("O2", -2.68, "Ada", "Chile", "Furniture", "Chairs"),
        ("O3", 4.0, None, "Kenya", "Furniture", "Chairs"),
        ("O4", None, None, "Kenya", "Furniture", "Chairs"),
        ("O7", 0.0, "Ada", "Norway", "Furniture", "Chairs"),
        ("O8", 0.0, "Ada", "Norway", "Furniture", "Chairs")])


def test_agg_table_year_in_order(edge_master):
    assert rows_of(r.agg_table_year(edge_master)) == [
        (None, "Furniture", "Chairs", None, 4.0),
        (2016, "Furniture", "Chairs", "Ada", 1.01),
        (2016, "Technology", "Phones", "Ada", 20.0),
        (2017, "Furniture", "Chairs", "Ada", -2.67),
        (2018, "Furniture", "Chairs", None, None)]


def test_profit_reports_in_order(edge_master):
    assert rows_of(r.profit_by_year(edge_master)) == [
        (None, 4.0), (2016, 21.01), (2017, -2.67), (2018, None)]
    assert rows_of(r.profit_by_year_category(edge_master)) == [
        (None, "Furniture", 4.0), (2016, "Furniture", 1.01), (2016, "Technology", 20.0),
        (2017, "Furniture", -2.67), (2018, "Furniture", None)]
    assert rows_of(r.profit_by_customer(edge_master)) == [("Ada", 18.34), (None, 4.0)]
    assert rows_of(r.profit_by_customer_year(edge_master)) == [
        (None, None, 4.0), ("Ada", 2016, 21.01), ("Ada", 2017, -2.67), (None, 2018, None)]


def _orders(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _sample_row(i, price="18.90"):
    return (i, "XX-2015-000000042", "3/2/2015", "9/2/2015", "Second Class", "ZZ-0000007",
            "OFF-PA-90000001", 5, price, 0.1, -4.25, "f.json", None)


def test_empty_and_non_empty(spark):
    assert q.is_empty(_orders(spark, []))
    assert not q.is_empty(_orders(spark, [_sample_row(1), _sample_row(2)]))


def test_all_null_column_check(spark):
    full = _orders(spark, [_sample_row(1), _sample_row(2)]).drop("received_at")
    assert all(row[-1] for row in rows_of(q.null_columns(full, "t")))
    one_null = _orders(spark, [_sample_row(1, price=None)])
    rows = {row[1]: row for row in rows_of(q.null_columns(one_null, "t"))}
    assert rows["price"][4] is True and rows["price"][5] is False


def test_row_count_boundary(spark):
    two = _orders(spark, [_sample_row(1), _sample_row(2)])
    assert rows_of(q.row_count_check(two))[0] == (2, True)
    assert rows_of(q.row_count_check(two.limit(1)))[0] == (1, False)
    assert rows_of(q.row_count_check(two.limit(0)))[0] == (0, False)


def test_required_columns(spark):
    df = _orders(spark, [_sample_row(1)])
    assert q.columns_check(df, ["order_id", "ship_date"])
    assert not q.columns_check(df, ["customer_name"])
    assert not q.columns_check(df, ["Order_ID"])
