"""Typing rules on hand-picked texts, under the default and the legacy parser settings."""

import datetime as dt

import pytest

from conftest import rows_of
from ordermill.functions import day_first_date, money, plain_price, profit_decimal

DATES = [("5/1/2017", dt.date(2017, 1, 5)), ("05/01/2017", dt.date(2017, 1, 5)),
         ("29/2/2016", dt.date(2016, 2, 29)), ("31/2/2017", None), ("29/2/2017", None),
         ("2017-01-05", None), (" 2/1/2014", None), ("2/1/2014 ", None), ("", None),
         ("1/13/2016", None), ("001/1/2016", None), ("1/1/16", None), (None, None)]


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY"])
def test_day_first_dates(spark, policy):
    previous = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
    try:
        df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
        got = [r[0] for r in rows_of(df.select(day_first_date("t")))]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", previous)
    assert got == [d for _, d in DATES]


def test_plain_prices(spark):
    cases = [("573.174", 573.174), (" 469.696 ", 469.696), ("\t12\n", 12.0), ("-3", -3.0),
             ("+2.5", 2.5), ("n/a", None), ("", None), ("1,234.500", None), ("$12.00", None),
             ("1e3", None), (".5", None), ("5.", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in rows_of(df.select(plain_price("t")))] == [v for _, v in cases]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,), (0.004,), (None,), (float("nan"),)], "p double")
    got = [r[0] for r in rows_of(df.select(money(profit_decimal("p"))))]
    assert got == [1.01, -2.68, 0.0, None, None]
