"""Validate and publish runs, and the dated CSV sink round trip."""

import datetime as dt
import os

import json

import pytest

from conftest import rows_of
from ordermill.operators import reports as r
from ordermill.plans import jobs
from ordermill.sources.tables import read_table

DAY = dt.date(2019, 1, 15)


def test_validate_reports(spark, odd):
    rows = {x[0]: x for x in rows_of(jobs.validate_reports(spark, odd))}
    assert set(rows) == set(r.REPORTS_BY_NAME)
    assert all(x[2] and x[3] for x in rows.values())
    assert rows["profit_by_year"][1] == jobs.profit_by_year(spark, odd).count()


def test_publish_reports(spark, odd, tmp_path, caplog):
    root = str(tmp_path / "out")
    got = {x[0]: x for x in rows_of(jobs.publish_reports(spark, odd, root, DAY))}
    assert set(got) == set(r.REPORTS_BY_NAME)
    for name, (_, n_rows, path) in got.items():
        assert path == f"{root}/year=2019/month=01/day=15/{name}"
        assert os.path.exists(os.path.join(path, "_SUCCESS"))
        assert n_rows == getattr(jobs, name)(spark, odd).count()
    # A same-day rerun replaces that day's folders; another day is kept.
    jobs.publish_reports(spark, odd, root, dt.date(2019, 1, 16))
    jobs.publish_reports(spark, odd, root, DAY)
    assert sorted(os.listdir(f"{root}/year=2019/month=01")) == ["day=15", "day=16"]


def test_publish_from_landing(spark, sf01, tmp_path):
    root = str(tmp_path / "landing-out")
    got = {x[0]: x for x in rows_of(jobs.publish_reports_from_landing(spark, sf01, root, DAY))}
    assert set(got) == set(r.REPORTS_BY_NAME)
    assert got["order_info"][1] > 0


def test_dated_sink_round_trip(spark, odd, tmp_path):
    root = str(tmp_path / "sink")
    back = jobs.dated_csv_sink(spark, odd, root, DAY)
    expected = jobs.customer_product_counts(spark, odd)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in expected.schema]
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert sorted(rows_of(back), key=key) == sorted(rows_of(expected), key=key)
