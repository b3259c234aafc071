"""Runs over real files on disk: readers by path, the three modes and the command line."""

import datetime as dt
import os

import pytest

from conftest import rows_of
from ordermill.operators import quality as q
from ordermill.operators import reports as r
from ordermill.plans import jobs
from ordermill.plans.sql_reports import SPARK_SQL, sql_report
from ordermill.sources import scan
from ordermill.sources.tables import read_table


def _write_landing(spark, folder, out):
    """Write every landed body of ``folder`` as a file under out/<source>/."""
    for row in read_table(spark, folder, "landed_files").collect():
        sub = "orders-lines" if row.file_format == "jsonl" else row.source
        target = os.path.join(out, sub, os.path.basename(row.file_path))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(row.body)


@pytest.fixture(scope="module")
def landing(spark, sf01, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("landing"))
    _write_landing(spark, sf01, out)
    return out


def test_json_lines_by_path(spark, sf01, landing):
    from ordermill.sources.orders_json import read_order_lines
    got = read_order_lines(spark, f"{landing}/orders-lines")[0].drop("file_path")
    files = read_table(spark, sf01, "landed_files").where("file_format = 'jsonl'")
    expected = scan.scan_orders(files).drop("file_path")
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert sorted(rows_of(got), key=key) == sorted(rows_of(expected), key=key)


def test_command_line(landing, tmp_path, capsys):
    from ordermill.__main__ import main
    assert main(["--orders", f"{landing}/orders", "--customers", f"{landing}/customers",
                 "--products", f"{landing}/products", "--mode", "Test"]) == 0
    assert "profit_by_year" in capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(SPARK_SQL))
def test_sql_reports_equal_dataframe_reports(spark, odd, name):
    master = jobs._master(spark, odd)
    assert rows_of(sql_report(spark, name, master)) == rows_of(getattr(r, name)(master))


def test_small_checks(spark, odd):
    lines = read_table(spark, odd, "order_lines")
    assert q.null_rows(lines, "price").count() == lines.where("price IS NULL").count()
    assert not q.is_empty(lines) and q.is_empty(lines.limit(0))
    assert rows_of(q.row_count_check(lines.limit(1)))[0] == (1, False)
    assert q.columns_check(lines, ["order_id", "ship_date"])
    assert not q.columns_check(lines, ["Customer Name"])
    assert q.columns_check(lines, [])


def test_path_manifest(spark, landing, tmp_path):
    from ordermill.sources.landing import path_manifest
    rows = {r[0]: r[1:] for r in rows_of(path_manifest(spark, {
        "orders": f"{landing}/orders", "customers": f"{landing}/customers",
        "products": str(tmp_path / "absent")}))}
    assert rows["orders"][0] is True and rows["orders"][1] > 0 and rows["orders"][2] > 0
    assert rows["products"] == (False, 0, 0)


def test_command_line_publishes(landing, tmp_path, capsys):
    from ordermill.__main__ import main
    out = tmp_path / "reports"
    assert main(["--orders", f"{landing}/orders", "--customers", f"{landing}/customers",
                 "--products", f"{landing}/products", "--mode", "Prod", "--output", str(out),
                 "--run-date", "2019-01-15"]) == 0
    day = out / "year=2019" / "month=01" / "day=15"
    assert sorted(os.listdir(day)) == sorted(r.REPORTS_BY_NAME)
    assert all((day / name / "_SUCCESS").exists() for name in r.REPORTS_BY_NAME)
    assert str(day / "profit_by_year") in capsys.readouterr().out
