"""Damaged and unusual input files: every good row is read and every bad file is named.

All file contents here are made up for the test, the damage included.
"""

import datetime as dt
import io
import zipfile

import pytest

from ordermill.functions import day_first_date
from ordermill.operators.analytics import order_totals
from ordermill.plans import incremental
from ordermill.sources import scan
from ordermill.sources.decoders import decode_csv, decode_workbook
from ordermill.sources.orders_json import decode_orders, read_order_lines

LINE = "row_id long, order_id string, order_date string, customer_id string, product_id string, price string, profit double"


def workbook(value="1", damage=False):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns:r="r"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<R><Relationship Id="r1" Target="worksheets/s.xml"/></R>')
        z.writestr("xl/worksheets/s.xml", f'<s><row r="2"><c r="A2"><v>{value}</v></c></row></s>')
    body = bytearray(out.getvalue())
    if damage:
        at = body.index(b"xl/worksheets/s.xml") + len("xl/worksheets/s.xml")
        body[at:at + 12] = b"\xff" * 12
    return bytes(body)


@pytest.mark.parametrize("body, status, prices", [
    (b'[{"Price": 12.50}, {"Price": 1e2}, {"Price": "x"}]', "ok", ["12.50", "1e2", "x"]),
    (b'{"Price": "one"}', "ok", ["one"]),
    (b'[{"Price": "a"}] [{"Price": "b"}]', "malformed", []),
    (b'[{"Price": "a"}] garbage]', "malformed", []),
    (b'[null, 3, {"Price": null}]', "ok", [None]),
    (b'[{"Price": "a"}', "malformed", []),
    (b"[]", "no_records", []),
    (b"", "zero_bytes", []),
])
def test_order_files(body, status, prices):
    got = decode_orders(body, "json")
    assert (got[0], [r["Price"] for r in got[1]]) == (status, prices)


def test_order_values_that_do_not_fit():
    _, (row,) = decode_orders(b'{"Profit": "NaN", "Quantity": 1.5, "Row ID": 99999999999999999999, "Discount": 1e999}', "json")
    assert [row[f] for f in ("Profit", "Quantity", "Row ID", "Discount")] == [None] * 4


def test_format_found_from_the_file():
    assert decode_orders(b'{"Row ID": 1}\n{"Row ID": 2}\n', "json or jsonl")[0] == "ok"
    assert decode_orders(b'{"Row ID": 1}\n{"Row I', "json or jsonl")[0] == "malformed"


def test_json_lines_with_a_bad_line(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"Row ID": 1, "Price": 12.50}\n{"Row ID":\n{"Row ID": null}\n{"Row ID": "x", "Price": "2"}\n')
    good, bad = read_order_lines(spark, str(tmp_path))
    assert {(r.row_id, r.price) for r in good.collect()} == {(1, "12.50"), (None, None), (None, "2")}
    assert [r.line for r in bad.collect()] == ['{"Row ID":']


def test_workbooks_never_end_a_job():
    assert decode_workbook(workbook("1E+30"), 1) == ("ok", [("1" + "0" * 30,)])
    assert decode_workbook(workbook(damage=True), 1) == ("malformed", [])


def test_lone_carriage_return_stays_in_its_field():
    assert decode_csv(b"a,b\r\nx\ry,1\r\nz,2\n", ("a", "b")) == ("ok", [("x\ry", "1"), ("z", "2")])


def test_damaged_workbook_is_listed(spark):
    files = spark.createDataFrame(
        [("c.xlsx", "customers", "xlsx", dt.datetime(2020, 1, 1), 9, workbook(damage=True)),
         ("o.json", "orders", "json", dt.datetime(2020, 1, 1), 9, b'[{"Row ID": 1}]')],
        "file_path string, source string, file_format string, landed_at timestamp_ntz, n_bytes long, body binary")
    assert [(r.file_path, r.reason) for r in scan.quarantine_unreadable_files(files).collect()] == [("c.xlsx", "malformed")]


def test_dates_end_with_their_year(spark):
    rows = spark.createDataFrame([("5/1/2017",), ("5/1/2017\n",), ("5/1/2017\r\n",)], "d string")
    assert [r[0] for r in rows.select(day_first_date("d")).collect()] == [dt.date(2017, 1, 5), None, None]


def test_very_large_prices_are_added(spark):
    big = "1" + "0" * 30
    rows = spark.createDataFrame([(1, "a", None, None, None, big, 1.0), (2, "a", None, None, None, "2.5", 1.0)], LINE)
    assert order_totals(rows).first().total_price == 1e30


def test_lines_later_in_a_merged_month_are_added_once(spark, tmp_path):
    customers = spark.createDataFrame([("c", "Ann", None, None, None)], "customer_id string, customer_name string, country string, state string, region string")
    customers = customers.selectExpr("*", "'x' segment", "'x' email", "'x' phone", "'x' address", "'x' city", "'x' postal_code")
    products = spark.createDataFrame([("p", "Toys", "Balls", "Ball", "x", 1.0)], "product_id string, category string, sub_category string, product_name string, state string, unit_price double")
    lines = spark.createDataFrame([(1, "2/3/2020", dt.datetime(2020, 3, 5)), (2, "3/3/2020", dt.datetime(2020, 3, 9))],
                                  "row_id long, order_date string, received_at timestamp_ntz").selectExpr(
        "*", "'o' order_id", "order_date ship_date", "'m' ship_mode", "'c' customer_id", "'p' product_id",
        "1L quantity", "'1' price", "0D discount", "1.5D profit", "'f' source_file")
    merge = lambda found: incremental.merge_by_received_month(
        found, customers, products, incremental.TotalsStore(spark, str(tmp_path / "store"))).first().n_lines
    assert merge(lines.where("row_id = 1")) == 1
    assert merge(lines) == 2
    assert merge(lines) == 2
