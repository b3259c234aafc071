"""Histories: versions of the customer master, and published figures from run to run."""

import datetime as dt
import io
import random
import zipfile
from xml.sax.saxutils import escape

import pytest

from conftest import rows_of
from ordermill.operators import history
from ordermill.plans import jobs
from ordermill.schemas import CUSTOMER_HEADER, CUSTOMERS_COLUMNS

FILES = "file_path string, source string, file_format string, landed_at timestamp_ntz, n_bytes long, body binary"
PROFITS = "year int, Category string, TotalProfit double"


def workbook(rows):
    """A workbook of made-up customers with text in the cells that are not None."""
    lines = [CUSTOMER_HEADER, *rows]
    cells = lambda n, row: "".join(f'<c r="{chr(65 + k)}{n}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
                                   for k, v in enumerate(row) if v is not None)
    parts = {"xl/workbook.xml": '<workbook xmlns:r="r"><sheets><sheet name="s" sheetId="1" r:id="a"/></sheets></workbook>',
             "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Type="/worksheet" Target="sheet.xml"/></Relationships>',
             "xl/sheet.xml": "<worksheet><sheetData>" + "".join(f'<row r="{n}">{cells(n, r)}</row>' for n, r in enumerate(lines, 1))
             + "</sheetData></worksheet>"}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(zipfile.ZipInfo(name), text)
    return out.getvalue()


def customer(key, name="N", city=None):
    return (key, name, None, None, None, None, None, city, None, None, None)


def day(n):
    return dt.datetime(2018, 1, n)


def versions(spark, files):
    rows = [(path, source, "xlsx", landed, len(body), body) for path, source, landed, body in files]
    return history.customer_versions(history.delivered_customers(spark.createDataFrame(rows, FILES)))


def expected(files):
    """The rules applied one delivery after another; ``files`` has (path, landed, rows)."""
    now, out = {}, []
    for at in sorted({landed for _, landed, _ in files}):
        stated = {r[0]: r[1:] for _, _, rows in sorted(f for f in files if f[1] == at) for r in rows if r[0] is not None}
        for key, details in stated.items():
            if key not in now or out[now[key]][1:-2] != details:
                if key in now:
                    out[now[key]] = (*out[now[key]][:-1], at)
                now[key] = len(out)
                out.append((key, *details, at, None))
    return set(out)


def test_versions_follow_the_deliveries(spark):
    rng = random.Random(3)
    files = [(f"{rng.randrange(10**6)}.xlsx", day(rng.randrange(1, 9)),
              [customer(rng.choice(["a", "b", "c", "d", None]), rng.choice(["N", "M"]), rng.choice([None, "", "X", "x "])) for _ in range(6)])
             for _ in range(14)]
    df = versions(spark, [(path, "customers", at, workbook(rows)) for path, at, rows in files])
    assert df.columns == [*CUSTOMERS_COLUMNS, "valid_from", "valid_to"]
    got = rows_of(df)
    assert set(got) == expected(files) and len(got) == len(set(got)) > 10
    assert sorted(r[0] for r in got if r[-1] is None) == ["a", "b", "c", "d"]


def test_sending_a_workbook_again_changes_nothing(spark):
    first, second = workbook([customer("a", "Old"), customer("b")]), workbook([customer("a", "New")])
    files = [("1.xlsx", "customers", day(1), first), ("2.xlsx", "customers", day(2), second), ("bad.xlsx", "customers", day(3), b"no workbook")]
    once = set(rows_of(versions(spark, files)))
    assert {(r[0], r[1], r[-2], r[-1]) for r in once} == {("a", "Old", day(1), day(2)), ("a", "New", day(2), None), ("b", "N", day(1), None)}
    assert set(rows_of(versions(spark, [*files, ("1-again.xlsx", "customers", day(5), first)]))) == once


def test_no_workbooks(spark):
    assert versions(spark, [("o.json", "orders", day(1), b"[]")]).collect() == []


def test_one_current_version_of_every_landed_customer(spark, sf01):
    df = jobs.customer_master_history(spark, sf01)
    current = [r.customer_id for r in df.where("valid_to is null").collect()]
    listed = {r.customer_id for r in jobs.scan_customers_xlsx(spark, sf01).where("customer_id is not null").collect()}
    assert len(current) == len(set(current)) and set(current) == listed
