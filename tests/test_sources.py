"""Readers of landed files, checked against a brute-force reader and built fixtures."""

import datetime as dt
import io
import json
import zipfile

import pytest

from conftest import assert_same_rows, rows_of
from ordermill.schemas import ORDER_FIELDS
from ordermill.sources import landing, scan
from ordermill.sources.tables import read_table

FILES_SCHEMA = ("file_path string, source string, file_format string, landed_at timestamp_ntz, "
                "n_bytes bigint, body binary")


def landed(spark, entries):
    """A landed-files table from (path, source, format, body) tuples."""
    t0 = dt.datetime(2018, 1, 1)
    rows = [(p, s, f, t0 + dt.timedelta(hours=i), len(b), b)
            for i, (p, s, f, b) in enumerate(entries)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def _brute_orders(files):
    """Order rows decoded with Python's json module, literal number text kept."""
    out = []
    for r in files:
        if r["source"] != "orders" or not r["body"]:
            continue
        try:
            text = r["body"].decode("utf-8")
            num = lambda s: ("num", s)
            if r["file_format"] == "jsonl":
                objs = [json.loads(l, parse_float=num, parse_int=num)
                        for l in text.splitlines() if l.strip()]
            else:
                objs = json.loads(text, parse_float=num, parse_int=num)
        except (ValueError, UnicodeDecodeError):
            continue
        for o in objs:
            row = [r["file_path"]]
            for field, _, typ in ORDER_FIELDS:
                v = o.get(field)
                name = typ.simpleString()
                if isinstance(v, tuple):
                    lit = v[1]
                    if name == "string":
                        row.append(lit)
                    elif name == "bigint":
                        row.append(int(lit) if lit.lstrip("-").isdigit() else None)
                    else:
                        row.append(float(lit))
                elif isinstance(v, str) and name == "string":
                    row.append(v)
                else:
                    row.append(None)
            out.append(tuple(row))
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_order_scan_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    files = read_table(spark, folder, "landed_files")
    expected = _brute_orders(files.collect())
    got = rows_of(scan.scan_orders(files))
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_order_scan_edge_files(spark):
    # Made-up order files for the test.
    entries = [
        ("a.json", "orders", "json",
         b'[{"Row ID": 1, "Price": 573.174, "Quantity": "x", "Extra": 1},'
         b' {"Row ID": 2, "Price": "1,234.500", "Profit": null}]'),
        ("b.json", "orders", "json", b"[]\n"),
        ("c.json", "orders", "json", b""),
        ("d.json", "orders", "json", b'[{"Row ID": 1}, {"Row '),
        ("e.json", "orders", "json", b'[{"Row ID": 3}] trailing'),
        ("f.jsonl", "orders", "jsonl", b'{"Row ID": 4, "Discount": 0}\r\n\n{"Row ID": 5}\n'),
        ("g.jsonl", "orders", "jsonl", b'{"Row ID": 6}\n{"Row ID": 7, "Pri'),
    ]
    files = landed(spark, entries)
    got = sorted(rows_of(scan.scan_orders(files).select("file_path", "row_id", "quantity",
                                                         "price", "discount")))
    assert got == [("a.json", 1, None, "573.174", None), ("a.json", 2, None, "1,234.500", None),
                   ("f.jsonl", 4, None, None, 0.0), ("f.jsonl", 5, None, None, None)]
    reasons = dict(rows_of(scan.quarantine_unreadable_files(files).select("file_path", "reason")))
    assert reasons == {"b.json": "no_records", "c.json": "zero_bytes", "d.json": "malformed",
                       "e.json": "malformed", "g.jsonl": "malformed"}


def _xlsx(rows_xml: str, shared: list[str],
          main: str = "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
          rel: str = "http://schemas.openxmlformats.org/officeDocument/2006/relationships") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/sharedStrings" Target="sharedStrings.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{main}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_scan(spark):
    # Made-up customer workbooks for the test.
    shared = ["<si><t>Customer ID</t></si>", "<si><t>K-1</t></si>",
              "<si><r><rPr><b/></rPr><t>Ada</t></r><r><t xml:space=\"preserve\">  Lee</t></r></si>",
              "<si><t>1 Road\nTown, \"North\"</t></si>"]
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    body = (header
            + '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="s"><v>2</v></c>'
              '<c r="E2" t="s"><v>3</v></c><c r="G2"><v>2134</v></c><c r="J2"><v>2134.0</v></c>'
              '<c r="K2"><v>12.5</v></c></row>'
            + '<row r="3"></row>'
            + '<row r="4"><c r="B4" t="inlineStr"><is><t>Bo</t></is></c><c r="L4"><v>9</v></c></row>')
    files = landed(spark, [
        ("w1.xlsx", "customers", "xlsx", _xlsx(body, shared)),
        ("w2.xlsx", "customers", "xlsx", _xlsx(header, shared)),
        ("w3.xlsx", "customers", "xlsx", b"PK not a workbook"),
    ])
    got = sorted(rows_of(scan.scan_customers(files)), key=str)
    assert got == sorted([
        ("w1.xlsx", "K-1", "Ada  Lee", None, None, '1 Road\nTown, "North"', None, "2134",
         None, None, "2134", "12.5"),
        ("w1.xlsx", None, "Bo", None, None, None, None, None, None, None, None, None),
    ], key=str)
    reasons = dict(rows_of(scan.quarantine_unreadable_files(files).select("file_path", "reason")))
    assert reasons == {"w2.xlsx": "no_records", "w3.xlsx": "malformed"}


def test_product_csv_scan(spark):
    # Made-up product files for the test.
    head = "Product ID,Category,Sub-Category,Product Name,State,Price per product"
    good = (head + "\r\n"
            'P-1,Furniture,Chairs,"Desk ""Executive"", walnut",North,12.50\r\n'
            "\r\n"
            "P-2,Office,,Short\r\n"
            'P-3,Tech,Phones,"Two\nlines",South,12d\n'
            "P-4,Tech,Phones,Plain,South,1,234\n")
    files = landed(spark, [
        ("p1.csv", "products", "csv", good.encode()),
        ("p2.csv", "products", "csv", (head + "\n").encode()),
        ("p3.csv", "products", "csv",
         b"Product ID,Product Name,Category,Sub-Category,State,Price per product\nP-9,a,b,c,d,1\n"),
    ])
    got = sorted(rows_of(scan.scan_products(files)))
    assert got == [
        ("p1.csv", "P-1", "Furniture", "Chairs", 'Desk "Executive", walnut', "North", 12.5),
        ("p1.csv", "P-2", "Office", None, "Short", None, None),
        ("p1.csv", "P-3", "Tech", "Phones", "Two\nlines", "South", None),
        ("p1.csv", "P-4", "Tech", "Phones", "Plain", "South", 1.0),
    ]
    reasons = dict(rows_of(scan.quarantine_unreadable_files(files).select("file_path", "reason")))
    assert reasons == {"p2.csv": "no_records", "p3.csv": "header_mismatch"}


def test_manifest_matches_sql(spark, sf01):
    df = landing.input_manifest(read_table(spark, sf01, "landed_files"))
    assert_same_rows(df, sf01, landing.INPUT_MANIFEST_SQL)


def test_manifest_lists_absent_sources(spark):
    files = landed(spark, [("a.json", "orders", "json", b"")])
    got = {r[0]: r[1:] for r in rows_of(landing.input_manifest(files))}
    assert got == {"orders": (True, 1, 1, 0), "customers": (False, 0, 0, 0),
                   "products": (False, 0, 0, 0)}


def test_dedupe_resent_files(spark, tmp_path):
    # Made-up deliveries for the test: b re-sends a, d and e are both empty.
    files = landed(spark, [
        ("a.json", "orders", "json", b"[1]"), ("b-resend.json", "orders", "json", b"[1]"),
        ("c.csv", "products", "csv", b"[1]"), ("d.json", "orders", "json", b""),
        ("e.json", "orders", "json", b""), ("f.json", "orders", "json", b"[2]"),
    ])
    got = sorted((r[0], r[3]) for r in rows_of(landing.dedupe_resent_files(files)))
    assert got == [("b-resend.json", "a.json"), ("e.json", "d.json")]


def test_dedupe_matches_sql(spark, odd):
    df = landing.dedupe_resent_files(read_table(spark, odd, "landed_files"))
    assert_same_rows(df, odd, landing.DEDUPE_RESENT_FILES_SQL)


def test_guarded_load_statuses(spark, sf01):
    rows = {r[0]: r for r in rows_of(scan.guarded_load(read_table(spark, sf01, "landed_files")))}
    assert set(rows) == {"orders", "customers", "products"}
    assert all(r[4] == "ok" and r[5] is True for r in rows.values())
    files = landed(spark, [("a.json", "orders", "json", b"[]")])
    rows = {r[0]: r for r in rows_of(scan.guarded_load(files))}
    assert rows["orders"][4] == "empty" and rows["customers"][4] == "missing"
    assert all(r[5] is False for r in rows.values())


def test_strict_namespace_workbook(spark):
    # A made-up workbook saved with the strict namespaces.
    shared = ["<si><t>Customer ID</t></si>", "<si><t>K-7</t></si>"]
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><t>a@b.c</t></is></c></row>')
    body = _xlsx(rows, shared, main="http://purl.oclc.org/ooxml/spreadsheetml/main",
                 rel="http://purl.oclc.org/ooxml/officeDocument/relationships")
    files = landed(spark, [("s.xlsx", "customers", "xlsx", body)])
    got = rows_of(scan.scan_customers(files))
    assert got == [("s.xlsx", "K-7", None, "a@b.c") + (None,) * 8]


def test_csv_field_longer_than_default_limit(spark):
    # A made-up product whose quoted name is longer than 128 KB.
    name = "Long name " * 20000
    body = ("Product ID,Category,Sub-Category,Product Name,State,Price per product\n"
            f'P-1,Furniture,Chairs,"{name}",North,1.5\n').encode()
    files = landed(spark, [("long.csv", "products", "csv", body)])
    got = rows_of(scan.scan_products(files))
    assert len(got) == 1 and got[0][4] == name and got[0][6] == 1.5
