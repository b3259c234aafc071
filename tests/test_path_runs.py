"""A whole run over three folders accounts for every file in them."""

import datetime as dt
import logging
import os

import pytest
from ordermill.operators.reports import REPORTS_BY_NAME
from ordermill.sources import scan
from ordermill.sources.tables import read_table

DAY = dt.date(2019, 1, 15)
MORE = {  # made-up order files next to the landed ones
    "orders/again/zero bytes é%.json": (b"", None), "orders/again/one object.json": (b' {"Order ID": "x"}\n', 1),
    "orders/again/lines.json": (b'{"Order ID": "x"}\n\n{"Order ID": "y"}\n', 2), "orders/again/cut.json": (b'[{"Order ID": "x"}, {"Or', "malformed"),
    "orders/again/numbers.json": (b"[1, 2]", "no_records"), "products/none.csv": (b"", None), "customers/deep/er/none.xlsx": (b"", None),
}


@pytest.fixture(scope="module")
def folders(spark, odd, tmp_path_factory):
    """(root, n_rows or reason per file): all landed files, order files of both formats in one folder."""
    root = tmp_path_factory.mktemp("landed here")
    files = read_table(spark, odd, "landed_files")
    kept = {f"{r.source}/{r.file_path}": r.body for r in files.collect()}
    expected = {r.file_path: r.reason for r in scan.quarantine_unreadable_files(files).collect()}
    for scanned in (scan.scan_orders(files), scan.scan_customers(files), scan.scan_products(files)):
        expected |= {r.file_path: r["count"] for r in scanned.groupBy("file_path").count().collect()}
    expected = {name: expected[name.partition("/")[2]] for name in kept} | {n: f or "zero_bytes" for n, (_, f) in MORE.items()}
    for name, body in {**kept, **{n: b for n, (b, _) in MORE.items()}}.items():
        os.makedirs(os.path.dirname(root / name), exist_ok=True)
        (root / name).write_bytes(body)
    return str(root), expected


def test_command_line_names_every_file_without_rows(folders, capsys):
    from ordermill.__main__ import main
    root, expected = folders
    assert main(["--orders", f"{root}/orders", "--customers", f"{root}/customers", "--products", f"{root}/products"]) == 0
    told = [line.split("\t")[1:] for line in capsys.readouterr().out.splitlines() if line.startswith("no rows")]
    assert {path.partition("landed here0/")[2]: reason for path, reason in told} == {n: x for n, x in expected.items() if isinstance(x, str)}
