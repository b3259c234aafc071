"""Command line: ``python -m ordermill --orders P --customers P --products P --output ROOT``.

Reads order JSON, customer workbooks and product CSV from the given paths,
builds the master table and, depending on ``--mode``, validates the seven
reports (Test) or writes them as dated CSV snapshots (Dev, Prod).
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from ordermill.plans import runs
from ordermill.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="ordermill", description=__doc__.splitlines()[0])
    p.add_argument("--orders", required=True, help="order JSON file, folder or glob")
    p.add_argument("--orders-json-lines", action="store_true", help="one order object per line")
    p.add_argument("--customers", required=True, help="customer workbook file or folder")
    p.add_argument("--products", required=True, help="product CSV file or folder")
    p.add_argument("--output", default="", help="root of the dated CSV snapshots")
    p.add_argument("--mode", choices=runs.MODES, default="Test")
    p.add_argument("--run-date", type=dt.date.fromisoformat, default=None,
                   help="date of the snapshot folders (default: today)")
    p.add_argument("--min-rows", type=int, default=2)
    args = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(app_name="ordermill")
    inputs = runs.inputs_from_paths(spark, args.orders, args.customers, args.products,
                                    args.orders_json_lines)
    result = runs.run(inputs, args.output, args.mode, args.run_date or dt.date.today(),
                      args.min_rows)
    for row in result:
        print(*row, sep="\t")
    for file in inputs.unreadable.toLocalIterator():
        print("no rows", file.file_path, file.reason, sep="\t")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
