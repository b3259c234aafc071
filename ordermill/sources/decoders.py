"""Per-file decoders for workbook and CSV bodies, run on executors.

Spark has no built-in reader for .xlsx, and a CSV body held in a column has
to be split into records with quoting rules. These functions are the small
per-file helpers; Spark spreads the files over tasks with ``mapInArrow`` and
does all typing, joining and aggregation afterwards.

Each decoder returns (status, records): status is 'ok', 'malformed',
'header_mismatch' or 'no_records'; records is a list of text tuples. A file
that turns out malformed part-way yields no records, so records are kept
until the file is fully read: a worksheet holds at most 1,048,576 rows and
only the first few columns are kept, and a CSV body is already whole in the
task's memory as one binary value.
"""

from __future__ import annotations

import csv
import io
import lzma
import zlib
import re
import zipfile
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _local(tag: str) -> str:
    """Element or attribute name without its namespace, so transitional and
    strict workbooks read alike."""
    return tag.rsplit("}", 1)[-1]


def _children(el, name: str):
    return [c for c in el if _local(c.tag) == name]


def _child(el, name: str):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _attr(el, name: str):
    for key, value in el.attrib.items():
        if _local(key) == name:
            return value
    return None


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _string_item(el) -> str:
    """Text of a shared or inline string: plain text, or rich-text runs joined in order."""
    parts = []
    for child in el:
        if _local(child.tag) == "t":
            parts.append(child.text or "")
        elif _local(child.tag) == "r":
            for t in child.iter():
                if _local(t.tag) == "t":
                    parts.append(t.text or "")
    return "".join(parts)


def _number_text(v: str) -> str:
    """Integer-valued numbers as plain digits (2134, not 2134.0); others as written."""
    try:
        d = Decimal(v)
    except InvalidOperation:
        return v
    # Spreadsheet numbers are doubles, so an exponent beyond theirs is not written out.
    if d.is_finite() and d.adjusted() < 400 and d == d.to_integral_value():
        return f"{d.to_integral_value():f}"
    return v


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    parts = base.split("/")[:-1] + target.split("/")
    out = []
    for p in parts:
        if p == "..":
            if out:
                out.pop()
        elif p and p != ".":
            out.append(p)
    return "/".join(out)


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, str | None]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = next(e for e in wb.iter() if _local(e.tag) == "sheet")
    rid = _attr(sheet, "id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    sheet_path, strings_path = None, None
    for rel in (e for e in rels.iter() if _local(e.tag) == "Relationship"):
        target = _resolve("xl/workbook.xml", rel.get("Target", ""))
        if rel.get("Id") == rid:
            sheet_path = target
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings_path = target
    if sheet_path is None:
        raise KeyError("first sheet not found")
    if strings_path is None and "xl/sharedStrings.xml" in z.namelist():
        strings_path = "xl/sharedStrings.xml"
    return sheet_path, strings_path


def decode_workbook(body: bytes, width: int, skip_header: bool = True):
    """Cells A.. of each sheet row after the header of the first worksheet, as text."""
    try:
        z = zipfile.ZipFile(io.BytesIO(body))
        sheet_path, strings_path = _first_sheet(z)
        shared = []
        if strings_path:
            for _, el in ET.iterparse(z.open(strings_path)):
                if _local(el.tag) == "si":
                    shared.append(_string_item(el))
                    el.clear()
        records = []
        row_no = 0
        for _, el in ET.iterparse(z.open(sheet_path)):
            if _local(el.tag) != "row":
                continue
            row_no = int(el.get("r")) if el.get("r") else row_no + 1
            cells = _children(el, "c")
            if (skip_header and row_no == 1) or not cells:
                el.clear()
                continue
            values = [None] * width
            col = -1
            for c in cells:
                ref = _CELL_REF.match(c.get("r") or "")
                col = _column_index(ref.group(1)) if ref else col + 1
                if col >= width:
                    continue
                kind = c.get("t", "n")
                v = _child(c, "v")
                if kind == "inlineStr":
                    item = _child(c, "is")
                    values[col] = _string_item(item) if item is not None else None
                elif v is None or v.text is None:
                    values[col] = None
                elif kind == "s":
                    values[col] = shared[int(v.text)]
                elif kind == "n":
                    values[col] = _number_text(v.text)
                else:
                    values[col] = v.text
            records.append(tuple(values))
            el.clear()
    except (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError, IndexError, StopIteration,
            EOFError, OSError, zlib.error, lzma.LZMAError, RuntimeError, ArithmeticError, TypeError):
        return "malformed", []
    return ("ok" if records else "no_records"), records


# Long quoted fields (product names, addresses) are data, not errors.
_CSV_FIELD_LIMIT = 2**31 - 1


def decode_csv(body: bytes, header: tuple[str, ...]):
    """Records after an exact header; blank lines skipped, empty fields null."""
    csv.field_size_limit(_CSV_FIELD_LIMIT)
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", []
    if text.startswith("\ufeff"):
        text = text[1:]
    # Only LF and CRLF end a record. The reader would also stop at a lone CR, so those are masked.
    mask = next(chr(c) for c in range(0xE000, 0x110000) if chr(c) not in text)
    text = re.sub("\r(?!\n)", mask, text)
    try:
        rows = [[f.replace(mask, "\r") for f in r]
                for r in csv.reader(io.StringIO(text, newline=""), strict=False) if r]
    except csv.Error:
        return "malformed", []
    if not rows or tuple(rows[0]) != tuple(header):
        return ("header_mismatch" if rows else "no_records"), []
    width = len(header)
    records = [tuple((r[i] if i < len(r) and r[i] != "" else None) for i in range(width))
               for r in rows[1:]]
    return ("ok" if records else "no_records"), records
