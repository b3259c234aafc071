"""Order files: one JSON array of objects per file, or one object per line.

Fields bind by exact key name, a value that does not fit its type becomes null
for that field only, and a JSON number in a text field keeps its literal text,
which Spark's own JSON functions would rewrite (12.50 to 12.5). A file that is
not complete valid JSON yields no rows and is reported as malformed.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.schemas import ORDER_FIELDS, ORDER_FILE_SCHEMA

ORDER_SCAN_COLUMNS = ("file_path",) + tuple(c for _, c, _ in ORDER_FIELDS)


class _Number(str):
    """A JSON number as written, to be told from quoted text."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_refuse)


def _typed(value: object, kind: T.DataType) -> object:
    """The value as its column's type, or None where it doesn't fit."""
    if isinstance(kind, T.StringType):
        if not isinstance(value, str):
            return None
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    if not isinstance(value, _Number):
        return None
    if isinstance(kind, T.LongType):
        fits = re.fullmatch(r"-?[0-9]{1,19}", value) and -2**63 <= int(value) < 2**63
        return int(value) if fits else None
    number = float(value)
    return number if math.isfinite(number) else None


def decode_orders(body: bytes | None, file_format: str) -> tuple[str, list[dict]]:
    """(status, objects) of one order file.

    ``json`` is one JSON value, an array or a single object; ``jsonl`` has a
    value per line; any other format name stands for whichever of the two the
    file turns out to be. Values that are not objects are skipped.
    """
    if not body:
        return "zero_bytes", []
    try:
        text = body.decode("utf-8")
        whole = lambda: _DECODER.decode(text.strip(" \t\r\n"))
        each = lambda: [_DECODER.decode(line.strip(" \t\r")) for line in text.split("\n") if line.strip()]
        if file_format == "jsonl":
            found = each()
        elif file_format == "json":
            found = whole()
        else:
            try:
                found = whole()
            except ValueError:
                found = each()
    except (ValueError, RecursionError):
        return "malformed", []
    records = [{f: _typed(o.get(f), kind) for f, _, kind in ORDER_FIELDS}
               for o in (found if isinstance(found, list) else [found]) if isinstance(o, dict)]
    return ("ok" if records else "no_records"), records


def decode_order_files(files: DataFrame) -> DataFrame:
    """Per order file: its decoded objects (an array) and a status.

    status is 'zero_bytes', 'malformed', 'no_records' or 'ok'. Each body is
    parsed once, in full.
    """
    about = ["file_path", "source", "file_format", "landed_at", "n_bytes"]
    record = pa.struct([(f, {"bigint": pa.int64(), "double": pa.float64()}.get(kind.simpleString(), pa.string()))
                        for f, _, kind in ORDER_FIELDS])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                status, records = decode_orders(row.column("body")[0].as_py(), row.column("file_format")[0].as_py())
                yield pa.RecordBatch.from_arrays(
                    [*(row.column(c) for c in about), pa.array([records], pa.list_(record)), pa.array([status])],
                    [*about, "records", "status"])

    schema = T.StructType([*files.select(*about).schema, T.StructField("records", T.ArrayType(ORDER_FILE_SCHEMA)),
                           T.StructField("status", T.StringType())])
    return files.select(*about, "body").mapInArrow(decode, schema)


def scan_decoded(decoded: DataFrame) -> DataFrame:
    """Order objects of already decoded order files, one row each, with file_path."""
    ok = decoded.where(F.col("status") == "ok")
    exploded = ok.select("file_path", F.explode("records").alias("r"))
    return exploded.select("file_path", *[F.col(f"r.`{f}`").alias(c) for f, c, _ in ORDER_FIELDS])


def scan_order_files(files: DataFrame) -> DataFrame:
    """One row per order object of the given order files, with its file_path."""
    return scan_decoded(decode_order_files(files))


def read_order_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(order lines, unreadable lines) of JSON-lines files, read with Spark's splittable reader.

    A badly typed value nulls only its own field. Lines that are not JSON objects
    are returned as file_path and line.
    """
    raw = (spark.read.schema(T.StructType([*ORDER_FILE_SCHEMA, T.StructField("_line", T.StringType())]))
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_line").json(path)
           .withColumn("file_path", F.col("_metadata.file_path")))
    bad = F.col("_line").isNotNull() & F.json_object_keys("_line").isNull() & F.col("`Row ID`").isNull()
    fields = [F.col(f"`{f}`").alias(c) for f, c, _ in ORDER_FIELDS]
    return raw.where(~bad).select("file_path", *fields), raw.where(bad).select("file_path", F.col("_line").alias("line"))
