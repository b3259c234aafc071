"""Readers for landed customer workbooks and product CSV files.

``mapInArrow`` hands each task Arrow batches of (file_path, body); the task
decodes its files and emits one row per record plus exactly one status row
per file, so the scan and the list of unreadable files come from one pass.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.schemas import CUSTOMERS_COLUMNS, PRODUCT_HEADER, PRODUCTS_COLUMNS
from ordermill.sources import decoders
from ordermill.sources.decoders import decode_csv, decode_workbook

# The decoders use only the standard library; shipping them by value means
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(decoders)

_STATUS_COLUMNS = ("file_path", "status")


def _decoded_schema(columns) -> str:
    return ", ".join(["position int", *(f"{c} string" for c in _STATUS_COLUMNS + tuple(columns))])


def _map_decoder(files: DataFrame, columns: tuple[str, ...], decode) -> DataFrame:
    """Run ``decode(body) -> (status, records)`` over every file on the executors.

    ``position`` is a record's place in its file, from 0.
    """
    width = len(columns)

    def run(batches):
        import pyarrow as pa
        names = list(_STATUS_COLUMNS + columns)
        for batch in batches:
            paths = batch.column("file_path").to_pylist()
            bodies = batch.column("body").to_pylist()
            for path, body in zip(paths, bodies):
                status, records = decode(body or b"")
                if not body:
                    status, records = "zero_bytes", []
                out = [[path] * len(records), [None] * len(records)]
                for i in range(width):
                    out.append([r[i] for r in records])
                out[0].append(path)
                out[1].append(status)
                for i in range(width):
                    out[2 + i].append(None)
                places = pa.array([*range(len(records)), None], pa.int32())
                yield pa.RecordBatch.from_arrays([places, *(pa.array(col, pa.string()) for col in out)],
                                                 names=["position", *names])

    # No shuffle of the bodies: the listing's own partitions (binaryFile packs
    # files by size, a stored listing by row group) already spread the files.
    return files.select("file_path", "body").mapInArrow(run, _decoded_schema(columns))


def decode_customer_workbooks(files: DataFrame) -> DataFrame:
    width = len(CUSTOMERS_COLUMNS)
    return _map_decoder(files, CUSTOMERS_COLUMNS, lambda b: decode_workbook(b, width))


def decode_product_csv(files: DataFrame) -> DataFrame:
    header = PRODUCT_HEADER
    return _map_decoder(files, PRODUCTS_COLUMNS, lambda b: decode_csv(b, header))


def file_statuses(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status").isNotNull()).select("file_path", "status")


def records_of(decoded: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The record rows of a decoded frame (status rows dropped)."""
    return decoded.where(F.col("status").isNull()).select("file_path", *columns)


def scan_customer_workbooks(files: DataFrame) -> DataFrame:
    """One row of eleven text columns per data row of every workbook's first sheet."""
    return records_of(decode_customer_workbooks(files), CUSTOMERS_COLUMNS)


# A number for the list price: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def typed_products(records: DataFrame) -> DataFrame:
    """Product records with unit_price as double (text that is not a number gives null)."""
    price = F.col("unit_price")
    return records.select(
        "file_path", "product_id", "category", "sub_category", "product_name", "state",
        F.when(price.rlike(NUMBER_PATTERN), price.try_cast("double")).alias("unit_price"))


def scan_product_csv(files: DataFrame) -> DataFrame:
    """One row per product record, fields by position; unit_price as double."""
    return typed_products(records_of(decode_product_csv(files), PRODUCTS_COLUMNS))
