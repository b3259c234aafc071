"""Token ids in Parquet list columns, for selective reads of tokens and of their metadata.

Rows lie in ascending id order over range-partitioned files. Token ids are
dictionary-encoded, the id and count columns delta-encoded. Small row groups
and pages with page indexes let a reader fetch a few documents, or the counts
alone, without touching other tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.tokenizer import encoder

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#before": "false",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path``, which must be new.

    Columns: id, part (range of ids, ascending), before (ids earlier in the
    part), n_tokens and ids. A null text holds the end id alone; rows with a
    null id come first; repeated ids stay separate rows, ordered by text.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for k in range(0, len(batch), 256):
                rows = batch.slice(k, 256)
                ids = [np.append(x, np.int32(end_id)) for x in encoder(tokenizer).encode(rows.column(1).to_pylist())]
                sizes = np.array([len(x) for x in ids])
                stops = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(rows), part), pa.int32()),
                     pa.array(before + stops - sizes), pa.array(sizes), lists], ["id", "part", "before", "n_tokens", "ids"])
                before += int(stops[-1])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, f"id {kind}, part int, before long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids) of a written folder; start counts all ids of rows before it.

    Reading only id, start and n_tokens leaves the token pages on storage.
    """
    stored = spark.read.schema(spark.read.parquet(path).schema).parquet(path)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per written part.
    base = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    return (stored.join(F.broadcast(base), "part")
            .select("id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids"))


def token_checksums(index: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32): checksum of the ids as little-endian 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            values = np.asarray(ids.values, dtype="<i4")
            ends = np.asarray(ids.offsets)
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["id", "start", "n_tokens", "ids_crc32"])

    kind = index.schema["id"].dataType.simpleString()
    return index.select("id", "start", "n_tokens", "ids").mapInArrow(
        check, f"id {kind}, start long, n_tokens long, ids_crc32 long")
