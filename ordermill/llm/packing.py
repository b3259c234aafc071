"""Best-fit packing of documents into fixed-length token sequences, in bulk steps.

Spark range-sorts the pieces of all documents by length and ranks them. Gaps of
open sequences and pieces still to place are both held as runs: so many of one
size, in rank order. Sizes are bounded by the sequence length, so the runs are
few however many documents there are. Each step sweeps one run of equal pieces,
longest first, over the successors among the gaps, that is the smallest gaps
that fit; rank settles which piece takes which gap; the gaps shrink, and the
next step follows. Spark then looks up the place of every piece by its rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tokenizer import encoder
from ordermill.session import checkpointed


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): documents with their end id, longer ones cut to ``size``.

    Only the first piece of a cut document may be shorter than ``size``.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for first in range(0, len(batch), 256):
                texts = batch.column(1).slice(first, 256).to_pylist()
                for k, ids in enumerate(encoder(tokenizer).encode(texts), first):
                    ids = np.append(ids, np.int32(end_id)).astype("<i4")
                    ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                    for number, stop in enumerate(ends):
                        begin = ends[number - 1] if number else 0
                        row.append(k)
                        piece.append(number)
                        start.append(begin)
                        length.append(stop - begin)
                        crc.append(zlib.crc32(ids[begin:stop].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit_runs(counts: dict[int, int], size: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length its placements (first rank, first sequence, offset, pieces per sequence).

    Ranks from ``first rank`` on fill sequences one after another with so many
    pieces each, the first of them at ``offset``.
    """
    gaps: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), ascending
    opened = 0
    plan: dict[int, list[tuple[int, int, int, int]]] = {}
    for length in sorted(counts, reverse=True):
        left, rank, places = counts[length], 0, []
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                free, first, many = gaps.pop(at)
            else:
                free, first, many = size, opened, -(-left // (size // length))
                opened += many
            each = free // length
            full = min(many, left // each)
            rest = left - full * each if full < many else 0
            places.append((rank, first, size - free, each))
            rank += full * each + rest
            left -= full * each + rest
            for run in ((free - each * length, first, full), (free - rest * length, first + full, int(rest > 0)),
                        (free, first + full + (rest > 0), many - full - (rest > 0))):
                if run[0] and run[2]:
                    insort(gaps, run)
        plan[length] = places
    return plan


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` (id, piece, start, length, ...) with sequence_id and offset.

    Sequences hold at most ``size`` tokens and have no gaps before their end.
    Equal lengths are placed in order of id and piece. An empty table gives none.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored first: finding the ranges reads the rows once more.
    ranked = (pieces.transform(checkpointed).repartitionByRange(parts, F.desc("length"), "id", "piece")
              .sortWithinPartitions(F.desc("length"), "id", "piece")
              .withColumn("place", F.monotonically_increasing_id()).transform(checkpointed))
    # The high bits of place are the partition. Ranges overlap in one length at most, so these
    # are no more rows than partitions and lengths together.
    runs = (ranked.groupBy("length", F.shiftright("place", 33).alias("part"))
            .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).orderBy("part", "first").collect())
    counts: dict[int, int] = {}
    shift: dict[tuple[int, int], int] = {}
    for run in runs:
        shift[run.length, run.part] = counts.get(run.length, 0) - run.first
        counts[run.length] = counts.get(run.length, 0) + run.n
    plan = {length: np.array(places) for length, places in best_fit_runs(counts, size).items()}
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            where = batch.column("place").to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                moved = np.array([shift[length, p] for p in (where[rows] >> 33).tolist()])
                rank, places = where[rows] + moved, plan[length]
                first, start, begin, each = places[np.searchsorted(places[:, 0], rank, "right") - 1].T
                sequence[rows] = start + (rank - first) // each
                offset[rows] = begin + (rank - first) % each * length
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
