"""Benchmark decontamination: test items found inside documents by containment.

Containment is |item and document| / |item| over word shingles, so a short item
counts in full inside a very long document. Items are partitioned by size. An
item's sketch is made of its smallest shingle hashes, just as many as it takes
for a document that holds enough of the item to hold one of them. A document
that meets a sketch is then checked against the item's whole shingle set, so
the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.words import PUNCTUATION, U64, shingle_hashes, shingle_sets, text_slices, word_hashes

# Shingle hashes of test items that one search sends to the executors (32 MB); more items take more searches.
BLOCK_HASHES = 4_000_000


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))


def _item_sets(items: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for _, s in shingle_sets(_lower(batch.column(1)), n, PUNCTUATION)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int64()),
                 pa.array([s.tobytes() for s in found], pa.binary())], ["item", "size", "hashes"])

    kind = items.schema[id_col].dataType.simpleString()
    return (items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
            .mapInArrow(sets, f"item {kind}, size long, hashes binary").where("size > 0"))


def _search(docs: DataFrame, id_col: str, text_col: str, block: list, item_type: str, n: int,
            share: float) -> DataFrame:
    """Items of one block that documents hold."""
    names = [row.item for row in block]
    sets = [np.frombuffer(row.hashes, U64) for row in block]
    need = [math.ceil(share * len(s) - 1e-9) for s in sets]
    partitions = {}
    for k, s in enumerate(sets):
        partitions.setdefault(len(s).bit_length(), []).append(k)
    sketches = []
    for members in partitions.values():
        keys = np.concatenate([sets[k][:len(sets[k]) - need[k] + 1] for k in members])
        owner = np.concatenate([np.full(len(sets[k]) - need[k] + 1, k) for k in members])
        order = np.argsort(keys, kind="stable")
        sketches.append((min(need[k] for k in members), keys[order], owner[order]))
    kind = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, found = [], [], []
            for first, part in text_slices(_lower(batch.column(1))):
                hashes, per_row = shingle_hashes(*word_hashes(part, PUNCTUATION), n)
                stops = np.cumsum(per_row)
                row = np.repeat(np.arange(len(per_row)), per_row)
                pairs = set()
                for least, keys, owner in sketches:
                    low = np.searchsorted(keys, hashes)
                    hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == hashes)
                    hit = hit[per_row[row[hit]] >= least]
                    high = np.searchsorted(keys, hashes[hit], "right")
                    for r, i, j in zip(row[hit].tolist(), low[hit].tolist(), high.tolist(), strict=True):
                        pairs.update((r, k) for k in owner[i:j].tolist())
                for r, k in sorted(pairs):
                    common = int(np.isin(sets[k], hashes[stops[r] - per_row[r]:stops[r]]).sum())
                    if common >= need[k]:
                        rows.append(first + r)
                        items.append(k)
                        found.append(common)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([names[k] for k in items], names_type),
                 pa.array([len(sets[k]) for k in items], pa.int64()), pa.array(found, pa.int64())],
                ["id", "item", "size", "found"])

    names_type = pa.array(names).type
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"id {kind}, item {item_type}, size long, found long")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", n: int = 5,
                 share: float = 0.8) -> DataFrame:
    """(id_col, item_col, n_shingles, n_found, containment) for every item that a document holds.

    A document holds an item when it has at least ``share`` of the item's
    distinct ``n``-word shingles; an item with fewer words is one shingle, found
    only in texts of the same words. Letters compare in lower case and
    punctuation is ignored. Null and wordless texts or items match nothing.
    Repeated rows give repeated results; other columns are not read. Items are
    searched in blocks of bounded size, each against all documents.
    """
    sets = _item_sets(items, item_col, item_text_col, n)
    blocks = 1 + (sets.agg(F.sum("size")).first()[0] or 0) // BLOCK_HASHES
    kind = items.schema[item_col].dataType.simpleString()
    found = []
    for k in range(blocks):
        block = sets.where(F.pmod(F.xxhash64("hashes"), F.lit(blocks)) == k).collect()
        if block:
            found.append(_search(docs, id_col, text_col, block, kind, n, share))
    if not found:
        found = [docs.select(F.col(id_col).alias("id"), F.lit(None).cast(kind).alias("item"),
                             F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("found")).limit(0)]
    return reduce(DataFrame.union, found).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("size").alias("n_shingles"),
        F.col("found").alias("n_found"), (F.col("found") / F.col("size")).alias("containment"))


def decontaminate(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """The rows of ``docs`` that hold no test item, all columns kept; options as for ``contaminated``."""
    leaks = contaminated(docs, items, id_col, text_col, **options).select(id_col).distinct()
    return docs.join(leaks, id_col, "left_anti")
