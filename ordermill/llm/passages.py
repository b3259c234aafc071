"""Repeated passages: every run of enough words that an earlier place holds is found, wherever it starts.

The windows of ``min_words`` words are compared. Each has an anchor, the run of
about half its words with the smallest hash, so equal windows have equal anchors.
Neighbouring windows with the same anchor form a stretch, about one for seven
words. Only stretches whose anchor recurs are looked at again: equal stretches
are grouped whole, and of the different ones each window is grouped. Words
compare with A-Z lower-cased; spaces and line breaks between them don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.words import run_hashes, text_slices, word_hashes, word_spans
from ordermill.session import checkpointed

# Anchor lists up to this many rows (8 MB of hashes) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def _stretches(part: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """(row, first word, anchor, digest) of every stretch, its first window, and the hash of every window."""
    words, counts = word_hashes(part)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    windows = np.flatnonzero(place + size <= counts[row])
    if not len(windows):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    half = size // 2 + 1
    hashes = run_hashes(words, np.arange(len(words) - half + 1), half)
    anchor, at = hashes[windows], windows
    for step in range(1, size - half + 1):
        other = hashes[windows + step]
        at = np.where(other < anchor, windows + step, at)
        anchor = np.minimum(anchor, other)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    length = np.diff(first, append=len(windows)) + size - 1
    start = windows[first]
    return (row[start], place[start], anchor[first].view(np.int64), run_hashes(words, start, length).view(np.int64),
            first, run_hashes(words, windows, size).view(np.int64))


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    """The anchor of every stretch."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(_stretches(part, size)[2])], ["anchor"])

    return docs.select("text").mapInArrow(anchors, "anchor long")


def text_stretches(docs: DataFrame, size: int) -> DataFrame:
    """One row per stretch of every text: id, at (its first word), anchor, digest, windows (their hashes)."""
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in text_slices(batch.column(1)):
                row, at, anchor, digest, first, windows = _stretches(part, size)
                ends = pa.array(np.append(first, len(windows)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + start)), pa.array(at), pa.array(anchor), pa.array(digest),
                     pa.ListArray.from_arrays(ends, pa.array(windows))], ["id", "at", "anchor", "digest", "windows"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        stretches, f"id {kind}, at long, anchor long, digest long, windows array<long>")


def _in_characters(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``runs`` (id, start, stop, first; counted in words) as id, start, length, n_words, first in characters."""
    kind = docs.schema["id"].dataType.simpleString()

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_slices(batch.column(1), 1):
                data, begin, end = word_spans(part)
                runs = batch.column(2)[row].values
                start, stop = (runs.field(name).to_numpy() for name in ("start", "stop"))
                # Rows that repeat an id may differ in length.
                held = stop <= len(begin)
                start, stop = start[held], stop[held]
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                at = chars[begin[start]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(start), row))), pa.array(at),
                     pa.array(chars[end[stop - 1]] - at), pa.array(stop - start), runs.field("first").filter(pa.array(held))],
                    ["id", "start", "length", "n_words", "first"])

    grouped = runs.groupBy("id").agg(F.collect_list(F.struct("start", "stop", "first")).alias("runs")).transform(checkpointed)
    few = runs.count() <= BROADCAST_ROWS
    return (docs.join(F.broadcast(grouped) if few else grouped, "id").select("id", "text", "runs")
            .mapInArrow(offsets, f"id {kind}, start long, length long, n_words long, first {kind}"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 25) -> DataFrame:
    """Passages that an earlier text, or an earlier place of the same text, already holds.

    Returns id_col, start, length (characters of the original text), n_words and
    first_<id_col>, the row that keeps the passage. Places rank by id and then by
    word; the first stays, also where a text repeats itself so closely that copies
    overlap. Every run of ``min_words`` words or more that occurs earlier is
    covered; runs that touch are one passage, and the smallest id is named. Null
    and empty texts hold no passages; rows with a null id are not compared; rows
    that repeat an id count as one text. Other columns are not read.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    recurring = _anchors(docs, min_words).groupBy("anchor").count().where("count > 1").select("anchor").transform(checkpointed)
    few = recurring.count() <= BROADCAST_ROWS
    found = (text_stretches(docs, min_words).join(F.broadcast(recurring) if few else recurring, "anchor", "left_semi")
             .transform(checkpointed))
    key = ["anchor", "digest"]
    distinct = (found.groupBy(*key).agg(F.min(F.struct("id", "at", "windows")).alias("first"), F.count("*").alias("n"))
                .select(*key, "n", "first.*").transform(checkpointed))
    windows = (distinct.select(*key, "id", "at", F.posexplode("windows").alias("k", "window"))
               .select(*key, "window", F.struct("id", (F.col("at") + F.col("k")).alias("at")).alias("place")))
    shared = (windows.groupBy("anchor", "window").agg(F.min("place").alias("source"), F.max("place").alias("last"))
              .where("source != last").select("anchor", "window", "source").transform(checkpointed))
    partial = windows.join(shared, ["anchor", "window"]).where("place != source").transform(checkpointed)
    sources = partial.groupBy(*key).agg(F.min("source.id").alias("source_id"))
    copied = (distinct.where("n > 1").join(sources, key, "left")
              .select(*key, F.struct("id", "at").alias("source"), F.coalesce("source_id", "id").alias("first"))
              .transform(checkpointed))
    whole = (found.select(*key, F.struct("id", "at").alias("place"), F.size("windows").alias("n")).join(copied, key)
             .where("place != source").select("place", "source", "n", "first"))
    covered = whole.unionByName(partial.select("place", "source", F.lit(1).alias("n"), F.col("source.id").alias("first")))
    # Where a copy overlaps its source, the words of the source stay.
    start = F.when(F.col("place.id") == F.col("source.id"), F.greatest("place.at", F.col("source.at") + min_words))
    spans = covered.select("place.id", F.coalesce(start, "place.at").alias("start"),
                           (F.col("place.at") + F.col("n") + (min_words - 1)).alias("stop"), "first")
    in_order = Window.partitionBy("id").orderBy("start", "stop")
    before = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (spans.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first").alias("first"))
            .where(F.col("stop") - F.col("start") >= min_words).select("id", "start", "stop", "first").transform(checkpointed))
    return (_in_characters(docs, runs).dropDuplicates(["id", "start"])
            .select(F.col("id").alias(id_col), "start", "length", "n_words", F.col("first").alias(f"first_{id_col}")))


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of their texts; columns and row count stay."""
    spans = passages.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_cut"))
    piece = lambda done, cut: F.struct(
        F.concat(done["text"], F.substring(F.col(text_col), done["at"] + 1, cut["start"].cast("int") - done["at"])).alias("text"),
        (cut["start"] + cut["length"]).cast("int").alias("at"))
    rest = F.aggregate("_cut", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), piece,
                       lambda done: F.concat(done["text"], F.substring(F.col(text_col), done["at"] + 1, F.length(text_col))))
    return (docs.join(spans, id_col, "left")
            .withColumn(text_col, F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(rest)).drop("_cut"))
