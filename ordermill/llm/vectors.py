"""Near-duplicate embeddings: random-hyperplane signatures in several tables, then exact cosine.

Vectors with equal signatures in a table meet in one bucket, where their exact
cosines are computed in double precision. Every pair is counted in the first
table where it meets only. Buckets above ``CHUNK`` vectors are cut into chunks
that are compared two at a time in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.graph import connected_components
from ordermill.session import checkpointed

CHUNK = 2048


def _meet(sides: np.ndarray, signs: np.ndarray, units: np.ndarray, table: int, least: float,
          copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(links of every vector, smallest linked position) among the vectors of one bucket."""
    size = len(units)
    linked = np.zeros((size, size), bool)
    for k in range(0, size, 256):
        near = units[k:k + 256] @ units.T >= least
        a, b = np.nonzero(near)
        fresh = (a + k != b) & ((sides[a + k] != sides[b]) | (sides[a + k] < 0))
        for t in range(table):
            fresh &= signs[a + k, t] != signs[b, t]
        linked[a[fresh] + k, b[fresh]] = True
    roots = np.arange(size)
    while True:
        low = np.array([roots[row].min(initial=size) for row in linked])
        new = np.minimum(roots, low)
        new = new[new]
        if (new == roots).all():
            return linked @ copies, roots
        roots = new


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least: float = 0.9, tables: int = 24, bits: int = 12, seed: int = 7) -> DataFrame:
    """Per row: id_col, n_links, component_id, kept.

    Rows link when their cosine is at least ``least``. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id reachable by
    links, and ``kept`` says whether that is the row's own. A pair at cosine 0.9
    shares a 12-bit signature in one of 24 tables with a chance above 0.98, a
    closer pair almost surely. Null or zero vectors, and those with null or
    non-finite components, link with nothing; vectors link only with others of
    their length. Equal vectors always link and are compared once for all copies.
    Repeated ids stay separate rows; other columns are not read.
    """
    vector = F.col("vector")
    usable = (vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists(vector, lambda x: x != 0))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .withColumn("node", F.when(F.coalesce(usable, F.lit(False)),
                                       F.xxhash64(F.transform(vector, lambda x: x + F.lit(0.0))))))
    distinct = (rows.where("node is not null").groupBy("node")
                .agg(F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("copies")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(bits)
        for batch in batches:
            out = [[], [], [], [], [], []]
            for node, one, copies in zip(*(batch.column(k) for k in range(3)), strict=True):
                values = one.values.to_numpy(zero_copy_only=False)
                size = len(values)
                if size not in planes:
                    planes[size] = np.random.default_rng(seed).standard_normal((size, tables * bits))
                values = values / np.abs(values).max()
                unit = values / np.linalg.norm(values)
                signs = ((unit @ planes[size] > 0).reshape(tables, bits) @ weights).astype(np.int32)
                for x, y in zip(out, (node.as_py(), copies.as_py(), size, signs, signs.tobytes(), unit.tobytes()),
                                strict=True):
                    x.append(y)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int32()),
                 pa.array([x.tolist() for x in out[3]], pa.list_(pa.int32())), pa.array(out[4], pa.binary()),
                 pa.array(out[5], pa.binary())], ["node", "copies", "size", "keys", "signs", "unit"])

    signed = (distinct.select("node", "vector", "copies")
              .mapInArrow(sign, "node long, copies long, size int, keys array<int>, signs binary, unit binary")
              .transform(checkpointed))
    buckets = signed.select("node", "size", F.posexplode("keys").alias("table", "key"))
    large = (buckets.groupBy("size", "table", "key").count().where(F.col("count") > CHUNK)
             .withColumn("chunks", F.ceil(F.col("count") / CHUNK).cast("int")).drop("count").transform(checkpointed))
    full = signed.select("node", "copies", "size", "signs", "unit", F.posexplode("keys").alias("table", "key"))
    chunks = F.coalesce("chunks", F.lit(1))
    placed = (full.join(large, ["size", "table", "key"], "left")
              .withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
              .select("size", "table", "key", F.least("chunk", "other").alias("low"),
                      F.greatest("chunk", "other").alias("high"),
                      F.when(F.col("chunk") == F.col("other"), F.lit(-1)).otherwise(F.col("chunk")).alias("side"),
                      "node", "copies", "signs", "unit"))
    # A chunk's own members meet under (chunk, chunk); under (low, high) only members of different chunks do.
    group = ["size", "table", "key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(held: list[tuple]) -> pa.RecordBatch:
            node = np.array([h[0] for h in held])
            units = np.stack([np.frombuffer(h[3]) for h in held])
            signs = np.stack([np.frombuffer(h[2], np.int32) for h in held])
            sides = np.array([h[4] for h in held])
            links, roots = _meet(sides, signs, units, held[0][5], least, np.array([h[1] for h in held]))
            some = np.flatnonzero(links)
            return pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[roots[some]]),
                                               pa.array(links[some].astype(np.int64))], ["node", "root", "links"])

        key, held = None, []
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for row in zip(*columns, strict=True):
                if row[:5] != key:
                    if len(held) > 1:
                        yield settle(held)
                    key, held = row[:5], []
                held.append((*row[6:], row[5], row[1]))
        if len(held) > 1:
            yield settle(held)

    found = (placed.repartition(*group).sortWithinPartitions(*group).select(*group, "side", "node", "copies", "signs", "unit")
             .mapInArrow(compare, "node long, root long, links long").transform(checkpointed))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "root")).withColumnRenamed("component", "class")
    known = (rows.select("id", "node").join(distinct.select("node", "copies"), "node", "left")
             .join(links, "node", "left").join(components, "node", "left")
             .withColumn("class", F.coalesce("class", "node")))
    smallest = (known.where("class is not null").groupBy("class").agg(F.min("id").alias("component_id")))
    count = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return (known.join(smallest, "class", "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(id_col), count.cast("long").alias("n_links"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
