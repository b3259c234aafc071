"""Exact Jaccard join of documents on word shingles, by regions, pivots and distance windows.

Jaccard distance is a metric, but unrelated texts all lie at distance 1 from
each other, so pivots drawn from the whole corpus separate nothing. Regions
are therefore cut by other means, and pivots work inside them:

1. *Rings and cells.* Documents fall into rings by set size; one whose partners
   may lie in the next ring is copied there. Within a ring the hash range is cut
   into cells. A link allows a bounded number of differing shingles, so two
   linked documents agree on at least one whole cell among the first few
   non-empty ones. Documents that agree on no cell with any other leave here, and
   so do those with too many own shingles, which no other set has.
2. *Regions.* The others order their shingles alike, rarest first. Two linked sets
   have a shingle in common before too many others have passed, so the sets that
   hold a shingle that early form a region. An edited copy has its edits first
   and meets few others, however large its family is.
3. *Pivots.* The member of a region with the most common shingles is its hub.
   Every set is compared with the best hub it meets, which connects most groups.
4. *Windows.* The members not connected to the bulk of their region become
   pivots, and the region is joined with them until all of it is connected or
   compared. The triangle inequality rules out pairs whose distances to one hub
   differ by more than the linking distance, and the shingles before the one that
   two sets share rule out pairs that can't have enough in common.

No link between different components is missed, and no group is expanded into
all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.graph import connected_components
from ordermill.llm.words import U64, mix, shingle_sets
from ordermill.session import checkpointed

# Member lists up to this many rows (16 MB of ids) are sent to every executor.
BROADCAST_ROWS = 1_000_000
# A region is joined with this many pivots at first, and with so many times more each time it is joined again.
PIVOTS = 4
# A bucket holds the shingles of about this many sets at a time.
BUCKET_SETS = 20_000


def _max_difference(size: int, percent: int) -> int:
    """The most shingles in which a set of ``size`` can differ from a linked one."""
    largest = size * 100 // percent
    return (100 - percent) * (size + largest) // (100 + percent)


def _rings(size: int, percent: int) -> list[tuple[int, int]]:
    """(ring number, largest set size) of a set's own ring and, near its edge, the next one."""
    ring, top = 0, 8
    while size > top:
        ring, top = ring + 1, top * 3 // 2
    own = [(ring, top)]
    if size * 100 // percent > top:
        own.append((ring + 1, top * 3 // 2))
    return own


def _cell_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked sets share at least one."""
    out = []
    need = _max_difference(len(hashes), percent) + 1
    for ring, top in _rings(len(hashes), percent):
        cells = (_max_difference(top, percent) + 1) * 6 // 5 + 6
        cell = ((hashes >> U64(32)) * U64(cells)) >> U64(32)
        starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        sums = np.add.reduceat(mix(hashes), starts)
        keys = mix(sums + mix(cell[starts] * U64(1024) + U64(ring)))[:need]
        if len(keys) < need:  # too few cells hold anything: such sets of a ring meet in one region
            keys = np.append(keys, mix(np.array([ring + 7], U64)))
        out.append(keys)
    return np.concatenate(out)


def _set_id(hashes: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(hashes + U64(1))) + U64(len(hashes))).view(np.int64))


def shingle_profile(docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """(id, n_shingles, set_id) per row; equal sets have equal ids, empty sets a null one."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_id(s) if len(s) else None) for _, s in shingle_sets(batch.column(1), n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s[0] for s in sets], pa.int64()),
                 pa.array([s[1] for s in sets], pa.int64())], ["id", "n_shingles", "set_id"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        profile, f"id {id_type}, n_shingles long, set_id long")


def _buckets(df: DataFrame, rows: int) -> int:
    """Number of buckets for ``rows`` sets, so that the size of one doesn't grow with the table."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // BUCKET_SETS, 8)


def _bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    return ((key >> U64(32)) * U64(buckets)) >> U64(32)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _packed(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with the values of each column that fall into it."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    at = np.flatnonzero(_changes(bucket))
    cut = np.append(at, len(bucket))[1:]
    parts = [pa.array([c[i:j].tobytes() for i, j in zip(at, cut, strict=True)], pa.binary())
             for c in (column[order] for column in columns.values())]
    return pa.RecordBatch.from_arrays([pa.array(bucket[at].astype(np.int32)), *parts], ["bucket", *columns])


def _unpacked(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in kinds.items()]


def _neighbours(docs: DataFrame, text_col: str, n: int, percent: int, buckets: int) -> DataFrame:
    """(node): the sets that agree on a cell with another one.

    Cells travel as packed arrays, one row per task and bucket, and copies of a
    set are merged before they are sent.
    """
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys: list[np.ndarray] = []
        nodes: list[np.ndarray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            key = np.concatenate(keys)
            return _packed(_bucket(key, buckets), keys=key, nodes=np.concatenate(nodes))

        for batch in batches:
            for _, hashes in shingle_sets(batch.column(0), n):
                if not len(hashes) or (node := _set_id(hashes)) in seen:
                    continue
                seen.add(node)
                keys.append(_cell_keys(hashes, percent))
                nodes.append(np.full(len(keys[-1]), node, np.int64))
                held += len(keys[-1])
                if held > 1_000_000:
                    yield packed()
                    keys, nodes, held = [], [], 0
        if keys:
            yield packed()

    def shared(table: pa.Table) -> pa.Table:
        key, node, holders = _holders(*_unpacked(table, keys=U64, nodes=np.int64))
        return pa.table({"node": np.unique(node[holders > 1])})

    return (docs.select(text_col).mapInArrow(cells, "bucket int, keys binary, nodes binary")
            .groupBy("bucket").applyInArrow(shared, "node long").distinct())


def _holders(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (key, node) in order of keys, and how many nodes hold the key of each."""
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = _changes(key, node)
    key, node = key[new], node[new]
    sizes = np.diff(np.append(np.flatnonzero(_changes(key)), len(key)))
    return key, node, np.repeat(sizes, sizes)


def _member_sets(docs: DataFrame, id_col: str, text_col: str, n: int, wanted: DataFrame) -> DataFrame:
    """(node, hashes) of the sets in ``wanted`` (id, node), read again from one text of each.

    Rows that repeat an id give repeated rows.
    """
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = [(node, s.tobytes()) for node, (_, s) in zip(
                    part.column(0).to_pylist(), shingle_sets(part.column(1), n), strict=True)
                    if len(s) and _set_id(s) == node]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[0] for f in found], pa.int64()),
                     pa.array([f[1] for f in found], pa.binary())], ["node", "hashes"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(wanted, "id").select("node", "text").mapInArrow(sets, "node long, hashes binary")


def _by_shingle(sets: DataFrame, buckets: int, kind: type = U64) -> DataFrame:
    """The shingles of all sets with their nodes, as packed arrays, one row per bucket and million shingles."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        nodes: list[np.ndarray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            key = np.concatenate(keys)
            return _packed(_bucket(key, buckets), keys=key.astype(kind), nodes=np.concatenate(nodes))

        for batch in batches:
            for node, hashes in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(np.frombuffer(hashes.as_buffer(), U64))
                nodes.append(np.full(len(keys[-1]), node, np.int64))
                held += len(keys[-1])
                if held > 1_000_000:
                    yield packed()
                    keys, nodes, held = [], [], 0
        if keys:
            yield packed()

    return sets.select("node", "hashes").mapInArrow(send, "bucket int, keys binary, nodes binary")


def _own_shingles(sets: DataFrame, buckets: int = 8) -> DataFrame:
    """(node, own): how many shingles of a set no other set in ``sets`` has, where there are any.

    Half of each hash is sent. Where that doesn't tell two shingles of a bucket apart, they aren't counted.
    Counts of one bucket of shingles travel as packed arrays too, as most sets are in all buckets.
    """
    def count(table: pa.Table) -> pa.Table:
        _, node, holders = _holders(*_unpacked(table, keys=np.uint32, nodes=np.int64))
        node, own = np.unique(node[holders == 1], return_counts=True)
        return pa.Table.from_batches([_packed(node % buckets, nodes=node, own=own.astype(np.int32))])

    def total(table: pa.Table) -> pa.Table:
        node, own = _unpacked(table, nodes=np.int64, own=np.int32)
        node, at = np.unique(node, return_inverse=True)
        return pa.table({"node": node, "own": np.bincount(at, own, len(node)).astype(np.int64)})

    return (_by_shingle(sets, buckets, np.uint32).groupBy("bucket").applyInArrow(count, "bucket int, nodes binary, own binary")
            .groupBy("bucket").applyInArrow(total, "node long, own long"))


def _regions(sets: DataFrame, sizes: DataFrame, percent: int, buckets: int) -> DataFrame:
    """(region, node, size, common, typical): the sets that hold a shingle early, rarest shingles first.

    ``sizes`` has node and size of every set. ``common`` is the most a set can share with another when this
    shingle is the first they share: itself and all that follow. A set whose shingles many others hold has a
    high ``typical``. Linked sets meet in the region of the first shingle they share.
    """
    def count(table: pa.Table) -> pa.Table:
        key, node, holders = _holders(*_unpacked(table, keys=U64, nodes=np.int64))
        met = holders > 1
        shingle, node, holders = key[met].view(np.int64), node[met], np.minimum(holders[met], 65535).astype(np.uint16)
        order = np.argsort(node, kind="stable")
        node = node[order]
        return pa.Table.from_batches([
            _packed(node % buckets, nodes=node, shingles=shingle[order], holders=holders[order])])

    def early(known: pa.Table, table: pa.Table) -> pa.Table:
        node, shingle, holders = _unpacked(table, nodes=np.int64, shingles=np.int64, holders=np.uint16)
        order = np.lexsort((shingle, holders, node))
        node, shingle, holders = node[order], shingle[order], holders[order]
        starts = np.flatnonzero(_changes(node))
        held = np.diff(np.append(starts, len(node)))
        after = np.repeat(starts + held, held) - np.arange(len(node))
        names, size = known.column("node").to_numpy(), known.column("size").to_numpy()
        order = np.argsort(names)
        size = size[order][np.searchsorted(names[order], node)] if len(node) else np.zeros(0, np.int64)
        typical = np.repeat(np.add.reduceat(np.log(holders.astype(float)), starts), held) / size if len(node) else np.zeros(0)
        keep = 100 * after >= percent * size
        return pa.table({"region": shingle[keep], "node": node[keep], "size": size[keep], "common": after[keep],
                         "typical": typical[keep]})

    shared = _by_shingle(sets, buckets).groupBy("bucket").applyInArrow(
        count, "bucket int, nodes binary, shingles binary, holders binary")
    known = sizes.select(F.pmod("node", F.lit(buckets)).cast("int").alias("bucket"), "node", "size")
    return known.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
        early, "region long, node long, size long, common long, typical double")


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct (a, b) of the (node, pivot) that met, the smaller first."""
    return met.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, common, total): sizes of intersection and union for each pair of sets."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, total = [], []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(left.as_buffer(), U64), np.frombuffer(right.as_buffer(), U64)
                common.append(len(np.intersect1d(x, y, assume_unique=True)))
                total.append(len(x) + len(y) - common[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(common, pa.int64()),
                 pa.array(total, pa.int64())], ["a", "b", "common", "total"])

    pairs = pairs.transform(checkpointed)
    few = F.broadcast if pairs.count() <= BROADCAST_ROWS else lambda df: df
    left = (sets.join(few(pairs.select(F.col("a").alias("node"))), "node", "left_semi")
            .select(F.col("node").alias("a"), F.col("hashes").alias("left")))
    right = sets.select(F.col("node").alias("b"), F.col("hashes").alias("right"))
    return (right.join(few(pairs), "b").join(left, "a").select("a", "b", "left", "right")
            .mapInArrow(sizes, "a long, b long, common long, total long"))


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: id_col, n_shingles, component_id.

    Two rows link when 100 * |intersection| >= percent * |union| of their sets
    of ``n``-word shingles. ``component_id`` is the smallest id reachable by
    links, the row's own included. A null text, or one without words, has an
    empty set and links with nothing. Rows with the same text always link;
    repeated ids give repeated rows. A null id is never a component's id unless
    all its rows have none. Other columns of ``docs`` are not read. An empty
    table gives an empty result.
    """
    profile = shingle_profile(docs, id_col, text_col, n).transform(checkpointed)
    buckets = _buckets(docs, profile.count())
    wanted = (profile.where("set_id is not null and id is not null").groupBy(F.col("set_id").alias("node"))
              .agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"))
              .join(_neighbours(docs, text_col, n, percent, buckets), "node").transform(checkpointed))
    sets = _member_sets(docs, id_col, text_col, n, wanted.select("id", "node")).transform(checkpointed)
    # What a set can have in common with others is at most its shingles that are not its own.
    common = F.col("size") - F.coalesce("own", F.lit(0))
    able = (wanted.join(_own_shingles(sets, buckets), "node", "left").where(100 * common >= percent * F.col("size"))
            .select("node", "size").transform(checkpointed))
    regions = _regions(sets.join(able, "node", "left_semi"), able, percent, buckets).transform(checkpointed)
    hubs = (regions.groupBy("region").agg(F.max(F.struct("typical", F.col("node").alias("hub"))).alias("best"),
                                          F.count(F.lit(1)).alias("n"))
            .where("n > 1").drop("n").transform(checkpointed))
    members = regions.drop("typical").join(hubs, "region").transform(checkpointed)
    nearest = members.groupBy("node").agg(F.max("best").alias("best")).select("node", F.col("best.hub").alias("hub"))
    compared = _compare(_pairs(nearest.where("node != hub").withColumnRenamed("hub", "pivot")), sets).transform(checkpointed)
    close = lambda found: found.where(100 * F.col("common") >= percent * F.col("total")).select("a", "b")
    links = close(compared)
    labels = connected_components(links)
    apart = compared.select("a", "b", (1 - F.col("common") / F.col("total")).alias("distance")).distinct()
    nearest = (nearest.withColumns({"a": F.least("node", "hub"), "b": F.greatest("node", "hub")})
               .join(apart, ["a", "b"], "left")
               .select("node", "hub", F.coalesce("distance", F.lit(0.0)).alias("distance")).transform(checkpointed))
    left = members.drop("best").join(nearest, "node")
    turns = PIVOTS
    while True:
        known = (left.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
                 .transform(checkpointed))
        bulk = (known.groupBy("region", "component").agg(F.count(F.lit(1)).alias("part"))
                .groupBy("region").agg(F.max(F.struct("part", "component")).alias("most"), F.count(F.lit(1)).alias("parts"))
                .where("parts > 1").select("region", F.col("most.component").alias("bulk")).transform(checkpointed))
        order = F.row_number().over(Window.partitionBy("region").orderBy("node"))
        pivots = (known.join(bulk, "region").where("component != bulk").withColumn("turn", order)
                  .where(F.col("turn") <= turns)
                  .select("region", *(F.col(c).alias(f"pivot_{c}") for c in known.columns if c != "region"))
                  .withColumnRenamed("pivot_node", "pivot").transform(checkpointed))
        if pivots.isEmpty():
            break
        common = F.least("common", "pivot_common")
        window = F.abs(F.col("distance") - F.col("pivot_distance")) <= 1 - percent / 100 + 1e-9
        met = (known.join(pivots, "region").where("component != pivot_component")
               .where(100 * common >= percent * (F.col("size") + F.col("pivot_size") - common))
               .where((F.col("hub") != F.col("pivot_hub")) | window))
        links = links.union(close(_compare(_pairs(met), sets))).transform(checkpointed)
        left = (known.join(bulk, "region", "left_semi")
                .join(pivots.select("region", F.col("pivot").alias("node")), ["region", "node"], "left_anti")
                .drop("component"))
        labels = connected_components(links)
        turns *= PIVOTS
    grouped = (profile.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    smallest = (grouped.where("component is not null").groupBy("component")
                .agg(F.min("id").alias("component_id")))
    return (grouped.join(smallest, "component", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, all columns kept."""
    groups = jaccard_groups(docs, id_col, text_col, n, percent)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti")
