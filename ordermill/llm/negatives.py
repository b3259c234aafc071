"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are compared by exact integer products, in a grid of row blocks and
anchor blocks. In a cell, the components of several rows are shifted to be
non-negative and set side by side as fields of one wide integer. One
multiplication per anchor component then serves all of them, and their scores
are cut out of the sum. The integers stay below 2^53, where double-precision
matrix products are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import checkpointed

# Most anchors and rows of a cell, on average, and rows scored at a time in it.
ANCHORS = 1024
ROWS = 16384
STEP = 1024


def packed_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """``rows @ anchors.T`` for 64-bit integers, several rows to a number."""
    if not rows.size or not anchors.size:
        return np.zeros((len(rows), len(anchors)), np.int64)
    low, floor = int(rows.min()), int(anchors.min())
    bits = (rows.shape[1] * (int(rows.max()) - low) * (int(anchors.max()) - floor)).bit_length() or 1
    fields = 53 // bits
    if not fields:
        return rows @ anchors.T
    shifted = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), np.int64)
    shifted[:len(rows)] = rows - low
    wide = sum(shifted[k::fields] << (bits * k) for k in range(fields))
    sums = (wide.astype(np.float64) @ (anchors - floor).T.astype(np.float64)).astype(np.int64)
    out = np.empty((len(shifted), len(anchors)), np.int64)
    for k in range(fields):
        out[k::fields] = (sums >> (bits * k)) & ((1 << bits) - 1)
    # Take back what the shifts added.
    return (out[:len(rows)] + floor * (rows - low).sum(1)[:, None]
            + low * anchors.sum(1)[None, :])


def _rank(groups: np.ndarray) -> np.ndarray:
    """Place of each row in its group, from 0; the groups are in ascending order."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` highest allowed scores of each column; of equal ones the upper rows."""
    if len(scores) > count:
        masked = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(masked, len(masked) - count, 0)[len(masked) - count])
    column, row = np.nonzero(allowed.T)
    order = np.lexsort((row, -scores[row, column], column))
    row, column = row[order], column[order]
    first = _rank(column) < count
    return row[first], column[first]


def _cell(table: pa.Table, count: int, percent: int) -> pa.Table:
    """(anchor, goal, id, score): the first rows of one cell for every anchor and goal.

    An anchor without goals looks for rows of its own label. One with goals looks
    for rows of other labels that score at most a goal and at least ``percent`` of it.
    """
    table = table.sort_by([("side", "ascending"), ("id", "ascending")])
    ids, labels = (table[name].to_numpy() for name in ("id", "label"))
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    n = int(np.count_nonzero(table["side"].to_numpy() == 0))
    if n in (0, len(ids)):
        return pa.table([np.zeros(0, np.int64)] * 4, ["anchor", "goal", "id", "score"])
    goals = table["goals"].slice(0, n).to_pylist()
    wanted = [None] if not any(goals) else range(max(map(len, goals)))
    found = {goal: [] for goal in wanted}
    for start in range(n, len(ids), STEP):
        part = slice(start, start + STEP)
        scores = packed_products(vectors[part], vectors[:n])
        same = labels[part, None] == labels[None, :n]
        other_id = ids[part, None] != ids[None, :n]
        for goal in wanted:
            if goal is None:
                allowed = same & other_id
            else:
                most = np.array([g[goal] if len(g) > goal else -1 for g in goals])
                least = np.array([-(-percent * int(m) // 100) for m in most])
                allowed = ~same & other_id & (scores <= most) & (scores >= least)
            row, column = _first(scores, allowed, count)
            found[goal].append((column, scores[row, column], ids[part][row]))
    out = []
    for goal, parts in found.items():
        column, score, other = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*parts, strict=True))
        order = np.lexsort((other, -score, column))
        order = order[_rank(column[order]) < count]
        aims = np.array([0 if goal is None else goals[c][goal] for c in column[order]], np.int64)
        out.append(pa.table([ids[column[order]], aims, other[order], score[order]], ["anchor", "goal", "id", "score"]))
    return pa.concat_tables(out)


def _search(rows: DataFrame, anchors: DataFrame, count: int, percent: int) -> DataFrame:
    """What ``_cell`` finds in a grid of cells, each a block of anchors and a stripe of all rows."""
    blocks, stripes = (max(1, -(-x.count() // most)) for x, most in ((anchors, ANCHORS), (rows, ROWS)))

    def dealt(frame: DataFrame, side: int, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return frame.select("*", F.lit(side).alias("side"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")).alias(other))

    def compare(table: pa.Table) -> pa.Table:
        return _cell(table, count, percent)

    return (dealt(anchors, 0, "block", blocks, "stripe", stripes)
            .unionByName(dealt(rows.withColumn("goals", F.lit(None).cast("array<bigint>")), 1, "stripe", stripes, "block", blocks))
            .groupBy(F.size("vector").alias("size"), "block", "stripe")
            .applyInArrow(compare, "anchor long, goal long, id long, score long"))


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of every anchor and goal, with their rank."""
    order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """Per anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Each component x counts as the integer floor(``scale`` * x), and a row's score is
    its inner product with the anchor; higher scores come first, of equal ones the
    smaller id. An anchor, a row that ``is_anchor`` holds for, has as positives
    its first ``positives`` other rows of the same label. Returned for each are the
    first ``negatives`` rows of other labels that score at most as high as the
    positive and at least ``percent`` of that.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part, nor do those whose product with themselves exceeds 64 bits.
    Vectors are compared with others of their length. Rows that repeat an id count
    each, but never for the anchor of that id, which is taken once. An empty table
    gives no rows; other columns are not read.
    """
    value = F.col("value")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    small = F.aggregate(value, F.lit(0.0), lambda total, x: total + (scale * x) * (scale * x)) < float(1 << 62)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("value"), is_anchor.alias("asks"),
                           F.col(label_col).isNotNull().alias("labelled"))
            .where(F.col("labelled") & F.col("id").isNotNull() & value.isNotNull() & finite & small)
            .select("id", "label", F.transform(value, lambda x: F.floor(scale * x)).alias("vector"), "asks")
            .transform(checkpointed))
    anchors = (rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
               .select("id", "own.label", "own.vector"))
    rows = rows.drop("asks")
    near = _ranked(_search(rows, anchors.withColumn("goals", F.array().cast("array<bigint>")), positives, percent),
                   positives).transform(checkpointed)
    goals = near.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("goals"))
    far = _ranked(_search(rows, anchors.join(goals, "id").select("id", "label", "vector", "goals"), negatives, percent), negatives)
    return (near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("goal"))
            .join(far, ["anchor", "goal"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    F.col("goal").alias("positive_score"), F.col("score").alias("negative_score")))
