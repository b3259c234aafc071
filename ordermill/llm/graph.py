"""Connected components of link tables, by local forests and minimum labels."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import checkpointed


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links by one link from every node to its smallest reachable node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent.setdefault(up, up)
            x = parent[x]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for k in range(0, len(nodes), 50_000):
        part = nodes[k:k + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array([root(x) for x in part], pa.int64())], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is the smallest node reachable.

    ``links`` has two long columns; nulls and links of a node to itself are
    ignored. Each task first shrinks its links to a forest, so a component
    sends at most one row per node and task. Labels then spread by grouped
    minimums, each round also taking the label of the label; a node with very
    many links is reduced by partial aggregation. Rounds go on until nothing
    changes; each is written to the folder all executors share.
    """
    a, b = links.columns
    forest = (links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
              .mapInArrow(_local_forest, "a long, b long").distinct().transform(checkpointed))
    both = forest.select("a", "b").union(forest.select("b", "a"))
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("a"), F.min("b")).alias("component")).transform(checkpointed)
    while True:
        seen = (both.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("component").alias("near")))
        spread = labels.join(seen, F.col("node") == F.col("a"), "left").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        hop = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        after = spread.join(hop, F.col("new") == F.col("via"), "left").select(
            "node", F.least("new", "beyond").alias("component"), "old").transform(checkpointed)
        labels = after.select("node", "component")
        if after.where("component < old").isEmpty():
            return labels
