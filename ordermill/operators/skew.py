"""Joins that keep a hot key away from the shuffle.

When one key holds a large share of the fact rows (a wholesale account, a
best-selling product) and the dimension is too big to broadcast, a sort-merge
join sends all of that key's rows to one task. ``split_hot_join`` finds the
keys whose share of fact rows reaches ``min_share`` (there are at most
1 / min_share of them), joins their fact rows to a broadcast of just their
dimension rows, and joins all other keys normally. Results equal the plain
inner join, repeats included. ``spread_join`` needs no search for such keys: it
deals the rows of every key over a few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HotKeysTooLarge(RuntimeError):
    """The dimension rows of the hot keys exceed the broadcast row limit."""


def hot_keys(fact: DataFrame, key: str, min_share: float) -> list:
    """Keys holding at least ``min_share`` of the fact rows; at most 1 / min_share of them."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return []
    threshold = min_share * total
    return [r[key] for r in counts.where(F.col(key).isNotNull() & (F.col("n") >= threshold))
            .select(key).collect()]


def split_hot_join(fact: DataFrame, dim: DataFrame, key: str, min_share: float = 0.01,
                   max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Inner equi-join on ``key`` with hot keys joined by broadcast, the rest as usual."""
    hot = hot_keys(fact, key, min_share)
    if not hot:
        return fact.join(dim, key, "inner")
    is_hot = F.col(key).isin(hot)
    hot_dim = dim.where(is_hot)
    n_hot_dim = hot_dim.count()
    if n_hot_dim > max_broadcast_rows:
        raise HotKeysTooLarge(f"{n_hot_dim} dimension rows for {len(hot)} hot keys")
    hot_part = fact.where(is_hot).join(F.broadcast(hot_dim), key, "inner")
    cold_part = fact.where(~is_hot).join(dim.where(~is_hot), key, "inner")
    return hot_part.unionByName(cold_part)


# Over how many tasks ``spread_join`` deals the fact rows of one key.
SPREAD = 4


def spread_join(fact: DataFrame, dim: DataFrame, key: str, by: tuple[str, ...], spread: int = SPREAD) -> DataFrame:
    """Inner equi-join on ``key`` for a dimension that is large, but much smaller than ``fact``.

    Tasks hold their dimension rows in memory and let the fact rows pass unsorted,
    so memory doesn't grow with the lines of a key. Every dimension row goes to
    ``spread`` places, each fact row to one of them, which its columns ``by`` decide:
    they should differ among the rows of a key.
    """
    places = F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_place")
    place = F.pmod(F.xxhash64(*by), F.lit(spread)).cast("int")
    return (fact.withColumn("_place", place)
            .join(dim.select("*", places).hint("shuffle_hash"), [key, "_place"], "inner").drop("_place"))
