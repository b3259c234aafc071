"""Customer entity resolution: keys linked through a shared email or phone.

Keys and contact tokens form a bipartite graph; connected components are
found by min-label propagation, a sequence of joins and grouped minimums.
Each round's labels are checkpointed to the shared checkpoint folder, which
keeps the plan short and lets a lost executor recompute one round only. A
token shared by a huge number of keys is handled by the partial aggregation
of the grouped minimum, never by collecting its keys.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import checkpointed

log = logging.getLogger(__name__)


def normalized_email(c: str | Column) -> Column:
    """Trimmed, lower-cased email when it has exactly one '@' with text on both sides."""
    c = F.col(c) if isinstance(c, str) else c
    e = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(e.rlike(r"^[^@]+@[^@]+$"), e)


def normalized_phone(c: str | Column, min_digits: int = 7) -> Column:
    """The digits of a phone number when there are at least ``min_digits``."""
    c = F.col(c) if isinstance(c, str) else c
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(d) >= min_digits, d)


def contact_edges(customers: DataFrame) -> DataFrame:
    """(customer_id, token) pairs; a token is a normalized email or phone."""
    tokens = customers.select("customer_id", F.array(
        F.concat(F.lit("e:"), normalized_email("email")),
        F.concat(F.lit("p:"), normalized_phone("phone"))).alias("t"))
    return (tokens.select("customer_id", F.explode("t").alias("token"))
            .where(F.col("token").isNotNull()).distinct())


def next_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One round of ``connected_keys``: every key's label after it, and whether that changed.

    Labels and links grow with the customers, so they are shuffled and never
    broadcast, which would send them through the driver in every round.
    """
    token_label = (edges.join(labels.hint("merge"), "customer_id")
                   .groupBy("token").agg(F.min("label").alias("tl")))
    proposed = (edges.join(token_label.hint("merge"), "token")
                .groupBy("customer_id").agg(F.min("tl").alias("pl")))
    spread = labels.join(proposed.hint("merge"), "customer_id", "left").select(
        "customer_id", F.col("label").alias("old"),
        F.least("label", F.coalesce("pl", "label")).alias("label"))
    hop = spread.select(F.col("customer_id").alias("via"), F.col("label").alias("via_label"))
    return (spread.join(hop.hint("merge"), spread["label"] == hop["via"], "left")
            .select("customer_id",
                    F.least("label", F.coalesce("via_label", "label")).alias("label"), "old")
            .withColumn("changed", F.col("label") < F.col("old"))
            .drop("old"))


def connected_keys(edges: DataFrame, keys: DataFrame) -> DataFrame:
    """Smallest key of each component for every key, by min-label propagation.

    Each round every token takes the smallest label among its keys and every
    key the smallest label among its tokens; then each key also takes the
    label of its label (pointer jumping), which halves long chains, so the
    number of rounds grows with the logarithm of a component's diameter. Rounds
    go on until no label changes.
    """
    labels = keys.select("customer_id", F.col("customer_id").alias("label"))
    for round_no in itertools.count():
        new = next_labels(edges, labels)
        new = checkpointed(new)
        changed = new.where("changed").count()
        labels = new.select("customer_id", "label")
        log.info("entity round %d: %d labels changed", round_no, changed)
        if changed == 0:
            return labels


def customer_entity_resolution(customers: DataFrame) -> DataFrame:
    """Per distinct customer key: its entity (smallest linked key) and the entity's size."""
    keys = customers.select("customer_id").distinct()
    labels = connected_keys(contact_edges(customers), keys)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_size"))
    return (labels.join(sizes.hint("merge"), "label")
            .select("customer_id", F.col("label").alias("entity_id"), "entity_size"))


# Reference SQL (DuckDB): components by recursive reachability over shared tokens.
CUSTOMER_ENTITY_RESOLUTION_SQL = r"""WITH RECURSIVE tokens AS (
  SELECT customer_id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS token
  FROM customers
  WHERE regexp_full_match(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '[^@]+@[^@]+')
  UNION
  SELECT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g')
  FROM customers WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
  FROM tokens a JOIN tokens b USING (token)
), reach(a, b) AS (
  SELECT DISTINCT customer_id, customer_id FROM customers
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
)
SELECT a AS customer_id, min(b) AS entity_id, count(DISTINCT b) AS entity_size
FROM reach GROUP BY a"""
