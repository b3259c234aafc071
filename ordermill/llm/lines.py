"""Repeated lines, and near-duplicate ones within one edited word, by a deletion-neighbourhood join.

Two lines lie within one edit (a word changed, added or left out) exactly when
they become equal after at most one word is deleted from each. Every line emits
hashed keys of itself and of all its one-word deletions, equal keys join on
all words that are left, and the edit distance is then verified. Before that,
lines are screened: two such lines also agree on their first or last half, so a
line that shares neither half with another has no neighbour. Everything here is
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import checkpointed

# Candidate lists up to this many rows (32 MB of keys) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(at, digest, n, words) of each line that isn't blank; at is (id, line), n the number of words."""
    split = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "content"))
    words = F.array_remove(F.split(F.lower("content"), " "), "")
    return (split.where(F.col("content").rlike(r"\S")).select(F.struct("id", "line").alias("at"), words.alias("words"))
            .select("at", F.xxhash64("words").alias("digest"), F.size("words").alias("n"), "words"))


def _halves(words: Column) -> Column:
    """Keys of the first and last halves, for partners of the same length, one word more and one less."""
    def keys(size: Column) -> list[Column]:
        half = F.floor(size / 2).cast("int")
        return [F.xxhash64(size, F.lit("first"), F.slice(words, F.lit(1), half)),
                F.xxhash64(size, F.lit("last"), F.slice(words, F.size(words) - half + 1, half))]

    return F.array(*keys(F.size(words)), *keys(F.size(words) - 1))


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """(digest, n, at, key, gone): the line itself (gone 0) and each deletion of its gone-th word.

    A key combines the hashes of neighbouring words, so a deletion changes
    three terms of it and a long line costs no more per key than a short one.
    """
    edged = lines.withColumn("w", F.concat(F.array(F.lit("\n")), "words", F.array(F.lit("\n"))))
    pair = lambda i, j: F.xxhash64(F.get("w", i), F.get("w", j))
    whole = F.aggregate(F.sequence(F.lit(1), F.size("w") - 1), F.lit(0).cast("long"),
                        lambda total, i: total.bitwiseXOR(pair(i - 1, i)))
    deleted = F.transform(F.sequence(F.lit(1), F.size("w") - 2), lambda i: F.col("whole").bitwiseXOR(
        pair(i - 1, i)).bitwiseXOR(pair(i, i + 1)).bitwiseXOR(pair(i - 1, i + 1)))
    keyed = edged.withColumn("whole", whole)
    keys = keyed.select("digest", "n", "at",
                        F.posexplode(F.concat(F.array("whole"), deleted)).alias("gone", "key"))
    return keys.select("digest", "n", "at", "gone", F.xxhash64("key", F.col("n") - (F.col("gone") > 0).cast("int")).alias("key"))


def _exact_keys(keys: DataFrame, lines: DataFrame) -> DataFrame:
    """The keys that different lines share, made anew from all words left, in their order.

    The first keys tell no order of phrases, so lines with swapped phrases share
    them; such a line must not stand in for the true neighbours behind it.
    """
    shared = (keys.groupBy("key").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
              .where("low != high").select("key"))
    hits = keys.join(shared, "key", "left_semi").drop("key").join(lines.select("digest", "n", "words"), ["digest", "n"])
    rest = F.when(F.col("gone") == 0, F.col("words")).otherwise(
        F.concat(F.slice("words", F.lit(1), F.col("gone") - 1), F.slice("words", F.col("gone") + 1, F.col("n"))))
    return hits.select("digest", "n", "at", "gone", F.xxhash64(rest).alias("key"))


def _within_one_edit(a: str, b: str) -> Column:
    """Whether two word arrays are equal after at most one change, insertion or deletion."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    after = lambda c, skip: F.slice(c, differ + skip, F.greatest(F.size(c) - differ - skip + 1, F.lit(0)))
    step = lambda x, y: (F.size(x) >= F.size(y)).cast("int")
    return (F.abs(F.size(a) - F.size(b)) <= 1) & ((differ == 0) | (after(a, step(a, b)) == after(b, step(b, a))))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 8) -> DataFrame:
    """Lines that repeat an earlier line, or lie within one edited word of it.

    Returns id_col, line (from 0), kept_<id_col>, kept_line and n_edits (0 or 1).
    Lines rank by id and number; the earliest neighbour is named as kept. Words
    compare in lower case and repeated spaces are ignored. Exact repeats are reported
    at any length; an edited word is allowed from ``min_words`` words on, as short
    lines that differ in a word have little in common. Blank lines don't count. Null
    and empty texts have no lines to report, rows with a null id are not compared,
    and rows that repeat an id count as one text. Other columns are not read.
    """
    lines = _lines(docs, id_col, text_col)
    digest = ["digest", "n"]
    places = lines.select(*digest, "at", F.when(F.col("n") >= min_words, _halves(F.col("words"))).alias("halves")).transform(checkpointed)
    distinct = (places.groupBy(*digest).agg(F.min("at").alias("at"), F.max("at").alias("last"),
                                            F.any_value("halves").alias("halves")).transform(checkpointed))
    halves = distinct.select(*digest, F.explode("halves").alias("half"))
    shared = (halves.groupBy("half").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
              .where("low != high").select("half"))
    candidates = halves.join(shared, "half", "left_semi").select(*digest).distinct().transform(checkpointed)
    few = candidates.count() <= BROADCAST_ROWS
    known = (lines.join(F.broadcast(candidates) if few else candidates, digest, "left_semi")
             .groupBy(*digest).agg(F.min("at").alias("at"), F.any_value("words").alias("words")).transform(checkpointed))
    keys = _exact_keys(_neighbourhood(known), known).transform(checkpointed)
    # The same deletion, or a line that is itself the key, leaves one edit; two deletions may leave two.
    same = keys.groupBy("key", "gone").agg(F.min("at").alias("first"))
    nearest = same.groupBy("key").agg(F.min("first").alias("any"), F.min(F.when(F.col("gone") == 0, F.col("first"))).alias("itself"))
    near = (keys.join(same, ["key", "gone"]).join(nearest, "key")
            .withColumn("kept", F.when(F.col("gone") == 0, F.col("any")).otherwise(F.least("first", "itself")))
            .where("kept < at").groupBy(*digest).agg(F.min("kept").alias("kept")))
    other = known.select(F.col("at").alias("kept"), F.col("words").alias("kept_words"))
    edited = (known.join(near, digest).join(other, "kept").where(_within_one_edit("words", "kept_words"))
              .select(*digest, "kept"))
    gone = (distinct.select(*digest, "at", "last").join(edited, digest, "left")
            .where("kept is not null or at != last").select(*digest, F.col("at").alias("first"), "kept")
            .transform(checkpointed))
    return (places.select(*digest, "at").join(gone, digest)
            .where("kept is not null or at != first")
            .select(F.col("at.id").alias(id_col), F.col("at.line").alias("line"),
                    F.coalesce("kept.id", "first.id").alias(f"kept_{id_col}"),
                    F.coalesce("kept.line", "first.line").alias("kept_line"),
                    F.when(F.col("kept").isNull(), 0).otherwise(1).alias("n_edits")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 8, drop_emptied: bool = False) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` reports; columns stay.

    Rows stay too, unless ``drop_emptied`` is set. Then a text goes as a whole when
    its cut lines leave no word, or when a line of ``min_words`` words was cut and
    fewer words than that are left: such a rest of a copy resembles no other text.
    """
    gone = (repeated_lines(docs, id_col, text_col, min_words).groupBy(id_col)
            .agg(F.collect_set("line").alias("_gone")))
    pick = lambda places: F.transform(places, lambda i: F.get("_lines", i))
    n_words = lambda text: F.size(F.array_remove(F.split(F.translate(text, "\n\r\t", "   "), " "), ""))
    cut = docs.join(gone, id_col, "left").withColumn("_lines", F.split(F.col(text_col), "\n"))
    rest = F.array_join(pick(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")), "\n")
    cut = cut.withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(rest))
    if drop_emptied:
        left = n_words(F.col(text_col))
        long_cut = F.exists(pick(F.col("_gone")), lambda line: n_words(line) >= min_words)
        cut = cut.where(F.col("_gone").isNull() | (left >= min_words) | ((left > 0) & ~long_cut))
    return cut.drop("_gone", "_lines")
