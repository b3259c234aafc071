"""Spelling variants: words that differ by one letter, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at
most one up and one down. So a word's neighbours lie in a small box around its
counts, in the trees of its own length and of the lengths next to it. The upper
part of each tree places the words on tasks; a task builds the lower part over
the words of one region. A search goes down only those branches that the box
still reaches, and what it finds is compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import checkpointed

WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Letters are counted by code point modulo 32. Letters that share a count only bring more words to compare.
AXES = 32
# Words from which the regions are cut; they decide where words are placed, never which are found.
SAMPLE = 100_000
REGION = 16384
LEAF = 128


def lower(word: Column) -> Column:
    """A to Z in lower case; every other letter stays as it is."""
    return F.translate(word, CAPITALS, CAPITALS.lower())


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each run of letters occurs in all texts; null texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0))).alias("run"))
    return (runs.groupBy("run").count().groupBy(lower(F.col("run")).alias("word"))
            .agg(F.sum("count").alias("n")))


def _letters(words: list[str], length: int) -> np.ndarray:
    """One row of code points per word of ``length`` letters."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def _counts(letters: np.ndarray) -> np.ndarray:
    rows = np.arange(len(letters))[:, None] * AXES
    return np.bincount((rows + letters % AXES).ravel(), minlength=len(letters) * AXES).reshape(-1, AXES).astype(np.int32)


def _marks(counts: np.ndarray) -> np.ndarray:
    """Two bits per letter, for one and for two or more occurrences, so that a comparison takes one step."""
    bits = np.uint64(1) << np.arange(AXES, dtype=np.uint64)
    return ((counts > 0) * bits).sum(1, np.uint64) | ((counts > 1) * bits).sum(1, np.uint64) << np.uint64(AXES)


def _cut(counts: np.ndarray) -> tuple[int, int] | None:
    """(letter, most occurrences on the left side) that halves the words best; None if all are alike."""
    best, found = 0.0, None
    for most in range(int(counts.max(initial=0))):
        above = (counts > most).mean(0)
        share = np.minimum(above, 1 - above)
        if share.max() > best:
            best, found = share.max(), (int(share.argmax()), most)
    return found


def _sides(counts: np.ndarray, more: np.ndarray, less: np.ndarray,
           cut: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(searches that reach the left side, letters they may still gain and lose), then those of the right side."""
    letter, most = cut
    own = counts[:, letter]
    left = np.flatnonzero((own <= most) | (own == most + 1) & (less > 0))
    yield left, more[left], less[left] - (own[left] > most)
    right = np.flatnonzero((own > most) | (own == most) & (more > 0))
    yield right, more[right] - (own[right] <= most), less[right]


def _grow(counts: np.ndarray, size: int, regions: Iterator[int]):
    """A tree of cuts, (cut, left, right), whose leaves are region numbers."""
    cut = _cut(counts) if len(counts) > size else None
    if cut is None:
        return next(regions)
    right = counts[:, cut[0]] > cut[1]
    return cut, _grow(counts[~right], size, regions), _grow(counts[right], size, regions)


def _reach(tree, counts: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
    """(region, rows) of every region that the words' boxes reach; with no letters to gain or lose, their own."""
    todo = [(tree, np.arange(len(counts)), np.full(len(counts), more), np.full(len(counts), less))]
    while todo:
        node, rows, up, down = todo.pop()
        if isinstance(node, int):
            yield node, rows
        else:
            cut, *branches = node
            for branch, (some, up_left, down_left) in zip(branches, _sides(counts[rows], up, down, cut), strict=True):
                if len(some):
                    todo.append((branch, rows[some], up_left, down_left))


def _candidates(stored: np.ndarray, asked: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
    """(stored row, asking row) of all pairs whose letter counts allow one edit."""
    found = []
    has, wants = _marks(stored), _marks(asked)
    todo = [(np.arange(len(stored)), np.arange(len(asked)), np.full(len(asked), more), np.full(len(asked), less))]
    while todo:
        here, rows, up, down = todo.pop()
        cut = _cut(stored[here]) if len(here) > LEAF else None
        if cut:
            right = stored[here, cut[0]] > cut[1]
            for part, (some, *left) in zip((here[~right], here[right]), _sides(asked[rows], up, down, cut), strict=True):
                if len(some):
                    todo.append((part, rows[some], *left))
            continue
        for k in range(0, len(rows), 4096):
            for j in range(0, len(here), LEAF):
                a, b = np.nonzero(np.bitwise_count(has[here[j:j + LEAF], None] ^ wants[None, rows[k:k + 4096]]) <= more + less)
                found.append((here[a + j], rows[b + k]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words of each row, as long or one letter apart in length, differ by exactly one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    start = np.logical_and.accumulate(a == b[:, :-1], 1).sum(1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return start + end >= a.shape[1]


class _Region:
    """The words of one region, the most frequent first."""

    def __init__(self, words: list[str], counts: list[int]):
        ranked = sorted(zip((-n for n in counts), words, strict=True))
        self.words = np.array([w for _, w in ranked], object)
        self.n = np.array([-n for n, _ in ranked], np.int64)
        self.letters = _letters([w for _, w in ranked], len(words[0]))
        self.axes = _counts(self.letters)

    def near(self, asking: list[str]) -> list[tuple]:
        """(asking word, neighbours here, the most frequent neighbour, its count) where there is any."""
        letters = _letters(asking, len(asking[0]))
        longer = self.letters.shape[1] - letters.shape[1]
        here, rows = _candidates(self.axes, _counts(letters), int(longer >= 0), int(longer <= 0))
        right = _one_edit(self.letters[here], letters[rows])
        here, rows = here[right], rows[right]
        first = np.full(len(asking), len(self.words))
        np.minimum.at(first, rows, here)
        total = np.bincount(rows, minlength=len(asking))
        return [(asking[r], int(total[r]), self.words[first[r]], int(self.n[first[r]])) for r in np.flatnonzero(total)]


def _runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of each run of equal keys."""
    changes = np.any([np.diff(k) != 0 for k in keys], 0)
    return pairwise([0, *(np.flatnonzero(changes) + 1), len(keys[0])])


def _trees(words: DataFrame) -> dict[int, object]:
    """The upper tree of every length, with region numbers that are unique over all lengths."""
    total = words.count()
    picked = words.where(F.pmod(F.xxhash64("word"), F.lit(-(-total // SAMPLE) or 1)) == 0).select("word").toArrow()
    by_length: dict[int, list[str]] = {}
    for word in picked.column(0).to_pylist():
        by_length.setdefault(len(word), []).append(word)
    size = max(16, REGION * picked.num_rows // max(total, 1))
    regions = iter(range(1, 1 << 31))
    return {length: _grow(_counts(_letters(some, length)), size, regions) for length, some in by_length.items()}


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for every word that has a neighbour, one edited letter away.

    ``words`` has distinct words and their counts, ``(word, n)``. ``near`` is the
    neighbour that occurs most, of equally frequent ones the first in code-point
    order, and ``near_n`` its count.
    """
    trees = _trees(words)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(batch.column(0).to_pylist(), object)
            sizes = np.array([len(w) for w in found], int)
            for length in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == length)
                counts = _counts(_letters(found[rows].tolist(), length))
                goes = [(True, length - 1, 0, 1), (True, length, 1, 1), (True, length + 1, 1, 0), (False, length, 0, 0)]
                for asks, to, more, less in goes:
                    # A length that the sample missed is one region; its number is below all others.
                    for region, some in _reach(trees.get(to, -to), counts, more, less):
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(pa.scalar(region, pa.int64()), len(some)), pa.repeat(asks, len(some)),
                             pa.repeat(pa.scalar(length, pa.int32()), len(some)),
                             *(batch.column(k).take(pa.array(rows[some])) for k in range(2))],
                            ["region", "asks", "length", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, members, held = None, [], None
        for batch in batches:
            keys = [batch.column(k).cast(pa.int64()).to_numpy(zero_copy_only=False) for k in range(3)]
            found = []
            for start, end in _runs(*keys) if batch.num_rows else ():
                words, counts = (batch.column(k).slice(start, end - start).to_pylist() for k in (3, 4))
                if not keys[1][start]:
                    if keys[0][start] != region:
                        region, members = keys[0][start], []
                    members.append((words, counts))
                    held = None
                elif keys[0][start] == region:
                    held = held or _Region(*(sum(x, []) for x in zip(*members, strict=True)))
                    found += held.near(words)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("word", "n_near", "near", "near_n"), f, strict=True)) for f in found],
                pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())]))

    order = ["region", "asks", "length"]
    return (words.select("word", "n").mapInArrow(place, "region long, asks boolean, length int, word string, n long")
            .repartition("region").sortWithinPartitions(*order)
            .mapInArrow(search, "word string, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n")))


def _last(forms: DataFrame) -> DataFrame:
    """(word, root): the end of every chain of forms; each round doubles the steps taken."""
    while True:
        beyond = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = forms.join(beyond, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).transform(checkpointed)
        forms = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return forms


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Per word: word, form, root, n, n_near, form_n.

    Words are the runs of letters of all texts, A to Z in lower case, with at
    least ``least_letters`` letters and ``least_count`` occurrences, ``n``.
    ``n_near`` counts the other words that are one inserted, deleted or replaced
    letter away. ``form`` is the most frequent of them if it occurs at least
    ``ratio`` times as often as the word, else null; ``ratio`` must be above 1.
    ``root`` is where the chain of forms ends, for a word without a form the word
    itself. Null texts have no words, repeated rows count again, and an empty
    table gives no rows. Other columns are not read.
    """
    words = word_counts(docs, text_col).where(
        (F.length("word") >= least_letters) & (F.col("n") >= least_count)).transform(checkpointed)
    known = words.join(near_words(words), "word", "left").withColumn(
        "form", F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near"))).transform(checkpointed)
    roots = _last(known.where("form is not null").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("near_n")).alias("form_n"))
