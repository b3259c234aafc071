"""Document fingerprints: every shingle hash below a fixed threshold.

Hashes of five-word shingles are spread evenly, so the share of them below the
threshold samples every document alike, whatever its size. Two fingerprints
hold the same part of what their texts share. That makes estimates of likeness
and containment fair between a paragraph and a book, and lets the fingerprints of
parts be merged into that of the whole. The ``SMALLEST`` hashes of a text are kept
even above the threshold, so that a short text is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.llm.words import shingle_hashes, text_slices, word_hashes

SMALLEST = 32
ONE_IN = 16
# Hashes have 63 bits, so that they order alike as signed numbers.
HIGHEST = (1 << 63) - 1


def _retained(texts: pa.Array, n: int, below: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(retained hashes of each row in ascending order, their number) slice by slice."""
    for _, part in text_slices(texts):
        hashes, per_row = shingle_hashes(*word_hashes(part), n)
        hashes, row = (hashes >> np.uint64(1)).astype(np.int64), np.repeat(np.arange(len(per_row)), per_row)
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        hashes, row = hashes[new], row[new]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = (hashes < below) | (rank < SMALLEST)
        yield hashes[kept], np.bincount(row[kept], minlength=len(per_row))


def fingerprint(text: Column | str, n: int = 5, one_in: int = ONE_IN) -> Column:
    """Fingerprint of a text column, an ascending array of distinct hashes.

    It keeps the hashes of all ``n``-word shingles that fall in the lowest
    ``one_in``-th part of their range. Null and wordless texts have an empty one,
    equal texts have equal ones; A to Z compare in lower case.
    """
    def retained(texts: pa.Array) -> pa.Array:
        parts = list(_retained(texts, n, HIGHEST // one_in))
        ends = np.cumsum(np.concatenate([[0], *(counts for _, counts in parts)]))
        values = np.concatenate([np.zeros(0, np.int64), *(hashes for hashes, _ in parts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))

    retained.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(retained, "array<bigint>")(text)


def _complete(prints: Column, one_in: int) -> Column:
    """The highest hash up to which a fingerprint misses none of its text."""
    return F.when(F.size(prints) < SMALLEST, F.lit(HIGHEST)).otherwise(
        F.greatest(F.element_at(prints, -1), F.lit(HIGHEST // one_in - 1)))


def _common(a: Column | str, b: Column | str, one_in: int) -> tuple[Column, Column, Column]:
    """(hashes of both, of the first, of the second) in the range that both fingerprints cover."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    end = F.least(_complete(a, one_in), _complete(b, one_in))
    covered = [F.size(F.filter(x, lambda h: h <= end)) for x in (a, b)]
    return F.size(F.filter(F.array_intersect(a, b), lambda h: h <= end)), *covered


def likeness(a: Column | str, b: Column | str, one_in: int = ONE_IN) -> Column:
    """Estimated Jaccard similarity of two texts, 0 to 1, from their fingerprints; 1 when both are empty."""
    both, first, second = _common(a, b, one_in)
    return F.coalesce(F.try_divide(both, first + second - both), F.lit(1.0))


def containment(part: Column | str, whole: Column | str, one_in: int = ONE_IN) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 when the first is empty."""
    both, first, _ = _common(part, whole, one_in)
    return F.coalesce(F.try_divide(both, first), F.lit(1.0))


def merged(a: Column | str, b: Column | str, one_in: int = ONE_IN) -> Column:
    """Fingerprint of two texts taken together: that of the union of their shingles."""
    return F.filter(F.array_sort(F.array_union(a, b)),
                    lambda h, rank: (h < HIGHEST // one_in) | (rank < SMALLEST))


def as_text(prints: Column | str) -> Column:
    """A fingerprint as text, 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(prints, lambda h: F.lpad(F.hex(h), 16, "0")), "")
