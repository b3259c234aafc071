"""Words and word n-grams of Arrow text columns, hashed a whole slice at a time.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, with
A-Z lower-cased. Words are hashed to 64 bits by one polynomial over all bytes
of a slice, so the cost per word has no Python step in it. Null texts count as
empty. Two different words or n-grams share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 1 << 20

_BYTE = np.arange(256)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
# Everything in ASCII but letters and digits: words then differ in letters only, not in punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = np.asarray(x, U64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))[_LOWER]
_STEP = mix(np.arange(101, 357, dtype=U64)) | U64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the longest slice seen so far."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, U64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, part of the column) of about ``limit`` bytes each; a text is never cut."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = row_ends(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def word_spans(texts: pa.Array, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of a slice, start of every word, end of every word).

    ``breaks`` says of each byte value whether it separates words.
    """
    ends = row_ends(texts)
    size = int(ends[-1] - ends[0])
    if not size:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    space = breaks[data]
    cut = np.zeros(size + 1, bool)
    cut[ends - ends[0]] = True
    before, after = cut[:-1].copy(), cut[1:]
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    return data, np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1


def row_ends(texts: pa.Array) -> np.ndarray:
    """Byte offsets between the rows of a large_string column."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def word_hashes(texts: pa.Array, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, number of words of each row) of one slice."""
    data, starts, stops = word_spans(texts, breaks)
    if not len(starts):
        return np.zeros(0, U64), np.zeros(len(texts), np.int64)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _power(_INVERSE, len(data))[starts])
    ends = row_ends(texts)
    return hashes, np.diff(np.searchsorted(starts, ends - ends[0]))


def run_hashes(words: np.ndarray, starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Hash of each run of ``counts`` words from ``starts`` on; equal runs hash alike wherever they stand."""
    sums = np.zeros(len(words) + 1, U64)
    np.cumsum(words * _power(_BASE, len(words)), out=sums[1:])
    return mix((sums[starts + counts] - sums[starts]) * _power(_INVERSE, len(words))[starts])


def shingle_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every n-word shingle in order, number of shingles of each row).

    A row with fewer than ``n`` words has its whole sequence as one shingle; a
    row without words has none.
    """
    stops = np.cumsum(counts)
    starts = stops - counts
    full = max(len(words) - n + 1, 0)
    rolled = np.zeros(full, U64)
    for k in range(n if full else 0):
        rolled += words[k:k + full] * _STEP[k]
    per_row = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out = np.zeros(int(per_row.sum()), U64)
    at = np.cumsum(per_row) - per_row
    if len(out):
        source = np.repeat(starts - at, per_row) + np.arange(len(out))
        long = np.repeat(counts >= n, per_row)
        out[long] = mix(rolled[source[long]])
    for row in np.flatnonzero((counts > 0) & (counts < n)):
        part = words[starts[row]:stops[row]]
        out[at[row]] = mix((part * _STEP[:len(part)]).sum(dtype=U64) + U64(len(part)))
    return out, per_row


def shingle_sets(texts: pa.Array, n: int, breaks: np.ndarray = _SPACE) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) for every row of a text column."""
    for first, part in text_slices(texts):
        hashes, per_row = shingle_hashes(*word_hashes(part, breaks), n)
        stops = np.cumsum(per_row)
        for row, (start, stop) in enumerate(zip(stops - per_row, stops, strict=True)):
            yield first + row, np.unique(hashes[start:stop])
