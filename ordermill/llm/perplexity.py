"""Interpolated modified Kneser-Ney bigram model: counted in Spark, scored from mapped arrays.

Tasks count words and word pairs in packed arrays, which Spark groups by bucket.
Each bucket becomes one file of sorted 64-bit hashes with their counts in the
folder that all executors share. Workers map these files into memory, so the
model is neither sent through the driver nor held by each process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.shared import create_file, map_file
from ordermill.llm.words import U64, mix, text_slices, word_hashes
from ordermill.session import checkpointed, scratch_folder

START, END = U64(1), U64(2)
_PAIR = U64(0x9FB21C651E98DF25)
# Word pairs a task holds before it sends them on.
HELD = 1_000_000
# Buckets per shuffle partition. A task merges one bucket at a time, so more of them take less memory.
BUCKETS = 2
# Per word: occurrences; followers in all, and types of followers seen once, twice, more often; types of predecessors.
WORD_COLUMNS = 6


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (((hashes >> U64(32)) * U64(buckets)) >> U64(32)).astype(np.int64)


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sums of their rows of values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[at], np.add.reduceat(values, at, axis=0)


def _token_pairs(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(previous token, token, tokens per row) of a slice; every row ends in END."""
    words, counts = word_hashes(part)
    tokens = np.full(len(words) + len(counts), END, U64)
    sizes = counts + 1
    ends = np.cumsum(sizes) - 1
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words
    before = np.concatenate(([START], tokens[:-1]))
    before[ends - counts] = START
    return before, tokens, sizes


def _rows(bucket: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its part of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    at = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.zeros(0, int)
    cut = np.append(at[1:], len(bucket))
    packed = [pa.array([c[i:j].tobytes() for i, j in zip(at, cut, strict=False)], pa.binary())
              for c in (column[order] for column in columns)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[at], pa.int64()), *packed],
                                      ["bucket", *(f"c{k}" for k in range(len(columns)))])


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


@dataclass
class BigramModel:
    """Where the arrays lie, and the few numbers that hold for the whole corpus."""

    buckets: int
    frequent: np.ndarray
    tokens: int
    types: int
    pair_types: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float
    pair_files: dict[int, str] = field(default_factory=dict)
    word_files: dict[int, str] = field(default_factory=dict)


def _pair_bucket(before: np.ndarray, token: np.ndarray, frequent: np.ndarray, buckets: int) -> np.ndarray:
    """Pairs lie by their first word; those of very frequent first words are spread by both."""
    spread = np.isin(before, frequent)
    return _bucket(np.where(spread, mix(before * _PAIR + token), mix(before)), buckets)


def _discounts(types: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from the types seen 1 to 4 times."""
    n1, n2, n3, n4 = (max(float(x), 1.0) for x in types)
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])


def _seen(counts: np.ndarray) -> np.ndarray:
    return np.array([(counts == k).sum() for k in (1, 2, 3, 4)], np.int64)


def train(docs: DataFrame, text_col: str = "text") -> BigramModel | None:
    """Count every text of ``docs`` and store the model; None when there are no rows.

    A null text counts as empty: it holds the end token alone.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "bigrams")
    buckets = BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(text_col).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, held = [], [], 0
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                found, n = np.unique(_token_pairs(part)[1], return_counts=True)
                keys.append(found)
                values.append(n)
                held += len(found)
                if held > HELD:
                    key, value = _sum_by(np.concatenate(keys), np.concatenate(values))
                    yield _rows(_bucket(mix(key), buckets), key, value)
                    keys, values, held = [], [], 0
        if keys:
            key, value = _sum_by(np.concatenate(keys), np.concatenate(values))
            yield _rows(_bucket(mix(key), buckets), key, value)

    def merge_words(table: pa.Table) -> pa.Table:
        key, value = _sum_by(_joined(table, "c0", U64), _joined(table, "c1", np.int64))
        top = np.argsort(-value)[:64]
        return pa.table({"bucket": table.column("bucket")[:1], "c0": [key.tobytes()], "c1": [value.tobytes()],
                         "n": [int(value.sum())], "types": [len(key)],
                         "top": [key[top].tobytes()], "top_n": [value[top].tobytes()]})

    words = (texts.mapInArrow(count_words, "bucket long, c0 binary, c1 binary").groupBy("bucket")
             .applyInArrow(merge_words, "bucket long, c0 binary, c1 binary, n long, types long, top binary, top_n binary")
             .transform(checkpointed))
    # One row per bucket with its 64 most frequent words.
    parts = words.select("n", "types", "top", "top_n").collect()
    if not parts:
        return None
    tokens, types = sum(p.n for p in parts), sum(p.types for p in parts)
    top = np.concatenate([np.frombuffer(p.top, U64) for p in parts])
    top_n = np.concatenate([np.frombuffer(p.top_n, np.int64) for p in parts])
    frequent = np.append(top[top_n * 4 * buckets > tokens], START)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> pa.RecordBatch:
            before, token = np.concatenate(first), np.concatenate(second)
            order = np.lexsort((token, before))
            before, token = before[order], token[order]
            new = np.flatnonzero(np.concatenate(([True], (before[1:] != before[:-1]) | (token[1:] != token[:-1]))))
            n = np.diff(np.append(new, len(before))).astype(np.int32)
            return _rows(_pair_bucket(before[new], token[new], frequent, buckets), before[new], token[new], n)

        first, second, held = [], [], 0
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                before, token, _ = _token_pairs(part)
                first.append(before)
                second.append(token)
                held += len(token)
                if held > HELD:
                    yield send()
                    first, second, held = [], [], 0
        if first:
            yield send()

    def merge_pairs(table: pa.Table) -> pa.Table:
        before, token, n = _joined(table, "c0", U64), _joined(table, "c1", U64), _joined(table, "c2", np.int32)
        key = mix(before * _PAIR + token)
        order = np.argsort(key, kind="stable")
        key = key[order]
        at = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        n = np.add.reduceat(n[order].astype(np.int64), at)
        key, before, token = key[at], before[order][at], token[order][at]
        name, file = create_file(folder, f"pairs-{table.column('bucket')[0].as_py()}")
        with file:
            file.write(key.tobytes())
            file.write(n.astype(np.uint32).tobytes())
        context, follow = _sum_by(before, np.stack([n, n == 1, n == 2, n > 2], 1).astype(np.int64))
        word, types_before = np.unique(token, return_counts=True)
        keys = np.concatenate((context, word))
        stats = np.zeros((len(keys), WORD_COLUMNS), np.int64)
        stats[:len(context), 1:5] = follow
        stats[len(context):, 5] = types_before
        keys, stats = _sum_by(keys, stats)
        # A bucket holds far fewer than 2^32 pairs: those of frequent first words are spread.
        out = _rows(_bucket(mix(keys), buckets), keys, stats.astype(np.uint32))
        out = pa.Table.from_batches([out])
        blank = [None] * (len(out) - 1)
        return (out.append_column("file", pa.array([name, *blank], pa.string()))
                .append_column("source", pa.array([table.column("bucket")[0].as_py(), *blank], pa.int64()))
                .append_column("seen", pa.array([_seen(n).tolist(), *blank], pa.list_(pa.int64())))
                .append_column("n", pa.array([len(key), *blank], pa.int64())))

    pairs = (texts.mapInArrow(count_pairs, "bucket long, c0 binary, c1 binary, c2 binary").groupBy("bucket")
             .applyInArrow(merge_pairs, "bucket long, c0 binary, c1 binary, file string, source long, seen array<long>, n long")
             .transform(checkpointed))

    def merge_stats(table: pa.Table) -> pa.Table:
        keys, stats = [], []
        for kind, key, value in zip(*(table.column(c).to_pylist() for c in ("kind", "c0", "c1")), strict=True):
            keys.append(np.frombuffer(key, U64))
            value = np.frombuffer(value, np.uint32 if kind else np.int64)
            if kind == 0:
                value = np.pad(value[:, None], ((0, 0), (0, WORD_COLUMNS - 1)))
            stats.append(value.reshape(-1, WORD_COLUMNS))
        key, stat = _sum_by(np.concatenate(keys), np.concatenate(stats))
        name, file = create_file(folder, f"words-{table.column('bucket')[0].as_py()}")
        with file:
            file.write(key.tobytes())
            file.write(stat.tobytes())
        return pa.table({"source": table.column("bucket")[:1], "file": [name], "seen": [_seen(stat[:, 5]).tolist()],
                         "more": [int((stat[:, 5] > 2).sum())]})

    both = (words.select(F.lit(0).alias("kind"), "bucket", "c0", "c1")
            .union(pairs.select(F.lit(1), "bucket", "c0", "c1")))
    stored = both.groupBy("bucket").applyInArrow(
        merge_stats, "source long, file string, seen array<long>, more long").collect()
    listed = pairs.where("file is not null").select("source", "file", "seen", "n").collect()
    pair_types = sum(p.n for p in listed)
    seen = np.sum([w.seen for w in stored], axis=0)
    lower = _discounts(seen)
    rest = (lower[1] * seen[0] + lower[2] * seen[1] + lower[3] * sum(w.more for w in stored)) / pair_types
    return BigramModel(buckets, frequent, tokens, types, pair_types, _discounts(np.sum([p.seen for p in listed], axis=0)),
                       lower, float(rest), {p.source: p.file for p in listed}, {w.source: w.file for w in stored})


_mapped: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _find(keys: np.ndarray, bucket: np.ndarray, files: dict[int, str], width: int, kind: type) -> np.ndarray:
    """Stored values of each key, zeros where it is missing."""
    out = np.zeros((len(keys), width), np.int64)
    order = np.lexsort((keys, bucket))
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        name = files.get(int(bucket[rows[0]]))
        if name is None:
            continue
        if name not in _mapped:
            data = map_file(name)
            n = len(data) // (8 + width * np.dtype(kind).itemsize)
            _mapped[name] = data[:8 * n].view(U64), data[8 * n:].view(kind).reshape(n, width)
        known, values = _mapped[name]
        at = np.minimum(np.searchsorted(known, keys[rows]), len(known) - 1)
        hit = known[at] == keys[rows]
        out[rows[hit]] = values[at[hit]]
    return out


def _log_probabilities(before: np.ndarray, token: np.ndarray, model: BigramModel) -> tuple[np.ndarray, np.ndarray]:
    """(log10 probability of each token after the one before it, training count of each token)."""
    words, inverse = np.unique(np.concatenate((before, token)), return_inverse=True)
    stats = _find(words, _bucket(mix(words), model.buckets), model.word_files, WORD_COLUMNS, np.int64)
    context, own = stats[inverse[:len(before)]], stats[inverse[len(before):]]
    pairs, at, inverse = np.unique(mix(before * _PAIR + token), return_index=True, return_inverse=True)
    count = _find(pairs, _pair_bucket(before[at], token[at], model.frequent, model.buckets),
                  model.pair_files, 1, np.uint32)[inverse, 0]
    types = own[:, 5]
    low = (np.maximum(types - model.word_discounts[np.minimum(types, 3)], 0) / model.pair_types
           + model.word_rest / (model.types + 1))
    follow = np.maximum(context[:, 1], 1)
    high = np.maximum(count - model.pair_discounts[np.minimum(count, 3)], 0) / follow
    rest = np.where(context[:, 1] > 0, context[:, 2:5] @ model.pair_discounts[1:] / follow, 1)
    return np.log10(high + rest * low), own[:, 0]


def score(docs: DataFrame, model: BigramModel | None, id_col: str = "doc_id", text_col: str = "text",
          keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: id_col, the columns in ``keep``, n_tokens, n_known, train_tokens, base_score, score.

    ``score`` is the model's log10 probability of the whole text with its end,
    ``base_score`` that of an add-0.1 unigram model of the same training texts.
    10 ** (-score / n_tokens) is the perplexity. Null texts count as empty. With
    no model (no training rows) every word is unknown and both scores are 0.
    """
    picked = docs.select(id_col, *keep, F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)]
            for _, part in text_slices(batch.column(len(keep) + 1)):
                before, token, sizes = _token_pairs(part)
                at = np.cumsum(sizes) - sizes
                if model:
                    log, count = _log_probabilities(before, token, model)
                    base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
                else:
                    log, count, base = (np.zeros(len(token)) for _ in range(3))
                new = (sizes, np.add.reduceat((count > 0).astype(np.int64), at), np.add.reduceat(base, at), np.add.reduceat(log, at))
                out = [np.concatenate(x) for x in zip(out, new, strict=True)]
            total = np.full(len(batch), model.tokens if model else 0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, (out[0], out[1], total, out[2], out[3]))],
                [*batch.schema.names[:-1], "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in picked.schema[:-1])
    return picked.mapInArrow(
        run, f"{fields}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
