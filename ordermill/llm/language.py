"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weighted counts of character 1- to 3-grams in a hashed
space. Document frequencies are counted over all training documents by Spark.
The classifier is fitted on a bounded number of labelled documents per
language with follow-the-regularised-leader updates and elastic-net penalties,
which leave most weights at zero, and its probabilities are then calibrated
with one temperature on documents that the fit did not see.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.words import row_ends, text_slices

DIMENSIONS = 1 << 15
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(texts: pa.Array) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """(row, whether it has a letter, hashed n-grams it holds, their counts) for every row."""
    for first, part in text_slices(pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))):
        ends = row_ends(part)
        raw = part.buffers()[2].to_pybytes()[ends[0]:ends[-1]] if ends[-1] > ends[0] else b""
        chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        lead = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
        stops = lead[ends - ends[0]]
        letter = _letters()[chars]
        code = np.where(letter, chars, 32).astype(np.uint32)
        for row in range(len(part)):
            start, stop = stops[row], stops[row + 1]
            if not letter[start:stop].any():
                yield first + row, False, np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            c = np.concatenate(([32], code[start:stop], [32])).astype(np.uint32)
            c = c[np.concatenate(([True], (c[1:] != 32) | (c[:-1] != 32)))]
            two = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
            three = two[:-1] * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F)
            grams = np.concatenate((c * np.uint32(0x165667B1), two, three)) >> np.uint32(17)
            counts = np.bincount(grams, minlength=DIMENSIONS)
            held = np.flatnonzero(counts)
            yield first + row, True, held, counts[held]


@dataclass
class LanguageModel:
    """Weights by hashed n-gram and language, inverse document frequencies and the temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def features(self, held: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[held]
        return x / max(np.linalg.norm(x), 1e-12)

    def probabilities(self, held: np.ndarray, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights[held] / self.temperature
        z = np.exp(z - z.max())
        return z / z.sum()


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(DIMENSIONS + 1, np.int64), 0
        for batch in batches:
            for _, _, held, _ in ngram_counts(batch.column(0)):
                total[held] += 1
                rows += 1
        total[DIMENSIONS] = rows
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["gram", "n"])

    out = np.zeros(DIMENSIONS + 1, np.int64)
    for gram, n in texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        out[gram] = n
    return int(out[-1]), out[:-1]


def _fit(rows: list[tuple[int, np.ndarray, np.ndarray]], model: LanguageModel, epochs: int,
         alpha: float, beta: float, l1: float, l2: float) -> None:
    """Follow-the-regularised-leader with per-weight rates over (label, n-grams, features)."""
    z = np.zeros(model.weights.shape)
    squares = np.zeros(model.weights.shape)

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((beta + np.sqrt(ns)) / alpha + l2)

    rng = np.random.default_rng(11)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            label, held, x = rows[k]
            w = weights(z[held], squares[held])
            p = x @ w
            p = np.exp(p - p.max())
            p /= p.sum()
            p[label] -= 1
            gradient = x[:, None] * p
            old = squares[held]
            new = old + gradient ** 2
            z[held] += gradient - (np.sqrt(new) - np.sqrt(old)) / alpha * w
            squares[held] = new
    model.weights = weights(z, squares)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          per_language: int = 500, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.001) -> LanguageModel:
    """Fit on the labelled rows of ``docs``; rows without label or text are left out.

    The fit takes at most ``per_language`` documents of each label, those with
    the smallest hash of their id; a fifth of them sets the temperature.
    Document frequencies cover all labelled rows.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")
                           ).where("label is not null and text is not null")
    total, frequency = _document_frequencies(labelled.select("text"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (labelled.select("id", "label").withColumn("turn", F.row_number().over(order))
              .where(F.col("turn") <= per_language).select("id", "label").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(ngram_counts(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h.astype(np.int32).tobytes() for _, _, h, _ in found], pa.binary()),
                 pa.array([c.astype(np.int32).tobytes() for _, _, _, c in found], pa.binary())],
                ["label", "held", "counts"])

    # At most per_language rows of each language, so both the join side and the result are small.
    sample = (labelled.join(F.broadcast(chosen), ["id", "label"]).select("label", "text")
              .mapInArrow(count, "label string, held binary, counts binary").where("length(held) > 0").collect())
    languages = sorted({row.label for row in sample})
    model = LanguageModel(languages, np.zeros((DIMENSIONS, len(languages))),
                          np.log((1 + total) / (1 + frequency)) + 1)
    rows = []
    for row in sorted(sample, key=lambda r: (r.label, r.held, r.counts)):
        held = np.frombuffer(row.held, np.int32)
        rows.append((languages.index(row.label), held, model.features(held, np.frombuffer(row.counts, np.int32))))
    aside = rows[::5]
    if len(languages) > 1:
        _fit([r for k, r in enumerate(rows) if k % 5], model, epochs, alpha, beta, l1, l2)
        best = (np.inf, 1.0)
        for temperature in np.geomspace(0.05, 20, 121):
            model.temperature = temperature
            loss = -sum(np.log(max(model.probabilities(h, x)[label], 1e-12)) for label, h, x in aside)
            best = min(best, (loss, float(temperature)))
        model.temperature = best[1]
    model.weights = model.weights.astype(np.float32)
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the calibrated probability of the predicted language.

    Only the text is looked at. A text that is null or holds no letter gets
    ``und`` and 0; so does every text when the model learned no language.
    Columns of ``docs`` named lang_pred or score are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    def predict(texts: pa.Array) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for _, letter, held, counts in ngram_counts(texts):
            if letter and model.languages:
                p = model.probabilities(held, model.features(held, counts))
                names.append(model.languages[int(p.argmax())])
                scores.append(float(min(p.max(), 1.0)))
            else:
                names.append(UNKNOWN)
                scores.append(0.0)
        return names, scores

    at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, lang_pred string, score double")
