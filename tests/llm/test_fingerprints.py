"""Fingerprints against the shingle sets of whole texts. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from ordermill.llm import fingerprints as fp


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(6)
    text = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    long, part = text(20_000), text(3_000)
    short = text(20)
    return [(long, long[:len(long) // 2] + text(10_000)), (part, long + " " + part), (short, short + " more words"), (short, text(20)),
            (short.upper() + " A", short + "  a"), (None, ""), (None, short), ("one", "one"), ("one", "two"), (" \n", None)]


@pytest.fixture(scope="module")
def prints(spark, pairs):
    frame = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "id int, a string, b string, texts string")
    return frame.select("id", *(fp.fingerprint(c).alias(c) for c in "ab"), fp.fingerprint(F.concat_ws(" | ", "a", "b")).alias("joined"))


def test_estimates(prints, pairs):
    for row in prints.select("id", fp.likeness("a", "b").alias("like"), fp.containment("a", "b").alias("held")).collect():
        a, b = map(shingles, pairs[row.id])
        exact = min(len(a), len(b)) < 20 and max(len(a), len(b)) < fp.SMALLEST
        assert row.like == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=1e-9 if exact else 0.05)
        assert row.held == pytest.approx(len(a & b) / len(a) if a else 1, abs=1e-9 if exact else 0.08)


def test_equal_texts_have_equal_fingerprints(prints):
    equal = {r.id for r in prints.where(fp.as_text("a") == fp.as_text("b")).collect()}
    assert equal == {4, 5, 7, 9}
    assert all(r.a == sorted(set(r.a)) for r in prints.collect())


def test_merging_gives_the_fingerprint_of_both(spark):
    """Two texts joined by a text that both end and start with share all their shingles with the whole."""
    rng = random.Random(2)
    words = [str(rng.randrange(10**6)) for _ in range(3000)]
    for cut in (10, 40, 1500):
        rows = [(" ".join(words[:cut + 4]), " ".join(words[cut:]), " ".join(words))]
        frame = spark.createDataFrame(rows, "a string, b string, whole string").select(*(fp.fingerprint(c).alias(c) for c in ("a", "b", "whole")))
        (row,) = frame.select(fp.merged("a", "b").alias("merged"), "whole").collect()
        assert row.merged == row.whole


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(fp.fingerprint("text")).collect() == []
