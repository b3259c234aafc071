"""Spelling variants against a comparison of all pairs of words. All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts):
    seen = Counter(w.translate(str.maketrans(spelling.CAPITALS, spelling.CAPITALS.lower()))
                   for t in texts for w in re.findall(spelling.WORD, t or ""))
    seen = {w: n for w, n in seen.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in seen if one_edit(w, x)] for w in seen}
    best = {w: min(x, key=lambda v: (-seen[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if seen[b] >= 2 * seen[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), seen.get(form.get(w))) for w, n in seen.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randrange(4, 8))) for _ in range(60)]
    for word in words[:60]:
        for _ in range(4):
            k = rng.randrange(len(word))
            words.append(rng.choice([word[:k] + word[k + 1:], word[:k] + rng.choice("aeéÉst") + word[k:], word[:k] + "x" + word[k + 1:]]))
    rows = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=200)) for _ in range(30)]
    # A chain of ever more frequent spellings, capitals, and letters outside the range between others.
    rows += [" ".join(["chainaaa"] * 3 + ["chainaab"] * 6 + ["chainabb"] * 12 + ["chainbbb"] * 24 + ["Chainbbc"] * 48 + ["CHAINBCC"] * 96)]
    return [*rows, None, "", "12 !? ŁŁŁ ŁstraßeŁ", "straße " * 4, "a" * 300 + " " + ("a" * 300 + " ") * 5 + ("a" * 301 + " ") * 3]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long")


def test_equals_a_comparison_of_all_pairs(spark, texts):
    got = {tuple(r) for r in spelling.spelling_variants(frame(spark, texts)).collect()}
    assert got == expected(texts) and any(r[1] and r[2] != r[1] for r in got)


def test_regions_lose_no_neighbour(spark, texts, monkeypatch):
    """Many small regions, cut from a part of the words."""
    monkeypatch.setattr(spelling, "SAMPLE", 150)
    monkeypatch.setattr(spelling, "REGION", 1)
    monkeypatch.setattr(spelling, "LEAF", 2)
    assert {tuple(r) for r in spelling.spelling_variants(frame(spark, texts)).collect()} == expected(texts)


def test_repeated_rows_count_again_and_empty_tables_give_none(spark):
    twice = frame(spark, ["spelling speling speling"] * 3)
    assert {(r.word, r.n, r.form) for r in spelling.spelling_variants(twice).collect()} == {
        ("speling", 6, None), ("spelling", 3, "speling")}
    assert spelling.spelling_variants(twice.limit(0)).count() == 0


def test_searches_visit_few_branches():
    rng = np.random.default_rng(1)
    counts = spelling._counts(rng.integers(97, 123, (20_000, 8)))
    regions = iter(range(1, 1 << 20))
    tree = spelling._grow(counts, 64, regions)
    reached = sum(len(rows) for _, rows in spelling._reach(tree, counts[:500], 1, 1)) / 500
    assert reached < 0.2 * next(regions)
    assert sum(len(rows) for _, rows in spelling._reach(tree, counts, 0, 0)) == len(counts)
