"""Repeated lines equal a direct comparison of all lines, also where phrases are swapped."""

import random

from ordermill.llm import lines


def _one_edit(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _direct(texts: dict[int, str], min_words: int) -> set[tuple]:
    places = [((i, k), line.lower().split()) for i, text in sorted(texts.items()) for k, line in enumerate(text.split("\n")) if line.strip()]
    found = set()
    for at, words in places:
        first = next(p for p, w in places if w == words)
        near = [p for p, w in places if p < first and min(len(w), len(words)) >= min_words and _one_edit(w, words)]
        if near or at != first:
            found.add((*at, *(near[0] if near else first), int(bool(near))))
    return found


def _found(spark, texts: dict[int, str], min_words: int) -> set[tuple]:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {tuple(r) for r in lines.repeated_lines(docs, min_words=min_words).collect()}


def test_a_line_with_swapped_phrases_hides_no_neighbour(spark):
    texts = {1: "the cat and the dog and the bird sing", 2: "the dog and the cat and the bird sing",
             3: "the dog and the cat and the bird sings"}
    assert _found(spark, texts, 8) == {(3, 0, 2, 0, 1)}


def test_equals_a_direct_comparison(spark):
    pick = random.Random(5)
    line = lambda: " ".join(pick.choices(["a", "b", "B", "c"], k=pick.randint(0, 9)))
    texts = {i: "\n".join(line() for _ in range(3)) for i in range(150)}
    expected = _direct(texts, 5)
    assert {row[4] for row in expected} == {0, 1}
    assert _found(spark, texts, 5) == expected
