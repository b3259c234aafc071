"""Each text operator against a brute-force version on small rows, odd rows included.

All texts are made up for the test.
"""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.llm import (
    archives,
    contamination,
    jaccard,
    language,
    lines,
    packing,
    passages,
    perplexity,
    tokenizer,
    tokens,
    vectors,
)
from ordermill.llm.tokenizer import TextEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, node string, component long, lang string"


def words(rng, n):
    return [rng.choice("bcdfgk") + rng.choice("aeiou") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Near copies at all distances, exact copies, a very long text, blanks and a null."""
    rng = random.Random(3)
    found = ["", None, " \n\t ", "one", "One", "two words", "x " * 30000]
    for _ in range(25):
        base = words(rng, rng.choice([6, 30, 120, 400]))
        for edits in (0, 0, 1, 2, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            found.append(" ".join(copy))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


def components(n, links):
    root = list(range(n))
    for a, b in links:
        a, b = root[a], root[b]
        root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def shingles(text, n):
    w = (text or "").encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))).split()
    return {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_jaccard_groups(docs, texts, n, percent):
    sets = [shingles(t, n) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_groups(docs, n=n, percent=percent).collect()}
    root = components(len(sets), links)
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_edited_copies_are_not_all_compared_with_each_other(spark, monkeypatch):
    """A text and 400 copies, of which most have too many edits to link with it; a few others share each edit."""
    rng = random.Random(5)
    base = words(rng, 300)
    texts = [" ".join(base)]
    for k in range(400):
        edited = set(rng.sample(range(300), 1 + k // 16))
        texts.append(" ".join(f"new{i}" if i in edited else w for i, w in enumerate(base)))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = []
    compare = jaccard._compare
    monkeypatch.setattr(jaccard, "_compare", lambda pairs, sets: counted.append(pairs.count()) or compare(pairs, sets))
    got = {r.doc_id: r.component_id for r in jaccard.jaccard_groups(frame, n=4, percent=85).collect()}
    sets = [shingles(t, 4) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert got == dict(enumerate(components(len(sets), links)))
    assert 5 * sum(counted) < len(texts) * (len(texts) - 1) / 2


def test_own_shingles_count_what_no_other_set_has(spark):
    sets = {-5: [1, 2 << 60, 3 << 61], 7: [1, 2 << 60], 9: [1, 5 << 60, 11 << 60], 11: [4]}
    rows = [(node, np.array(s, np.uint64).tobytes()) for node, s in sets.items()]
    frame = spark.createDataFrame(rows, "node long, hashes binary").repartition(3)
    assert {tuple(r) for r in jaccard._own_shingles(frame).collect()} == {(-5, 1), (9, 2), (11, 1)}


def test_one_of_each_group_keeps_columns(docs):
    kept = jaccard.keep_one_per_group(docs)
    assert set(kept.columns) == set(docs.columns) and 0 < kept.count() < docs.count()


def test_repeated_lines(spark):
    line = "a b c d e f g h i j"
    rows = [(1, line + "\nshort"), (2, "A b c d e f g h i j"), (3, "a b c X e f g h i j\nshort"), (4, "a b c d e f g h i j k"),
            (5, "a b Y d e X g h i j"), (6, None), (7, ""), (8, "b c d e f g h i j a")]
    frame = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)
    got = {(r.doc_id, r.kept_doc_id, r.n_edits) for r in lines.repeated_lines(frame).collect()}
    assert got == {(2, 1, 0), (3, 1, 0), (3, 1, 1), (4, 1, 1)}
    cut = {r.doc_id: r.text for r in lines.drop_repeated_lines(frame).collect()}
    assert cut[3] == "" and cut[2] == "" and cut[6] is None and cut[1] == rows[0][1]


def test_short_lines_repeat_only_exactly(spark):
    rows = [(1, "released under the mit license.\n\r\n}"), (2, "Released under the  MIT license.\n\r\nown"), (3, "released under the bsd license.\n}")]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.kept_doc_id, r.kept_line, r.n_edits) for r in found} == {(2, 0, 1, 0, 0), (3, 1, 1, 2, 0)}


def test_copies_go_with_their_lines(spark):
    long, other = "a b c d e f g h i j", "k l m n o p q r s t"
    rows = [(1, long + "\ntitle"), (2, long), (3, long + "\nby someone"), (4, long + "\n" + other), (5, None), (6, "few words"),
            (7, long + "\none two three\nfour five six\nseven eight nine")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, frame, "").collect()}
    assert kept == {1: rows[0][1], 4: other, 5: None, 6: "few words", 7: rows[6][1][len(long) + 1:]}


def test_repeated_passages_come_with_offsets(spark):
    rng = random.Random(5)
    passage = ". ".join(" ".join(words(rng, 9)) for _ in range(7)) + "."
    rows = [(1, "Start é here. " + passage + " End."), (2, "Other text.\nMore " + passage + " tail " + " ".join(words(rng, 20))),
            (3, " ".join(words(rng, 80))), (4, None), (5, "")]
    frame = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)
    found = passages.repeated_passages(frame)
    (row,) = found.collect()
    assert (row.doc_id, row.first_doc_id) == (2, 1) and rows[1][1][row.start:row.start + row.length] in passage
    cut = {r.doc_id: r.text for r in passages.remove_passages(frame, found).collect()}
    assert len(cut[2]) == len(rows[1][1]) - row.length and cut[1] == rows[0][1] and cut[4] is None


def test_repeated_passages_start_and_end_anywhere(spark):
    """Every window of 25 words that occurs earlier is covered, and nothing else."""
    rng = random.Random(8)
    rows = [words(rng, 300) for _ in range(4)]
    for n in (24, 25, 26, 31, 40, 69, 120):
        source, at = rng.choice(rows[:4]), rng.randrange(150)
        rows.append(words(rng, rng.randrange(60)) + source[at:at + n] + words(rng, rng.randrange(60)))
    rows += [rows[0], rows[1][:90] + ["new"] + rows[1][91:]]
    seen, expected = {}, set()
    for i, row in enumerate(rows):
        for at in range(len(row) - 24):
            if seen.setdefault(tuple(row[at:at + 25]), i) != i:
                expected |= {(i, k) for k in range(at, at + 25)}
    frame = spark.createDataFrame([(i, " ".join(row)) for i, row in enumerate(rows)], "doc_id long, text string")
    got = set()
    for r in passages.repeated_passages(frame).collect():
        text = " ".join(rows[r.doc_id])
        first = len(text[:r.start].split())
        assert len(text[r.start:r.start + r.length].split()) == r.n_words and r.first_doc_id < 4
        got |= {(r.doc_id, k) for k in range(first, first + r.n_words)}
    assert got == expected


def test_text_that_repeats_itself_keeps_its_first_words(spark):
    frame = spark.createDataFrame([(1, "a b " * 40)], "doc_id long, text string")
    (row,) = passages.repeated_passages(frame).collect()
    assert (row.start, row.n_words, row.first_doc_id) == (50, 55, 1)


def test_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    rows = [v + rng.standard_normal(16) * s for v in base for s in (0, 0.05, 0.2, 0.35)] + [base[0]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0]]
    frame = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1)
                                   for i, v in enumerate([*rows, *odd])], "vec_id long, embedding array<double>, links long")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    got = {r.vec_id: r for r in vectors.near_vectors(frame).collect()}
    links = np.array([got[i].n_links for i in range(len(rows))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.95 * near.sum()
    assert got[len(rows) - 1].component_id == 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows), len(rows) + len(odd)))


def test_large_buckets_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK", 8)
    frame = spark.createDataFrame([(i, [1.0, i / 1000]) for i in range(50)], "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in vectors.near_vectors(frame).collect()} == {(49, 0)}


def test_bigram_model_matches_direct_computation(spark):
    rng = random.Random(9)
    train = [" ".join(rng.choice("a b c d e f".split()) for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*train, None])], "doc_id long, text string")
    model = perplexity.train(frame)
    pairs = Counter(p for t in [*train, ""] for w in [["<s>", *t.split(), "</s>"]] for p in zip(w, w[1:]))
    d = lambda seen: perplexity._discounts(np.array([sum(v == k for v in seen) for k in (1, 2, 3, 4)]))
    high, before = d(pairs.values()), Counter(b for _, b in pairs)
    low = d(before.values())

    def p(a, b):
        rest = sum(low[min(n, 3)] for n in before.values()) / len(pairs) / (len(before) + 1)
        unigram = max(before[b] - low[min(before[b], 3)], 0) / len(pairs) + rest
        follow = [n for (x, _), n in pairs.items() if x == a]
        if not follow:
            return unigram
        return (max(pairs[a, b] - high[min(pairs[a, b], 3)], 0) + sum(high[min(n, 3)] for n in follow) * unigram) / sum(follow)

    tests = ["a b c", "zzz a", "", None]
    got = perplexity.score(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model).collect()
    for row in got:
        w = ["<s>", *(tests[row.doc_id] or "").split(), "</s>"]
        assert math.isclose(row.score, sum(math.log10(p(a, b)) for a, b in zip(w, w[1:])), rel_tol=1e-6)
        assert row.train_tokens == sum(pairs.values())
    assert sum(p("a", b) for b in before) + p("a", "unseen") == pytest.approx(1)


def test_encoder_equals_the_library():
    library = Tokenizer.from_file(default_tokenizer())
    found = ["a  b", " a", "a \n b", "a\n\n  b   c ", "", "x <|endoftext|>y z", "tab\t b", " ", "don't  'll", "é  ü", "a  b", None]
    assert [x.tolist() for x in TextEncoder(default_tokenizer()).encode(found)] == [
        library.encode(t or "", add_special_tokens=False).ids for t in found]


def test_encoder_equals_the_library_on_any_characters(monkeypatch):
    """Also while the memory of words starts anew again and again."""
    monkeypatch.setattr(tokenizer, "WORDS", 500)
    rng = random.Random(12)
    parts = ["a", "Zeit", "é", "ÿ", "×", "ł", "я", "中", "ª", "1", "²", "'", "'s", "'re", "’", ".", ",", "_", "`", "~", "{", "-", "\"",
             " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u2028", "🙂", "e\u0301", "<|endoftext|>", "<|", "|>", "\x00"]
    found = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(20_000)]
    library = Tokenizer.from_file(default_tokenizer())
    expected = [e.ids for e in library.encode_batch(found, add_special_tokens=False)]
    assert [x.tolist() for x in TextEncoder(default_tokenizer()).encode(found)] == expected


def test_token_store_round_trip(spark, docs, texts, tmp_path):
    path = str(tmp_path / "ids")
    tokens.write_tokens(docs.repartition(5), path, default_tokenizer(), 2)
    library, at = Tokenizer.from_file(default_tokenizer()), 0
    got = sorted(tokens.token_checksums(tokens.token_index(spark, path)).collect())
    for row, text in zip(got, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert row[1:] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_packing(spark, docs):
    pieces = packing.document_pieces(docs, default_tokenizer(), 0, 256)
    placed = packing.pack(pieces, 256).toPandas().sort_values(["sequence_id", "offset"])
    assert len(placed) == pieces.count()
    for _, part in placed.groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 256
    assert placed.sequence_id.nunique() <= 1.03 * placed.length.sum() / 256 + 1
    whole = placed.groupby("id").agg({"length": "sum", "start": "max"})
    assert (whole.length > whole.start).all()


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 80
    rows = [(3, "http://a/1", page), (1, "http://a/ 2", page), (2, None, "short"), (4, "http://a/3", "short"), (5, "u", None)]
    pages = archives.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in archives.read_packages(archives.write_packages(pages, str(tmp_path / "w"))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert bytes(got[1].payload).decode() == page and got[3].payload_bytes == len(page.encode()) and got[5].payload_bytes == 0
    assert got[3].payload_digest == got[1].payload_digest


def test_languages(spark):
    rng = random.Random(2)
    make = {"x": lambda: "".join(rng.choice("abcde") for _ in range(5)), "y": lambda: "".join(rng.choice("defgh") for _ in range(5))}
    rows = [(i, " ".join(make[k]() for _ in range(12)), "n", 1, k) for i in range(200) for k in ["xy"[i % 2]]]
    frame = spark.createDataFrame([*rows, (900, None, "n", 1, "x"), (901, "12 ?", "n", 1, None), (902, "", "n", 1, None)], SCHEMA)
    model = language.train(frame.where("doc_id < 150 or doc_id >= 900"))
    got = {r.doc_id: r for r in language.identify(frame, model).collect()}
    assert sum(got[i].lang_pred == "xy"[i % 2] for i in range(150, 200)) >= 48
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (900, 901, 902))
    assert np.mean(model.weights == 0) > 0.5


def test_contaminated(spark):
    rng = random.Random(4)
    items = [" ".join(words(rng, n)) for n in (3, 14, 40)] + ["", None]
    noise = " ".join(words(rng, 3000))
    rows = [noise + " " + items[1].upper() + "! " + noise, noise, items[2][:len(items[2]) // 2], items[0], None, "", f"{noise} {items[0]}"]
    frame = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(rows)], SCHEMA)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(frame, bench).collect()} == {(0, 1), (3, 0)}
    assert {r.doc_id for r in contamination.decontaminate(frame, bench).collect()} == {1, 2, 4, 5, 6}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [jaccard.jaccard_groups(none), lines.repeated_lines(none), passages.repeated_passages(none),
               contamination.contaminated(none, bench), perplexity.score(none, perplexity.train(none)),
               packing.pack(packing.document_pieces(none, default_tokenizer(), 0, 64), 64),
               language.identify(none, language.train(none)),
               vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))]
    assert [r.count() for r in results] == [0] * len(results)
