"""Copy classes against all pairs compared the plain way."""

import random

import numpy as np
import pytest

import corpus_pipeline
from beatgrid.llm import near_copies as module
from beatgrid.llm.near_copies import _links, _sketch, copy_classes, edits_within, near_copies
from beatgrid.operators.links import classes_of_links


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(words, times, draw, new):
    words = list(words)
    for _ in range(times):
        i = draw.randrange(len(words))
        words[i:i + draw.choice([0, 1, 1])] = [new()] * draw.choice([1, 1, 1, 0]) or words[i:i + 1]
    return words


@pytest.mark.parametrize("vocabulary", [5, 1000])
def test_alignment_counts_edits(vocabulary):
    draw = random.Random(vocabulary)
    for _ in range(300):
        a = [draw.randint(1, vocabulary) for _ in range(draw.randint(1, 40))]
        b = changed(a, draw.randint(0, 10), draw, lambda: draw.randint(1, vocabulary)) or [1]
        most, apart = int(0.2 * max(len(a), len(b)) + 1e-9), edits(a, b)
        x, y = np.array(a, np.uint64), np.array(b, np.uint64)
        assert near_copies(x, y) == (apart <= most)
        for allowed in (most, 2 * most + 1):
            assert edits_within(x, y, allowed) == (apart if apart <= allowed else None)


def test_classes_of_copies_edited_copies_and_a_common_line(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    common = " ".join(word() for _ in range(15))
    rows, expected = [], {}
    for group in range(12):
        base = [word() for _ in range(draw.randint(60, 200))]
        first = len(rows)
        for copy in range(6):
            words = base if copy < 2 else changed(base, len(base) // 40, draw, word)
            rows.append((len(rows), " ".join(words).upper() if copy == 1 else ", ".join(words)))
            expected[len(rows) - 1] = first
    for _ in range(60):  # different texts around one line
        rows.append((len(rows), f"{common}\n{' '.join(word() for _ in range(20))}\n{common}"))
        expected[len(rows) - 1] = len(rows) - 1
    got = copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id: r.class_id for r in got.collect()} == expected


def classes_in_one_bucket(spark, texts):
    """Class of each text, given as lists of words by id, if all of them agree in two sketches."""
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "id long, text string")
    buckets = spark.createDataFrame([(i, b) for i in texts for b in (1, 2)], "id long, bucket long")
    found = {r.id: r.class_id for r in classes_of_links(_links(rows, buckets)).collect()}
    return {i: found.get(i, i) for i in texts}


@pytest.mark.parametrize("block_texts", [512, 4])
def test_copies_with_headers_and_with_footers_meet_through_the_original(spark, monkeypatch, block_texts):
    monkeypatch.setattr(module, "BLOCK_TEXTS", block_texts, raising=False)
    base = [f"w{i}" for i in range(200)]
    texts = {i: [f"h{i}x{k}" for k in range(24)] + base for i in range(5)} | {5: base}
    texts |= {i: base + [f"f{i}x{k}" for k in range(24)] for i in range(6, 26)}
    assert classes_in_one_bucket(spark, texts) == dict.fromkeys(texts, 0)


def test_chain_of_edits_in_one_bucket(spark):
    base = [f"w{i}" for i in range(200)]
    chain = [[f"e{k}" for k in range(16 * step)] + base[16 * step:] for step in range(12)]
    other = [f"o{i}" for i in range(200)]
    assert classes_in_one_bucket(spark, dict(enumerate([other, *chain]))) == {0: 0} | dict.fromkeys(range(1, 13), 1)


@pytest.mark.parametrize("block_texts", [512, 8])
def test_scattered_edits_beside_unrelated_leaders_equal_all_pairs(spark, monkeypatch, block_texts):
    monkeypatch.setattr(module, "BLOCK_TEXTS", block_texts)
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(400)}"
    texts = [[word() for _ in range(60)] for _ in range(4)]
    for _ in range(8):
        base = [word() for _ in range(60)]
        texts += [changed(base, draw.choice([0, 4, 8, 12]), draw, word) for _ in range(4)]
    expected = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if expected[i] != expected[j] and edits(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9):
                both = {expected[i], expected[j]}
                expected = [min(both) if c in both else c for c in expected]
    assert classes_in_one_bucket(spark, dict(enumerate(texts))) == dict(enumerate(expected))


@pytest.mark.parametrize("share, least", [(0.05, 0.99), (0.1, 0.95), (0.15, 0.85), (0.19, 0.65)])
def test_share_of_edited_copies_that_meet(share, least):
    draw = np.random.default_rng(7)
    words = lambda n: draw.integers(1, 1 << 60, n, dtype=np.uint64)
    met = 0
    for _ in range(300):
        text = words(200)
        edited = text.copy()
        edited[draw.choice(200, int(200 * share), replace=False)] = words(int(200 * share))
        keys = _sketch(np.concatenate([text, edited]), np.array([0, 200, 400]))
        met += bool((keys[0] == keys[1]).any())
    assert met / 300 >= least


def test_lengths_that_similar_texts_can_have_share_a_bucket():
    texts = [np.arange(n, dtype=np.uint64) for n in range(20, 400)]
    for shorter in texts:
        longest = int((len(shorter) - 4) / 0.8) + 4
        both = np.concatenate([shorter, np.arange(longest, dtype=np.uint64)])
        keys = _sketch(both, np.array([0, len(shorter), len(both)]))
        assert (keys[0] == keys[1]).any()


def test_odd_rows(odd_docs):
    got = sorted(map(tuple, copy_classes(odd_docs).collect()), key=str)
    assert got == sorted([(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (5, 5), (None, None)], key=str)
    assert copy_classes(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays(spark):
    base = [f"w{i}" for i in range(100)]
    edited = " ".join([*base[:50], "new", *base[51:]])
    rows = [(3, "A"), (7, "A"), (7, "B"), (7, "B"), (8, "b"), (None, "C"), (None, "C"), (None, "c."), (None, "A"),
            (9, None), (10, ""), (5, " ".join(base)), (6, edited), (6, "D"), (None, edited)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    got = corpus_pipeline.keep_one_copy(spark, docs, "")
    kept = [(r.doc_id, r.text and r.text[:2].lower().strip(".")) for r in got.collect()]
    assert got.columns == docs.columns
    assert sorted(kept, key=str) == sorted([(3, "a"), (7, "b"), (None, "c"), (9, None), (5, "w0"), (6, "d")], key=str)
    classes = [tuple(r) for r in copy_classes(docs).where("id = 6").collect()]
    assert sorted(classes) == [(6, 5), (6, 6)]
