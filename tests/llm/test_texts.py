"""Mixing, fingerprints, licenses, quality and packing on small rows built here."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatgrid.llm import fingerprints, licenses, mixing, packing, quality, queries


def test_targets_fill_to_a_common_level(spark):
    sizes = {"a": 100, "b": 10, "c": 50, None: 5}
    rows = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate(sizes.items())]
    sized = mixing.with_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    weights = mixing.alternating_weights(sized, (1, 2, 3))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, None: 1}
    targets = {r.source: r.target for r in mixing.source_targets(sized, weights).collect()}
    # b and the null source reach three times their size; a and c share the rest 1 to 3.
    assert targets == pytest.approx({"a": 30, "b": 30, "c": 90, None: 15})


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(f"w{draw.randrange(99)}" for _ in range(draw.randint(1, 60))), "abc"[i % 7 % 3])
            for i in range(1500)]
    sized = mixing.with_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    runs = [mixing.mix(part, mixing.alternating_weights(part, (1, 2, 3))).collect()
            for part in (sized, sized.repartition(5))]
    taken = [{r.doc_id: r.copies for r in run} for run in runs]
    assert taken[0] == taken[1] and max(taken[0].values()) <= 3
    for source in "abc":
        own = [r for r in runs[0] if r.source == source]
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, abs=5)


def test_mix_takes_odd_rows(odd_docs):
    sized = mixing.with_sizes(odd_docs)
    mixed = mixing.mix(sized, mixing.alternating_weights(sized, (1, 2, 3)))
    assert mixed.count() == odd_docs.count() and set(odd_docs.columns) <= set(mixed.columns)
    none = sized.limit(0)
    assert mixing.mix(none, mixing.alternating_weights(none, (1,))).count() == 0


def test_likeness_equals_shared_digests(spark):
    draw = random.Random(2)
    sets = [([draw.getrandbits(62) for _ in range(draw.randint(0, 50))], draw.random()) for _ in range(150)]
    rows = [(i, s, s[: int(len(s) * keep)] + [draw.getrandbits(62) for _ in range(draw.randint(0, 40))])
            for i, (s, keep) in enumerate(sets)] + [(999, None, [1])]
    df = spark.createDataFrame(rows, "k long, own array<long>, other array<long>")
    got = {r.k: r.near_other for r in fingerprints.with_likeness(df, "own", ["other"]).collect()}
    assert got.pop(999) is None
    for k, own, other in rows[:-1]:
        both = set(own) | set(other)
        assert got[k] == pytest.approx(len(set(own) & set(other)) / len(both) if both else 1.0)


def test_equal_texts_have_equal_fingerprints(odd_docs):
    made = odd_docs.select("doc_id", fingerprints.fingerprint(fingerprints.paragraph_digests(F.col("text"))).alias("f"))
    found = [tuple(r) for r in made.collect()]
    assert len({f for i, f in found if i == 5}) == 1 and len({f for i, f in found if i in (1, 2)}) == 1
    assert len({f for _, f in found}) == 5


def test_license_notices(spark, odd_docs):
    rows = [(1, "Some text.\nReleased under the  MIT license\nMore text."), (2, "Licensed under CC BY-NC 4.0."),
            (3, "The license of my dog was released under a table."), (4, "Released under\nthe MIT License.")]
    got = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.line, r.license) for r in got.collect()) == [
        (1, 2, "MIT"), (2, 1, "CC-BY-NC-4.0"), (4, 0, "MIT")]
    assert licenses.license_notices(odd_docs).count() == 0


def test_license_texts_headers_and_notices_within_other_text(spark):
    full = {name: text for name, text in licenses.long_templates()[len(licenses.FIRST_LINES) + len(licenses.HEADERS):]}
    header = licenses.HEADERS["Apache-2.0"].split()
    commented = "\n".join(" * " + " ".join(header[i: i + 9]) for i in range(0, len(header), 9))
    story = "It was a long day and nobody came to the house by the sea. " * 5
    texts = [(f"Title\nCopyright 2020 Somebody\n\n{text}\n{story}", 4, name) for name, text in full.items()]
    texts += [(f"/*\n{commented}\n */\nint x;", 2, "Apache-2.0"), ("# " + " ".join(header[:10]) + "\nx = 1", 1, "Apache-2.0"),
              (f"{story}\nThis work is licensed under the GNU General\nPublic License, version 3.\n{story}", 2, "GPL-3.0"),
              (f"{story} Released under the MIT License. {story}", 1, "MIT"), (story, None, None)]
    docs = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(texts)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.line) for r in licenses.license_notices(docs).collect())
    expected = [(i, name, line) for i, (_, line, name) in enumerate(texts) if name]
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    # A full text may be found from below its title on; the others begin exactly where they stand.
    assert all(abs(g[2] - e[2]) <= (12 if g[0] < len(full) else 0) for g, e in zip(got, expected, strict=True))


def test_quality_of_held_out_texts(spark, odd_docs):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefg", k=draw.randint(2, 7))) for _ in range(400)]
    good = lambda: " ".join(draw.choices(words, k=60)) + "."
    bad = lambda: " ".join(w + draw.choice(["!!", "***"]) for w in draw.choices(words, k=60))
    labels = np.arange(400) % 2
    model = quality.fit(pa.array([good() if y else bad() for y in labels]), labels)
    docs = spark.createDataFrame([(i, good() if i % 2 else bad()) for i in range(100)], "doc_id long, text string")
    assert all((r.score >= quality.THRESHOLD) == r.doc_id % 2 for r in quality.with_scores(docs, model).collect())
    scores = quality.with_scores(odd_docs, model)
    assert scores.columns == odd_docs.columns and all(0 <= r.score <= 1 for r in scores.collect())
    nothing = quality.fit_on(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.with_scores(docs, nothing).first().score == 0.5


def test_packed_pieces_restore_every_document(spark, odd_docs):
    draw = random.Random(5)
    texts = ["é — " + " ".join(draw.choices(["alpha", "Beta", "42", "<|endoftext|>", "\n"], k=draw.choice([3, 90, 4000])))
             for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    path = queries.ranks_path()
    pieces = packing.pack(docs, path, open_windows=4).collect()
    # The same vocabulary in its own tokenizer's format.
    vocabulary, windows = Tokenizer.from_file(path.replace(".tiktoken", ".json")), {}
    for doc, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert ids.tolist() == [*vocabulary.encode(text, add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append(p)
    padding = 0
    for window in windows.values():
        window.sort(key=lambda p: p.offset)
        assert [p.offset for p in window] == np.cumsum([0, *[p.length for p in window[:-1]]]).tolist()
        size = sum(p.length for p in window)
        assert size <= packing.WINDOW
        padding += 0 if size & (size - 1) == 0 else packing.WINDOW - size
    assert padding < 0.01 * sum(p.length for p in pieces)
    assert {p.doc_id for p in packing.pack(odd_docs, path).collect()} == {1, 2, 3, 4, 5, None}
    assert packing.pack(odd_docs.limit(0), path).count() == 0
