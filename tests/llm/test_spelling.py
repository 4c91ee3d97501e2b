"""Spelling variants against a plain comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from beatgrid.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[same + 1:] == b[same + 1:]
    return len(b) == len(a) + 1 and a[same:] == b[same + 1:]


def plain_variants(found: list[str], least_length: int) -> set[tuple]:
    n = {w: c for w, c in Counter(found).items() if len(w) >= least_length and c >= 2}
    near = {w: [] for w in n}
    for a, b in itertools.combinations(n, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best is not None and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] is not None else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("least_length, grouped", [(1, 100_000), (7, 50)])
def test_forms_equal_those_of_a_plain_comparison(spark, monkeypatch, least_length, grouped):
    monkeypatch.setattr(spelling, "GROUPED_WORDS", grouped)
    chosen = random.Random(least_length)
    found = []
    for _ in range(900):
        word = "".join(chosen.choices("aabé", k=chosen.randint(least_length, least_length + 3)))
        found += [word] * chosen.choice([1, 2, 3, 40, 900])
    found += ["aaaaaaaaaa"] * 3 + ["aaaaaaaaa"] * 31 + ["aaaaaaaa"] * 400 + ["😀bcdefg"] * 2 + ["bcdefgh"] * 2
    rows = spark.createDataFrame([(w,) for w in [*found, None, ""]], "word string").repartition(4)
    got = [tuple(r) for r in spelling.variants(rows, least_length).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(found, least_length)


def test_words_are_whole_runs_of_letters(spark):
    rows = spark.createDataFrame([(1, "The ÉCOLEABC-Straßenbahn, x" + "Y" * 90_000, "x"), (2, None, None), (3, "", "y"),
                                  (3, "abcdefg", "y"), (3, "abcdefg", "y")], "doc_id long, text string, word string")
    got = [tuple(r) for r in spelling.words(rows).collect()]
    assert got == [(1, "Écoleabc"), (1, "straßenbahn"), (1, "x" + "y" * 90_000),
                   (3, "abcdefg"), (3, "abcdefg")]


def test_an_empty_table_has_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).collect() == []
