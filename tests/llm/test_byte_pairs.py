"""Byte-pair encoding against the tokenizers library, and round trips. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatgrid.llm import byte_pairs, queries
from beatgrid.llm.automata import minimal_acceptor

PARTS = [*" \n\t'  strevemlld.,1²éß漢́\x1c\x85", "<|endoftext|>", "<|endoftext", "|>", "'s", "'re", "'LL", " the", "hello"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.vocabulary_path())


def odd_texts() -> list[str]:
    chosen = random.Random(5)
    return ["".join(chosen.choices(PARTS, k=chosen.randint(0, 25))) for _ in range(3000)] + [
        "", "a" * 5000, "ACGT" * 900, " " * 5000 + "x", "\n" * 70 + " x", "aaaaa aaaa"]


def test_ids_equal_those_of_the_library(spark, library):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)] + [(-1, None, None)],
                                 "doc_id long, text string, ids string")
    path = queries.vocabulary_path()
    lexicon = byte_pairs.share_lexicon(rows, path, size=40)
    got = (rows.withColumn("ids", byte_pairs.encode(F.col("text"), path, lexicon))
           .withColumn("back", byte_pairs.decode(F.col("ids"), path)).collect())
    for row in got:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids, row.text
        assert row.back == (row.text or "")
    assert len(got) == len(texts) + 1


def test_every_code_point_is_cut_as_by_the_library(library):
    for start in range(0, 0x110000, 0x1000):
        text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in range(start, start + 0x1000) if not 0xD800 <= c < 0xE000)
        if text:
            cuts = [first for _, (first, _) in library.pre_tokenizer.pre_tokenize_str(text)]
            found = byte_pairs.pieces(pa.array([text]))[0].to_pylist()
            assert [0, *itertools.accumulate(len(p.decode()) for p in found)][:-1] == cuts


def test_ids_cut_within_a_character_decode_to_replacements():
    vocab = byte_pairs.vocabulary(queries.vocabulary_path())
    first = vocab.merged_alone("漢".encode())[0]
    assert byte_pairs.decoded(pa.array([[first], None], pa.list_(pa.int32())), vocab).to_pylist() == ["�", ""]


def test_an_empty_table_has_no_tokens(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    path = queries.vocabulary_path()
    ids = byte_pairs.encode(F.col("text"), path, byte_pairs.share_lexicon(rows, path))
    assert rows.select(ids).collect() == []


def test_an_acceptor_numbers_its_sequences_and_shares_their_ends():
    words = sorted({"".join(w) for n in range(4) for w in itertools.product("abc", repeat=n)} - {"ab", "cab"})
    automaton = minimal_acceptor([tuple(w.encode()) for w in words])

    def number(word: str) -> int:
        state, place = automaton.root, 0
        for symbol in word.encode():
            moves = slice(automaton.first[state], automaton.first[state + 1])
            at = np.flatnonzero(automaton.symbol[moves] == symbol)
            if not len(at):
                return -1
            place += automaton.before[moves][at[0]]
            state = automaton.target[moves][at[0]]
        return place if automaton.final[state] else -1

    assert [number(w) for w in words] == list(range(len(words)))
    assert number("ab") == number("cab") == number("abca") == -1
    assert len(automaton.final) < 12
