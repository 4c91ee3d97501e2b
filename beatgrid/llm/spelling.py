"""Groups the spelling variants of a corpus's words around their most frequent forms.

Two words are near if one edit (a code point inserted, deleted or replaced)
turns one into the other. Near words are found by composing automata: the
vocabulary's minimal acceptor, a transducer that makes exactly one edit, and
the acceptor again accept just the near pairs.

The composition is split by initial states. The edit lies in one third of the
shorter word, so the other two thirds are equal in both, and words that agree
there form a group with an initial state of its own. An acceptor only holds
the thirds in which its words differ. Tasks build acceptors for some groups
at a time, so none needs the whole vocabulary; a group is small, because its
words differ in a few neighbouring code points only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.automata import Acceptor, minimal_acceptor
from beatgrid.llm.tables import stored

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of fewer code points have too many neighbours that are words of their own.
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A form is so many times as frequent as its variants.
TIMES_AS_FREQUENT = 10
PARTS = 3
#: An acceptor takes groups until it has so many words.
GROUPED_WORDS = 100_000

_GROUP = ["size", "part", "kept"]


def words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every run of at least ``least_length`` letters in the texts, A to Z in lower case: ``id_col`` and ``word``."""
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[{LETTERS}]{{{least_length},}}+"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def _moves(automaton: Acceptor, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All transitions of the given states, and which of the states each belongs to."""
    counts = automaton.first[states + 1] - automaton.first[states]
    of = np.repeat(np.arange(len(states)), counts)
    return np.arange(len(of)) + np.repeat(automaton.first[states] - np.cumsum(counts) + counts, counts), of


def one_edit_pairs(automaton: Acceptor, last_part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all accepted sequences that one edit turns into each other, each pair once.

    A sequence's first symbol is its group's number; the edit comes later. An
    inserted symbol differs from the one after it, which fixes its place among
    equal symbols; at a sequence's end it counts only in groups of
    ``last_part``, since otherwise more of the word follows.
    """
    key = automaton.source << 32 | automaton.symbol
    final = automaton.final
    pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    groups, _ = _moves(automaton, np.array([automaton.root]))
    state, number, group = automaton.target[groups], automaton.before[groups], automaton.symbol[groups]
    left = right = n_left = n_right = added = np.empty(0, np.int64)  # pairs of states after the edit
    while len(state) or len(left):
        # Both sides read the same symbol, other than one just inserted.
        move, of = _moves(automaton, left)
        wanted = right[of] << 32 | automaton.symbol[move]
        other = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
        same = (key[other] == wanted) & (automaton.symbol[move] != added[of])
        move, other, of = move[same], other[same], of[same]
        edited = [(automaton.target[move], automaton.target[other], n_left[of] + automaton.before[move],
                   n_right[of] + automaton.before[other], np.full(len(of), -1))]

        move, of = _moves(automaton, state)
        after, n_after = automaton.target[move], number[of] + automaton.before[move]
        # Replace: every two transitions of one state.
        later = np.searchsorted(of, of, side="right") - np.arange(len(of)) - 1
        one = np.repeat(np.arange(len(of)), later)
        two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(later) - later, later)
        edited.append((after[one], after[two], n_after[one], n_after[two], np.full(len(one), -1)))
        # Insert: only the right side moves.
        inserted = (state[of], after, number[of], n_after, automaton.symbol[move])
        at_end = final[state[of]] & final[after] & last_part[group[of]]
        pairs.append((number[of][at_end], n_after[at_end]))

        moved = [np.concatenate(column) for column in zip(*edited)]
        ended = final[moved[0]] & final[moved[1]]
        pairs.append((moved[2][ended], moved[3][ended]))
        left, right, n_left, n_right, added = (np.concatenate(column) for column in zip(moved, inserted))
        state, number, group = after, n_after, group[of]
    return tuple(np.concatenate(column) for column in zip(*pairs))


def _near(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
    """Near words within the groups that start at the given rows, in both directions."""
    sizes = np.diff(np.append(starts, len(table)))
    table = table.filter(pa.array(np.repeat(sizes > 1, sizes)))
    sizes = sizes[sizes > 1]
    group = np.repeat(np.arange(len(sizes)), sizes)
    varied = table["varied"].to_pylist()
    automaton = minimal_acceptor([(g, *map(ord, text)) for g, text in zip(group.tolist(), varied)])
    last_part = (table["part"].to_numpy() == PARTS - 1)[np.cumsum(sizes) - sizes]
    one, two = one_edit_pairs(automaton, last_part)
    longer = pc.utf8_length(table["word"]).to_numpy() > table["size"].to_numpy()
    fits = ~longer[one]  # two longer words meet in the groups of their own length
    one, two = np.concatenate([one[fits], two[fits]]), np.concatenate([two[fits], one[fits]])
    word, near = table["word"].take(pa.array(one)), table.select(["word", "n"]).take(pa.array(two))
    return pa.table([word, near["word"], near["n"]], ["word", "near", "near_n"])


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []

    def groups(last: bool) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        changed = np.zeros(len(table) - 1, bool)
        for name in _GROUP:
            column = table[name].combine_chunks()
            changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts = np.append(0, np.flatnonzero(changed) + 1)
        done = len(table) if last else int(starts[-1])
        waiting[:] = table[done:].to_batches()
        if done:
            yield from _near(table[:done], starts[starts < done]).to_batches()

    rows = 0
    for batch in batches:
        if len(batch):
            waiting.append(batch)
            rows += len(batch)
        if rows >= GROUPED_WORDS:
            yield from groups(last=False)
            rows = 0
    if waiting:
        yield from groups(last=True)


def near_words(counted: DataFrame) -> DataFrame:
    """Every word of ``counted`` (distinct ``word``, ``n``) with each word one edit away: ``word, near, near_n``."""
    length = F.length("word")
    groups = []
    for size in (length, length - 1):  # of the shorter word of a pair
        for part in range(PARTS):
            begin, end = F.floor(size * part / PARTS), F.floor(size * (part + 1) / PARTS)
            rest = length - size + end
            groups.append(F.struct(
                size.alias("size"), F.lit(part).alias("part"),
                F.concat(F.substr("word", F.lit(1), begin.cast("int")), F.substr("word", (rest + 1).cast("int"))).alias("kept"),
                F.substr("word", (begin + 1).cast("int"), (rest - begin).cast("int")).alias("varied")))
    rows = counted.select("word", "n", F.inline(F.array(*groups)))
    return (rows.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "varied")
            .mapInArrow(_composed, "word string, near string, near_n long"))


def variants(found: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
             times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Each distinct ``word`` of ``found`` (one row per occurrence) with the form that it is a variant of.

    Words of fewer than ``least_length`` code points or ``least_count``
    occurrences (``n``) are left out, as are nulls. ``form`` is the most
    frequent word one edit away (of equally frequent ones the first in
    code-point order) if it occurs at least ``times`` as often, else null;
    ``form_n`` is its count. ``root`` is where following forms ends, the word
    itself if it has none. ``n_near`` counts the words one edit away.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    counted = stored(found.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= least_count), "spelling")
    near = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best_n = -F.col("best.less")
    is_form = best_n >= F.col("n") * times
    formed = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, best_n).alias("form_n")), "spelling")

    # Counts grow with every step to a form, which bounds the steps; each round doubles those taken.
    most = formed.agg(F.max("form_n")).first()[0] or 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(most, times) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
