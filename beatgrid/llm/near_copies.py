"""Classes of exact and near copies among documents.

Candidates come from order-preserving MinHash: each of ``SKETCHES`` random
orders picks the two smallest of a text's five-word shingles, every shingle
labelled with its occurrence number, and keeps them in text order. Texts that
agree in a sketch and have similar lengths share a bucket. A pair whose texts
differ by edits agrees often, one that only shares words or shuffled
sentences does not.

Each member of a bucket is first compared with the bucket's leader, its
smallest id, which joins most copies. Where a bucket still holds several
classes, each of its texts is then compared with all those of other classes
that have enough words in common with it; large buckets are split into blocks,
and each two blocks meet in a group of their own. Comparison is a banded
alignment of the two word sequences: they are near copies if the edits (words
inserted, deleted or replaced) are at most a fifth of the longer text. Links
then form classes by repeated minimum-label steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.tables import stored
from beatgrid.llm.words import mixed, slices, word_hashes
from beatgrid.operators.links import classes_of_links

SHINGLE_WORDS = 5
SKETCHES = 32
MIN_SIMILARITY = 0.8
#: Texts of one bucket differ in length by less than this factor; sketches alternate
#: between two grids of length classes, half a step apart. Half a step must cover the
#: length ratio of 1 / MIN_SIMILARITY, or a pair can be on two sides of an edge in both.
LENGTH_STEP = 1.6

#: Texts of a bucket that are compared with each other, or with as many others, in one group.
BLOCK_TEXTS = 512

_POSITION_BITS = np.uint64(28)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEEDS = mixed(np.arange(1, 2 * SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


# Sketches ---------------------------------------------------------------------

def _shingles(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of five words, labelled with its occurrence number, and where each text's runs start.

    A text of fewer words has one run of all its words. Every text must have a word.
    """
    counts = np.diff(at)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = runs * np.uint64(0xD1342543DE82EF95) + padded[k: k + len(words)]
    for i in np.flatnonzero(counts < SHINGLE_WORDS):
        run = np.uint64(counts[i])
        for w in words[at[i]: at[i + 1]]:
            run = np.uint64((int(run) * 0xD1342543DE82EF95 + int(w)) & 0xFFFFFFFFFFFFFFFF)
        runs[at[i]] = run
    sizes = np.maximum(counts - SHINGLE_WORDS + 1, 1)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    runs = mixed(runs[np.arange(starts[-1]) - starts[text] + at[text]])
    keys = runs ^ mixed(text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    first = np.concatenate([[True], np.diff(keys[order]) != 0])
    place = np.arange(len(order))
    occurrence = place - np.maximum.accumulate(np.where(first, place, 0))
    again = occurrence > 0
    runs[order[again]] = mixed(runs[order[again]] + occurrence[again].astype(np.uint64))
    return runs, starts


def _sketch(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bucket keys of texts that all have words: one row per text, one column per sketch."""
    runs, starts = _shingles(words, at)
    starts, place = starts[:-1], np.arange(len(runs), dtype=np.uint64)
    lengths = np.log(np.diff(at)) / np.log(LENGTH_STEP)
    low = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    keys = np.empty((len(starts), SKETCHES), np.uint64)
    for j in range(SKETCHES):
        order = ((runs ^ _SEEDS[2 * j]) * (_SEEDS[2 * j + 1] | np.uint64(1)) & ~low) | place
        a = (np.minimum.reduceat(order, starts) & low).astype(np.int64)
        order[a] = _LAST
        b = np.minimum.reduceat(order, starts)
        b = np.where(b == _LAST, a, (b & low).astype(np.int64))
        earlier, later = runs[np.minimum(a, b)], runs[np.maximum(a, b)]
        size = np.floor(lengths + j % 2 / 2).astype(np.uint64)
        keys[:, j] = mixed(mixed(earlier + np.uint64(j)) * np.uint64(3) + later + mixed(size))
    return keys


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in slices(batch.column(1)):
            part = batch.slice(first, last - first)
            words, at = word_hashes(part.column(1))
            counts = np.diff(at)
            text = np.repeat(np.arange(len(counts)), counts)
            spots = mixed((np.arange(len(words)) - at[text] + 1).astype(np.uint64))
            digests = []
            for salt in (1, 2):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(words * np.uint64(2 * salt + 1) ^ spots))])
                digests.append((sums[at[1:]] - sums[at[:-1]]).view(np.int64))
            full = counts > 0
            keys = np.zeros((len(counts), SKETCHES), np.uint64)
            if full.any():
                keys[full] = _sketch(words, np.concatenate([[0], np.cumsum(counts[full])]))
            offsets = np.concatenate([[0], np.cumsum(np.where(full, SKETCHES, 0))]).astype(np.int32)
            flat = pa.array(keys[full].reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(digests[0]), pa.array(digests[1]),
                 pa.ListArray.from_arrays(offsets, flat)],
                names=["id", "mark", "digest1", "digest2", "buckets"])


# Alignment --------------------------------------------------------------------

def edits_within(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Fewest words to insert, delete or replace that turn ``a`` into ``b``, or None if those are more than ``most``.

    Only alignments that shift by at most ``most`` words matter, so each word
    of the shorter text meets a band of the longer one. A band is held as the
    bits of two integers, which say where the number of edits grows or falls
    from one place to the next; a few operations on them move the whole band
    on by a word.
    """
    if len(a) < len(b):
        a, b = b, a
    edits = len(a) - len(b)
    if edits > most:
        return None
    band, places = (1 << 2 * most + 1) - 1, {}
    for i, word in enumerate(a.tolist(), most):
        places[word] = places.get(word, 0) | 1 << i
    end = 1 << edits + most  # the diagonal that leads to the ends of both texts
    grows, falls = band ^ ((1 << most) - 1), 0
    for i, word in enumerate(b.tolist()):
        same = places.get(word, 0) >> i & band
        free = ((same & grows) + grows ^ grows | same | falls) & band  # diagonal steps without an edit
        if not free & end:
            edits += 1
            if edits > most:
                return None
        more, fewer = falls | band ^ (free | grows), free & grows
        free >>= 1
        grows, falls = fewer | band ^ (free | more), free & more
    return edits


def _word_pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each two words that follow each other."""
    return mixed(words[:-1] * np.uint64(3) + words[1:])


def _lacking(a: np.ndarray, b: np.ndarray) -> int:
    """How many values one of the arrays has beyond the other, repeats counted: the larger of both numbers."""
    found, counts = np.unique(np.concatenate([a, b]), return_inverse=True)
    difference = np.bincount(counts[: len(a)], minlength=len(found)) - np.bincount(counts[len(a):], minlength=len(found))
    return int(max(difference[difference > 0].sum(), -difference[difference < 0].sum()))


def near_copies(a: np.ndarray, b: np.ndarray, least: float = MIN_SIMILARITY) -> bool:
    """Whether at most ``1 - least`` of the longer text's words need an edit to turn one text into the other."""
    most = int((1 - least) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > most:
        return False
    shorter = min(len(a), len(b))
    differs = np.flatnonzero(a[:shorter] != b[:shorter])
    head = int(differs[0]) if len(differs) else shorter
    a, b = a[head:], b[head:]
    shorter = min(len(a), len(b))
    differs = np.flatnonzero(a[len(a) - shorter:][::-1] != b[len(b) - shorter:][::-1])
    tail = int(differs[0]) if len(differs) else shorter
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if max(len(a), len(b)) <= most:
        return True
    if not len(a) or not len(b):
        return False
    # Words that the other text lacks each need an edit of their own; an edit changes two pairs of words at most.
    if _lacking(a, b) > most or _lacking(_word_pairs(a), _word_pairs(b)) > 2 * most:
        return False
    return edits_within(a, b, most) is not None


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (id, leader, text, leader text), the ids of those that are near copies."""
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for first, last in slices(batch.column(2)):
            words, at = word_hashes(batch.column(2).slice(first, last - first))
            for i in range(first, last):
                if i == first or batch.column(1)[i] != batch.column(1)[i - 1]:
                    leader = word_hashes(batch.column(3).slice(i, 1))[0]
                keep[i] = near_copies(words[at[i - first]: at[i - first + 1]], leader)
        yield batch.select([0, 1]).filter(pa.array(keep))


# Classes ----------------------------------------------------------------------

class _Members:
    """Texts of one group, with the classes they are known to belong to.

    The words of each text are counted in ``CELLS`` cells by their hashes. An
    edit takes at most one word from each side, so one numpy step finds all
    texts that few enough edits may turn into a new one; only those are
    aligned with it, and only until their class is joined.
    """

    CELLS = 1024

    def __init__(self) -> None:
        self.texts: list[tuple[int, np.ndarray]] = []
        self.counts = np.zeros((4, self.CELLS), np.int16)
        #: Number of words, class and block of each text.
        self.facts = np.zeros((3, 4), np.int64)

    def matched(self, doc: int, own_class: int, block: int, within: bool, words: np.ndarray) -> list[int]:
        """Ids of texts that a new one is a near copy of, at least one for each class that it joins.

        Only texts of other blocks count, unless the group is one block (``within``).
        """
        cells = np.bincount((words % np.uint64(self.CELLS)).astype(np.int64), minlength=self.CELLS)
        own, found, at = np.minimum(cells, np.iinfo(np.int16).max // 2).astype(np.int16), [], len(self.texts)
        sizes, classes, blocks = self.facts[:, :at]
        most = (1 - MIN_SIMILARITY) * np.maximum(sizes, len(words)) + 1e-9
        near = np.abs(sizes - len(words)) <= most
        others = np.flatnonzero(near & (classes != own_class) & (within | (blocks != block)))
        for some in np.split(others, range(256, len(others), 256)):
            apart = np.abs(self.counts[some] - own).sum(axis=1, dtype=np.int64)
            lacking = (apart + np.abs(sizes[some] - len(words))) / 2  # words that one side has beyond the other
            for i in some[lacking <= most[some]]:
                if classes[i] != own_class and near_copies(words, self.texts[i][1]):
                    found.append(self.texts[i][0])
                    classes[classes == classes[i]] = own_class
        if at == len(self.counts):
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
            self.facts = np.concatenate([self.facts, np.zeros_like(self.facts)], axis=1)
        self.counts[at], self.facts[:, at] = own, (len(words), own_class, block)
        self.texts.append((doc, words.copy()))
        return found


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (id, leader) within groups, of rows (group, id, text, class, block, within) in order of their groups.

    Every text must have a word.
    """
    group, members = None, _Members()
    for batch in batches:
        links = []
        for first, last in slices(batch.column(2)):
            part = batch.slice(first, last - first)
            words, at = word_hashes(part.column(2))
            rows = zip(*(part.column(i).to_pylist() for i in (0, 1, 3, 4, 5)), strict=True)
            for i, (own_group, doc, own_class, block, within) in enumerate(rows):
                if own_group != group:
                    group, members = own_group, _Members()
                links += [(doc, other) for other in members.matched(
                    doc, own_class, block, within, words[at[i]: at[i + 1]])]
        docs, found = zip(*links, strict=True) if links else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(found, pa.int64())], names=["id", "leader"])


def _groups(members: DataFrame) -> DataFrame:
    """Groups in which the texts of buckets with several classes meet: rows (group, id, class_id, block, within).

    ``members`` has rows (bucket, id, class_id). Each two blocks of a bucket form a group, and so does each block.
    """
    mixed_buckets = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"),
        F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least < most")
    block, other = F.col("block"), F.col("other")
    return (members.join(mixed_buckets, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)).alias("group"),
                    "id", "class_id", "block", (block == other).alias("within")))


def _links(texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Verified links (id, leader) between texts that share a bucket."""
    leaders = buckets.groupBy("bucket").agg(F.min("id").alias("leader"))
    members = stored(buckets.join(leaders, "bucket").where("id > leader"), "near_copies")
    rows = (members.select("id", "leader").distinct().join(texts, "id")
            .join(texts.select(F.col("id").alias("leader"), F.col("text").alias("leader_text")), "leader")
            .select("id", "leader", "text", "leader_text"))
    links = stored(rows.mapInArrow(_aligned, "id long, leader long").distinct(), "near_copies")

    classes = buckets.join(classes_of_links(links), "id", "left").select(
        "bucket", "id", F.coalesce("class_id", "id").alias("class_id"))
    rows = (_groups(stored(classes, "near_copies")).join(texts, "id")
            .select("group", "id", "text", "class_id", "block", "within")
            .repartition("group").sortWithinPartitions("group", "id"))
    more = stored(rows.mapInArrow(_met, "id long, leader long").distinct(), "near_copies")
    return links.unionByName(more)


def _classified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row (id, mark, first_id, first_mark) per row of ``docs``.

    ``mark`` is a hash of the text as it stands, so that id and mark name a
    row's content even if its id is null or repeated. Texts are classified by
    keys of their own, never by ids; ``first_id`` and ``first_mark`` name the
    row with the smallest id of the class, null only if the class has no id.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    source = source.withColumn("mark", F.xxhash64("text"))
    sketches = stored(source.mapInArrow(
        _sketch_batches, "id long, mark long, digest1 long, digest2 long, buckets array<long>"), "near_copies")
    digest = ["digest1", "digest2"]
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "mark")).alias("first")
    # Stored before use: the keys must stay the same in every step.
    different = stored(sketches.groupBy(*digest).agg(first).select(
        *digest, "first", F.monotonically_increasing_id().alias("key")), "near_copies")

    chosen = different.select(*digest, "key", F.col("first.id").alias("first_id"), F.col("first.mark").alias("first_mark"))
    is_first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("mark") == F.col("first_mark"))
    buckets = (sketches.join(chosen, digest).where(is_first).dropDuplicates(["key"])
               .select(F.col("key").alias("id"), F.explode("buckets").alias("bucket")))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = stored(buckets.join(shared, "bucket", "left_semi"), "near_copies")
    wanted = chosen.join(buckets.select(F.col("id").alias("key")).distinct(), "key", "left_semi")
    texts = stored(source.join(wanted.select("key", "first_id", "first_mark"), is_first)
                   .select(F.col("key").alias("id"), "text"), "near_copies")
    classes = classes_of_links(_links(texts, buckets)).withColumnRenamed("id", "key")
    classes = stored(different.join(classes, "key", "left").select(
        *digest, "first", F.coalesce("class_id", "key").alias("class")), "near_copies")
    firsts = classes.groupBy("class").agg(F.min("first").alias("first"))
    classes = classes.drop("first").join(firsts, "class")
    return sketches.join(classes, digest).select(
        "id", "mark", F.col("first.id").alias("first_id"), F.col("first.mark").alias("first_mark"))


def copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, class_id) per row of ``docs``: documents with equal class ids are copies of each other.

    ``class_id`` is the smallest id of the class; a document without copies
    is its own class. Texts are equal if their words are, whatever their
    case, spacing and punctuation; null texts and texts without words equal
    each other. Rows that repeat an id belong to the classes of their own
    texts. Rows with a null id get a null class. An empty table gives an
    empty result.
    """
    return _classified(docs, id_col, text_col).select(
        "id", F.when(F.col("id").isNotNull(), F.col("first_id")).alias("class_id"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each class of copies, that with the smallest id.

    Classes are those of ``copy_classes``, but rows with a null id count too:
    one of them stays if no other row of its class has an id. Rows that share
    an id are kept or dropped each by its own text.
    """
    is_first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("mark") == F.col("first_mark"))
    rows = stored(_classified(docs, id_col, text_col).groupBy("id", "mark", is_first.alias("stays"))
                  .agg(F.count("*").alias("n")), "near_copies")
    same = F.col(id_col).cast("long").eqNullSafe(F.col("id_")) & (F.xxhash64(F.col(text_col).cast("string")) == F.col("mark_"))
    named = lambda rows: rows.select(F.col("id").alias("id_"), F.col("mark").alias("mark_"))
    once = docs.join(named(rows.where("not stays or n > 1")), same, "left_anti")
    repeated = rows.where("stays and n > 1")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(named(repeated), same, "left_semi").dropDuplicates([id_col, text_col]))
