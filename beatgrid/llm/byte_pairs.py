"""Byte-pair encoding of whole texts with a lexicon of the corpus's frequent words.

Texts fall into pieces (words with the space before them, numbers, marks,
white space), and a piece's tokens do not depend on its surroundings. The most
frequent pieces of the corpus are encoded once and compiled into a minimal
automaton that gives every piece its number, under which its token ids are
stored. Executors map that file into memory. They look up the distinct pieces
of a slice of texts together and merge byte pairs only for pieces that the
lexicon lacks, so the lexicon changes the speed and never the result.
"""

from __future__ import annotations

import heapq
import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from beatgrid.llm.automata import minimal_acceptor
from beatgrid.llm.tables import stored
from beatgrid.llm.words import slices
from beatgrid.sources.tables import new_work_dir, write_file

#: The lexicon holds so many pieces at most, none of them longer than so many bytes.
LEXICON_PIECES = 1 << 16
#: Rarer pieces than one in so many never enter it, so only a bounded number has to be ranked.
RAREST_PIECE = 1 << 20
LONGEST_PIECE = 48
#: Pieces of more bytes are merged one by one.
LONG_PIECE = 1024
NO_RANK = 1 << 40

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Endings that are pieces of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


# Vocabulary ------------------------------------------------------------------------

class Vocabulary:
    """Tokens, merges and special tokens of a byte-level vocabulary file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte_of = {char: byte for byte, char in enumerate(byte_letters())}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ids = content["model"]["vocab"] | special
        spelled = [b""] * (max(ids.values()) + 1)
        for token, number in ids.items():
            spelled[number] = token.encode() if token in special else bytes(byte_of[c] for c in token)
        self.special = {token.encode(): number for token, number in special.items()}
        self.spelled = pa.array(spelled, pa.large_binary())
        self.byte_ids = np.array([ids[char] for char in byte_letters()])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        #: The same merges as sorted numbers, one for each pair, with rank and new token; the last one fits no pair.
        keys = np.array([a << 32 | b for a, b in self.merges] + [1 << 62])
        order = np.argsort(keys)
        self.pairs = keys[order]
        self.ranks, self.made = np.array([*self.merges.values(), (NO_RANK, 0)])[order].T

    def merged_alone(self, piece: bytes) -> list[int]:
        """Token ids of one piece of any length: the best-ranked pair of neighbours is merged, leftmost first."""
        ids = self.byte_ids[list(piece)].tolist()
        after, ahead = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges = self.merges
        waiting = [(*merges[pair], at, *pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(waiting)
        while waiting:
            _, new, at, left, right = heapq.heappop(waiting)
            other = after[at]
            if ids[at] != left or other >= len(ids) or ids[other] != right:
                continue
            ids[at], ids[other] = new, -1
            after[at] = beyond = after[other]
            if beyond < len(ids):
                ahead[beyond] = at
                if (pair := (new, ids[beyond])) in merges:
                    heapq.heappush(waiting, (*merges[pair], at, *pair))
            if (before := ahead[at]) >= 0 and (pair := (ids[before], new)) in merges:
                heapq.heappush(waiting, (*merges[pair], before, *pair))
        return [i for i in ids if i >= 0]

    def merged(self, found: list[bytes]) -> pa.ListArray:
        """Token ids of each piece. Short pieces are merged together, one pair of each at a time.

        A pair with a merged token ranks after the merge that made it, so all
        places of a piece's best pair can be merged at once.
        """
        alone = {at: [self.special[p]] if p in self.special else self.merged_alone(p)
                 for at, p in enumerate(found) if p in self.special or len(p) > LONG_PIECE}
        done = [(np.full(len(tokens), at), np.array(tokens, np.int64)) for at, tokens in alone.items()]
        together = [b"" if at in alone else p for at, p in enumerate(found)]
        piece = np.repeat(np.arange(len(found)), [len(p) for p in together])
        ids = self.byte_ids[np.frombuffer(b"".join(together), np.uint8)]
        pair, stale = np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
        while len(ids):
            follows = np.append(piece[1:] == piece[:-1], False)
            key = np.where(follows, ids << 32 | np.append(ids[1:], 0), -1)[stale]
            found_at = np.searchsorted(self.pairs, key)
            pair[stale] = np.where(self.pairs[found_at] == key, found_at, len(self.pairs) - 1)
            rank = self.ranks[pair]
            begins = np.append(0, np.flatnonzero(~follows[:-1]) + 1)
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(ids))))
            kept = best < NO_RANK
            done.append((piece[~kept], ids[~kept]))
            merge = kept & (rank == best)
            places = np.flatnonzero(merge)
            if len(places):  # of places that overlap, as in "aaa", every second one
                run = np.flatnonzero(np.append(True, np.diff(places) > 1))
                merge[places[(np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))) % 2 == 1]] = False
            ids = np.where(merge, self.made[pair], ids)
            kept[1:] &= ~merge[:-1]
            piece, ids, pair, merge = piece[kept], ids[kept], pair[kept], merge[kept]
            stale = merge | np.append(merge[1:], False)
        piece, ids = (np.concatenate(column) for column in zip((piece, ids), *done))
        sizes = np.bincount(piece, minlength=len(found))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                        pa.array(ids[np.argsort(piece, kind="stable")], pa.int32()))


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


# Pieces ----------------------------------------------------------------------------

@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point, as the tokenizers library groups them, whatever Unicode version it knows."""
    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
    kinds = np.full(0x110000, OTHER, np.uint8)
    for start in range(0, len(kinds), 0x100):
        some = "".join(chr(c) if c != 0x20 and not 0xD800 <= c < 0xE000 else "\t" for c in range(start, start + 0x100))
        for _, (first, last) in cut(some):
            char = some[first]  # the others of its piece are of the same kind
            alike = (kind for kind, sample in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(cut(sample + char)) == 1)
            kinds[start + first: start + last] = next(alike, SPACE)
    return kinds


def pieces(texts: pa.Array, special: tuple[bytes, ...] = ()) -> tuple[pa.Array, np.ndarray]:
    """All pieces of the texts in a row, and where each text's pieces start (one entry more than texts).

    A piece is a run of letters, of numbers or of other marks, with one space
    before it if there is one; a contraction; or white space. White space
    before another piece leaves its last character out. A special token is
    one piece, and the texts around it are cut as if they stood alone.
    """
    joined = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = joined.buffers()
    ends = np.frombuffer(ends, np.int64)[joined.offset: joined.offset + len(joined) + 1]
    text = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]] if ends[-1] > ends[0] else np.empty(0, np.uint8)
    ends = ends - ends[0]
    whole = text.tobytes()
    chars = np.frombuffer(whole.decode().encode("utf-32-le"), np.uint32)
    n = len(chars)
    at = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))  # where each character lies
    kind = _kinds()[chars]

    alone = np.zeros(n + 1, bool)  # characters that begin a text, or a part of one
    alone[np.searchsorted(at, ends)] = True
    inside = []
    for token in special:
        found = whole.find(token)
        while found >= 0:
            if ends[np.searchsorted(ends, found, side="right")] >= found + len(token):
                first, last = np.searchsorted(at, (found, found + len(token)))
                alone[[first, last]] = True
                inside.append((first, last))
            found = whole.find(token, found + len(token))

    cut = alone.copy()
    cut[1:n] |= kind[1:] != kind[:-1]
    before_piece = np.zeros(n + 1, bool)  # the last white space before something else
    before_piece[:-1] = (kind == SPACE) & cut[1:] & ~alone[1:]
    cut |= before_piece
    joins = np.flatnonzero(before_piece[:-1] & (chars == ord(" "))) + 1
    cut[joins] = False
    quotes = np.flatnonzero((chars == ord("'")) & cut[:-1])
    for ending in CONTRACTIONS:
        size = len(ending)
        fits = quotes[quotes + size < n]
        for k, letter in enumerate(ending, 1):
            fits = fits[(chars[fits + k] == ord(letter)) & ~alone[fits + k]]
        cut[fits + 1] = False
        cut[fits + 1 + size] = True
    for first, last in inside:
        cut[first + 1: last] = False
    starts = at[cut]
    found = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(whole)])
    return found, np.searchsorted(starts, ends)


# Lexicon ---------------------------------------------------------------------------

class Lexicon:
    """Frequent pieces and their token ids, in one file of 32-bit numbers that is mapped into memory."""

    def __init__(self, path: str):
        numbers = np.memmap(path, np.int32, "r")
        parts = np.split(numbers[7:], np.cumsum(numbers[1:7]))
        self.root = int(numbers[0])
        self.keys, self.targets, self.before, self.final, self.starts, self.ids = parts[:6]

    @staticmethod
    def compiled(entries: dict[bytes, list[int]]) -> bytes:
        """File content for the given pieces and token ids."""
        ordered = sorted(entries)
        automaton = minimal_acceptor(ordered)
        ids = [entries[piece] for piece in ordered]
        parts = [automaton.source * 256 + automaton.symbol, automaton.target, automaton.before, automaton.final,
                 np.cumsum([0] + [len(i) for i in ids]), np.array([x for i in ids for x in i])]
        header = [automaton.root, *map(len, parts)]
        return np.concatenate([header, *parts]).astype(np.int32).tobytes()

    def numbers(self, wanted: pa.Array) -> np.ndarray:
        """Number of each piece in the lexicon, or -1; all pieces move through the automaton together."""
        _, starts, text = wanted.buffers()
        starts = np.frombuffer(starts, np.int64)[wanted.offset: wanted.offset + len(wanted) + 1]
        sizes, text = np.diff(starts), np.frombuffer(text or b"", np.uint8)
        found = np.full(len(wanted), -1)
        active = np.flatnonzero((sizes > 0) & (sizes <= LONGEST_PIECE)) if len(self.keys) else np.empty(0, np.int64)
        state, number, step = np.full(len(active), self.root), np.zeros(len(active), np.int64), 0
        while len(active):
            key = state * 256 + text[starts[active] + step]
            move = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[move] == key
            active, move = active[known], move[known]
            state, number, step = self.targets[move].astype(np.int64), number[known] + self.before[move], step + 1
            ended = sizes[active] == step
            accepted = ended & (self.final[state] != 0)
            found[active[accepted]] = number[accepted]
            active, state, number = active[~ended], state[~ended], number[~ended]
        return found


@lru_cache(maxsize=2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def piece_counts(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """How often each piece of at most ``LONGEST_PIECE`` bytes occurs in all texts (``piece`` binary, ``n`` long)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = tuple(vocabulary(vocabulary_path).special)
        for batch in batches:
            for first, last in slices(batch.column(0)):
                found = pieces(batch.column(0)[first:last], special)[0]
                counts = found.filter(pc.less_equal(pc.binary_length(found), LONGEST_PIECE)).value_counts()
                yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.binary()), counts.field(1)], ["piece", "n"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(counted, "piece binary, n long")
    return rows.groupBy("piece").agg(F.sum("n").alias("n"))


def share_lexicon(docs: DataFrame, vocabulary_path: str, text_col: str = "text", size: int = LEXICON_PIECES) -> str:
    """Compile the ``size`` most frequent pieces of all texts and hand the file to all executors; returns its name.

    The file has a few megabytes at most, whatever the corpus: ``size`` pieces
    of ``LONGEST_PIECE`` bytes. It is written to the shared folder, from which
    every executor fetches one copy.
    """
    spark = docs.sparkSession
    counts = stored(piece_counts(docs, vocabulary_path, text_col), "byte_pairs")
    least = (counts.agg(F.sum("n")).first()[0] or 0) / RAREST_PIECE
    frequent = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "piece").limit(size).collect()
    entries = [bytes(row.piece) for row in frequent]
    name = f"lexicon-{uuid.uuid4().hex}"
    path = f"{new_work_dir(spark, 'byte_pairs')}/{name}"
    write_file(spark, path, Lexicon.compiled(dict(zip(entries, vocabulary(vocabulary_path).merged(entries).to_pylist()))))
    spark.sparkContext.addFile(path)
    return name


# Encoding and decoding --------------------------------------------------------------

def encoded(texts: pa.Array, vocab: Vocabulary, lexicon: Lexicon) -> pa.Array:
    """Token ids of every text."""
    parts = []
    for first, last in slices(texts):
        found, starts = pieces(texts[first:last], tuple(vocab.special))
        distinct = found.dictionary_encode()
        numbers = lexicon.numbers(distinct.dictionary)
        unseen = np.flatnonzero(numbers < 0)
        merged = vocab.merged(distinct.dictionary.take(pa.array(unseen)).to_pylist())
        known = pa.ListArray.from_arrays(pa.array(lexicon.starts, pa.int32()), pa.array(lexicon.ids, pa.int32()))
        numbers[unseen] = len(known) + np.arange(len(unseen))
        choice = pa.concat_arrays([known, merged])
        ids = choice.take(pa.array(numbers[distinct.indices.to_numpy()]))
        ends = ids.offsets.to_numpy()[starts]
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.values))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def decoded(ids: pa.Array, vocab: Vocabulary) -> pa.Array:
    """Text that the token ids of every row spell; null ids spell an empty text."""
    parts = []
    for row in range(0, len(ids), 256):
        some = pc.fill_null(ids[row: row + 256], [])
        spelled = vocab.spelled.take(some.flatten())
        _, at, text = spelled.buffers()
        ends = np.frombuffer(at, np.int64)[np.cumsum([0, *pc.list_value_length(some).to_pylist()])]
        texts = pa.Array.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(ends.copy()), text])
        try:
            parts.append(texts.cast(pa.large_string()).cast(pa.string()))
        except pa.ArrowInvalid:  # some ids end within a character
            parts.append(pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def encode(text: Column, vocabulary_path: str, lexicon: str) -> Column:
    """Token ids (array of int) of a text column, whole texts, special tokens in them included.

    ``vocabulary_path`` is a file that executors can open under the same path,
    ``lexicon`` the name that ``share_lexicon`` gave. Null and empty texts
    have no tokens. Equal texts have equal ids, whichever lexicon is used.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encoded(texts, vocabulary(vocabulary_path), _lexicon(lexicon))

    return ids(text.cast("string"))


def decode(ids: Column, vocabulary_path: str) -> Column:
    """Text spelled by a column of token ids.

    It is the encoded text again. Bytes that form no character, as when ids
    were cut off, become U+FFFD.
    """
    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        return decoded(rows, vocabulary(vocabulary_path))

    return text(ids)
