"""Fixed-size token sequences packed from whole documents.

Every partition packs its own documents as they arrive and keeps a fixed
number of open windows. A document's full windows leave at once; its rest
goes into the open window that it fills best. If none has room, the fullest
one is completed and leaves. At the end of the partition the open windows are
merged: their pieces are strung together and cut anew, so at most one window
stays partly filled, and that one is cut at powers of two. No shuffle, no
step over all partitions, and memory for ``OPEN_WINDOWS`` windows only.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.llm import byte_pairs

WINDOW = 1024
OPEN_WINDOWS = 64
#: A gap of fewer tokens is padded rather than filled with the beginning of a document.
LEAST_PIECE = 16
END_OF_DOCUMENT = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Tokens that the vocabulary has besides its ranks; a text that spells one out gets its id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Contractions, words, numbers, marks and white space, as the vocabulary's tokenizer splits them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
_FLUSH_BYTES = 4 << 20

Piece = tuple[int | None, int, int, np.ndarray]  # document, start in it, its tokens, the piece's ids


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


def token_ids(text: str, path: str) -> np.ndarray:
    """Ids of a text's tokens. Runs of white space that are too long for the library are cut into pieces here."""
    try:
        return encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        vocabulary = byte_pairs.vocabulary(f"{os.path.splitext(path)[0]}.json")
        pieces = byte_pairs.pieces(pa.array([text]), tuple(vocabulary.special))[0]
        return vocabulary.merged(pieces.to_pylist()).flatten().to_numpy()


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc, start, tokens, ids = piece
    return (doc, start, tokens, ids[:at]), (doc, start + at, tokens, ids[at:])


class Packer:
    """Open windows of one partition; every method yields the windows that leave."""

    def __init__(self, window: int, open_windows: int, least_piece: int):
        self.window, self.most, self.least = window, open_windows, least_piece
        self.gaps: list[tuple[int, int]] = []  # room and number of each open window, smallest room first
        self.pieces: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece[3]) >= self.window:
            whole, piece = _cut(piece, self.window)
            yield [whole]
        size = len(piece[3])
        if not size:
            return
        best = bisect_left(self.gaps, (size, 0))
        if best == len(self.gaps) and len(self.gaps) == self.most:
            room, fullest = self.gaps.pop(0)
            window = self.pieces.pop(fullest)
            if room >= self.least:
                head, piece = _cut(piece, room)
                window.append(head)
            yield window
            size = len(piece[3])
            best = bisect_left(self.gaps, (size, 0))
        if best < len(self.gaps):
            room, number = self.gaps.pop(best)
        else:
            self.opened += 1
            room, number = self.window, self.opened
            self.pieces[number] = []
        self.pieces[number].append(piece)
        if room == size:
            yield self.pieces.pop(number)
        else:
            insort(self.gaps, (room - size, number))

    def close(self) -> Iterator[list[Piece]]:
        """Merge the open windows; what fills no window leaves in powers of two."""
        room, window = self.window, []
        for _, number in self.gaps:
            for piece in self.pieces[number]:
                while len(piece[3]) >= room:
                    head, piece = _cut(piece, room)
                    yield [*window, head]
                    room, window = self.window, []
                if len(piece[3]):
                    window.append(piece)
                    room -= len(piece[3])
        left = self.window - room
        while window:
            room, part = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                head, rest = _cut(window.pop(0), room)
                part.append(head)
                room -= len(head[3])
                if len(rest[3]):
                    window.insert(0, rest)
            yield part


def _rows(windows: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(7)]
    for number, window in enumerate(windows, first_id):
        offset = 0
        for doc, start, tokens, ids in window:
            for column, value in zip(columns, (doc, start, len(ids), tokens, number, offset, ids.tobytes()), strict=True):
                column.append(value)
            offset += len(ids)
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=[c.split()[0] for c in PIECES.split(", ")])


def pack(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
         open_windows: int = OPEN_WINDOWS, least_piece: int = LEAST_PIECE) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens; one row per piece.

    A document is its text's tokens and ``END_OF_DOCUMENT``; a null text has
    that token only. A piece is ``length`` tokens of a document from its
    ``start``, placed at ``offset`` of sequence ``sequence_id``; ``ids`` holds
    them as little-endian unsigned 32-bit numbers and ``doc_tokens`` counts
    those of the whole document. Sequence ids are unique but not dense. Rows
    that repeat an id, or have none, are packed like others. An empty table
    gives no pieces. ``ranks_path`` is a vocabulary file that executors can
    open under the same path; the same vocabulary with merges (``.json``) lies beside it.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_OF_DOCUMENT], "<u4")
        packer, done, size = Packer(window, open_windows, least_piece), [], 0
        next_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.concatenate([token_ids(text.as_py() or "", ranks_path), end]).astype("<u4", copy=False)
                for full in packer.add((doc, 0, len(ids), ids)):
                    done.append(full)
                    size += 4 * window
                if size >= _FLUSH_BYTES:
                    yield _rows(done, next_id)
                    next_id, done, size = next_id + len(done), [], 0
        done.extend(packer.close())
        yield _rows(done, next_id)

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(packed, PIECES)
