"""License notices in documents, found by comparing word pairs with known notices.

Each line of a document, and the whole document, is compared with every
template by the Dice coefficient of their word pairs. Two sets can only reach
the required likeness if their sizes are close, so a template is tried only
on texts within its size bounds, and only on those that share a word pair
with any template at all; both are checked for whole batches at once.

Notices that run over several lines or stand within a longer one, standard
file headers and full license texts are found by windows as long as the
template that slide over each document's words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.words import PLAIN_WORDS, mixed, slices, word_hashes

LEAST_LIKENESS = 0.85

#: Usual notices by SPDX license identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "CC0-1.0": "This work is dedicated to the public domain under CC0 1.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

_GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} General Public "
    "License as published by the Free Software Foundation; either version {1} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
    "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General Public License "
    "for more details.")
#: Standard headers of source files by SPDX license identifier.
HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "GPL-2.0": _GNU_HEADER.format("", 2),
    "GPL-3.0": _GNU_HEADER.format("", 3),
    "LGPL-2.1": _GNU_HEADER.format("Lesser", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("Lesser", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero", 3),
}
#: First lines of headers, which often stand alone.
FIRST_LINES = {"Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");'}
TEXTS = Path(__file__).with_name("license_texts")

#: As ``PLAIN_WORDS``, but the marks that begin comment lines separate words too.
_COMMENTED_WORDS = PLAIN_WORDS.copy()
_COMMENTED_WORDS[list(b"#*/-|<>=~_%`")] = 0


def long_templates() -> list[tuple[str, str]]:
    """License and text of all standard headers and full license texts."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return [*FIRST_LINES.items(), *HEADERS.items(), *texts]


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one; the last entry is unused."""
    return mixed(words * np.uint64(3) + np.append(words[1:], np.uint64(0)))


def _texts(words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Different word pairs of each text; a single word stands for itself."""
    pairs = _pairs(words) if len(words) else words
    return [np.unique(pairs[a: b - 1] if b - a > 1 else words[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


class Templates:
    """Word pairs of the known notices."""

    def __init__(self, notices: Mapping[str, str], least: float):
        self.names, self.least = list(notices), least
        self.pairs = _texts(*word_hashes(pa.array(notices.values(), pa.string())))
        self.known = np.unique(np.concatenate(self.pairs)) if self.pairs else np.empty(0, np.uint64)
        sizes = [len(p) for p in self.pairs]
        # With a shared part of at most the smaller set, likeness bounds how far sizes can differ.
        self.largest = max(sizes, default=0) * (2 - least) / least

    def best(self, pairs: np.ndarray) -> tuple[str, float] | None:
        found = None
        for name, template in zip(self.names, self.pairs, strict=True):
            sizes = len(template) + len(pairs)
            if sizes and 2 * min(len(template), len(pairs)) >= self.least * sizes:
                likeness = 2 * len(np.intersect1d(template, pairs, assume_unique=True)) / sizes
                if likeness >= self.least and (found is None or likeness > found[1]):
                    found = name, likeness
        return found

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, float]]:
        """Place, license and likeness of each text that is a notice."""
        words, at = word_hashes(texts)
        if not len(words) or not len(self.known):
            return
        pairs = _pairs(words)
        hits = np.concatenate([[0], np.cumsum(np.isin(pairs, self.known) | np.isin(words, self.known))])
        # Repeated pairs count once, so a text may have more words than its set has pairs.
        likely = np.flatnonzero(hits[at[1:]] > hits[at[:-1]])
        for i in likely:
            a, b = at[i], at[i + 1]
            own = np.unique(pairs[a: b - 1] if b - a > 1 else words[a:b])
            if len(own) <= self.largest and (found := self.best(own)):
                yield int(i), *found


class Windows:
    """Templates that slide over the words of whole documents."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        words, at = word_hashes(pa.array([text for _, text in templates], pa.string()), _COMMENTED_WORDS)
        self.names, self.least = [name for name, _ in templates], least
        self.lengths = np.maximum(np.diff(at) - 1, 1)
        own = [np.unique(_pairs(words[a:b])[:-1]) for a, b in zip(at[:-1], at[1:], strict=True)]
        self.sizes = [len(pairs) for pairs in own]
        self.known = np.unique(np.concatenate(own)) if own else np.empty(0, np.uint64)
        self.members = [np.isin(self.known, pairs) for pairs in own]

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, int, int, str, float]]:
        """Text, first and last word, license and likeness of each notice; of notices that overlap, the best."""
        words, at = word_hashes(texts, _COMMENTED_WORDS)
        if not len(words) or not len(self.known):
            return
        pairs = _pairs(words)
        place = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        hit = self.known[place] == pairs
        hit[at[1:][np.diff(at) > 0] - 1] = False  # the last word of a text has no next one
        hits = np.flatnonzero(hit)
        ends = at[np.searchsorted(at, hits, side="right")]
        found = []
        for name, length, size, member in zip(self.names, self.lengths, self.sizes, self.members, strict=True):
            own = member[place[hits]]
            spots = hits[own]
            lasts = np.searchsorted(spots, np.minimum(spots + length, ends[own]))
            counts = lasts - np.arange(len(spots))
            # Fewer shared pairs cannot reach the likeness, even if the window has no others.
            likely = np.flatnonzero(counts >= self.least * size / (2 - self.least) - 1e-9)
            i = 0
            while i < len(likely):
                near = likely[i: np.searchsorted(spots[likely], spots[likely[i]] + length)]
                start = near[np.argmax(counts[near])]
                first, last = spots[start], spots[lasts[start] - 1]
                shared = len(np.unique(pairs[spots[start: lasts[start]]]))
                likeness = 2 * shared / (size + len(np.unique(pairs[first: last + 1])))
                if likeness >= self.least:
                    found.append((shared * likeness, int(first), int(last) + 1, name, likeness))
                    i = max(i + 1, int(np.searchsorted(spots[likely], last, side="right")))
                else:
                    i += len(near)
        taken: list[tuple[int, int]] = []
        for _, first, last, name, likeness in sorted(found, key=lambda f: (-f[0], f[1])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                doc = int(np.searchsorted(at, first, side="right")) - 1
                yield doc, first - int(at[doc]), last - int(at[doc]), name, likeness


def license_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, least: float = LEAST_LIKENESS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, line, license, likeness) per license notice.

    Lines count from 1; line 0 is the whole text, which is reported if it has
    several lines and matches as one. A notice of several lines, or within a
    longer line, is reported at the line where it begins, in place of notices
    on the lines that it covers. ``notices`` are looked for beside the
    standard headers and full license texts. Case, spacing and punctuation do not
    matter. The likest license is given, the first in ``notices`` if several
    tie. Null and empty texts have no notices; rows that repeat an id, or
    have none, are scanned like others.
    """
    templates = Templates(notices, least)
    windows = Windows([*notices.items(), *long_templates()], least)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                texts = pc.fill_null(batch.column(1).slice(first, last - first), "")
                lines = pc.split_pattern(texts, "\n")
                starts = lines.offsets.to_numpy()
                rows = []
                for i, name, likeness in templates.scan(lines.flatten()):
                    doc = int(np.searchsorted(starts, i + starts[0], side="right")) - 1
                    rows.append((doc, i + int(starts[0] - starts[doc]) + 1, name, likeness))
                several = np.flatnonzero(np.diff(starts) > 1)
                rows += [(int(several[i]), 0, name, likeness) for i, name, likeness in templates.scan(texts.take(pa.array(several)))]
                whole = {doc for doc, line, *_ in rows if line == 0}
                alone = {(doc, line) for doc, line, *_ in rows}
                for doc, begin, end, name, likeness in windows.scan(texts):
                    lines_at = np.cumsum([0, *np.diff(word_hashes(
                        pc.split_pattern(texts.slice(doc, 1), "\n").flatten(), _COMMENTED_WORDS)[1])])
                    top, bottom = (int(np.searchsorted(lines_at, word, side="right")) for word in (begin, end))
                    if doc in whole or top == bottom and (doc, top) in alone:
                        continue
                    rows = [r for r in rows if r[0] != doc or not top <= r[1] <= bottom]
                    rows.append((doc, top, name, likeness))
                ids = batch.column(0).slice(first, last - first)
                docs_found, places, names, scores = zip(*rows, strict=True) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(docs_found, pa.int64())), pa.array(places, pa.int32()),
                    pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "line", "license", "likeness"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(scanned, "doc_id long, line int, license string, likeness double")
