"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule is a host and the beginning of a path, such as ``example.org/shop/``;
it fits that host and its subdomains. All rules lie in one file: the sorted
64-bit digests of their hosts and of their full texts, and the texts
themselves. Executors map the file into memory, so workers share it and large
lists cost no start-up time. A batch of URLs is looked up with one binary
search over all candidates; texts are compared to rule out collisions.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.tables import unused

ALLOW, BLOCK = "allow", "block"
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path: what follows the first ``://`` up to ``/``, ``?`` or ``#``, and then up to ``?`` or ``#``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    end = min(ends, default=len(rest))
    path = rest[end:]
    return rest[:end].translate(_LOWER), path.partition("#")[0].partition("?")[0]


def _digests(texts: Iterable[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) for t in texts), np.uint64)


def write_rules(rules: Iterable[tuple[str, str]], path: str) -> None:
    """Write (rule, verdict) pairs for look-up. Of repeated rules the last one counts."""
    verdicts = {}
    for rule, verdict in rules:
        host, slash, rest = rule.partition("/")
        verdicts[host.translate(_LOWER) + slash + rest] = verdict == ALLOW
    digests = _digests(verdicts)
    order = np.argsort(digests, kind="stable")
    texts = [t.encode() for t in np.array(list(verdicts), dtype=object)[order]]
    # For each host, the lengths that paths of its rules have.
    lengths = sorted({(int(d), len(t) - len(t.partition("/")[0])) for t, d in zip(
        verdicts, _digests(t.partition("/")[0] for t in verdicts), strict=True)})
    parts = [digests[order], np.cumsum([0, *map(len, texts)]).astype(np.uint64),
             np.array([*verdicts.values()], np.uint64)[order],
             np.array([d for d, _ in lengths], np.uint64), np.array([n for _, n in lengths], np.uint64)]
    with open(path, "wb") as out:
        np.array([len(texts), len(lengths)], np.uint64).tofile(out)
        for part in parts:
            part.tofile(out)
        out.write(b"".join(texts))


class Rules:
    """The rules of one file, mapped into memory."""

    def __init__(self, path: str):
        whole = np.memmap(path, np.uint8, "r")
        rules, hosts = map(int, whole[:16].view(np.uint64))
        at = 16

        def take(n: int) -> np.ndarray:
            nonlocal at
            at += 8 * n
            return whole[at - 8 * n: at].view(np.uint64)

        self.digests, self.offsets, self.allowed = take(rules), take(rules + 1), take(rules)
        self.hosts, self.lengths = take(hosts), take(hosts)
        self.texts = whole[at:]

    def text(self, i: int) -> str:
        return bytes(self.texts[int(self.offsets[i]): int(self.offsets[i + 1])]).decode()

    def longest(self, urls: list[tuple[str, str]]) -> list[tuple[str | None, bool]]:
        """Longest rule that fits each (host, path), and whether it allows."""
        hosts, of = [], []
        for i, (host, _) in enumerate(urls):
            while host:
                hosts.append(host)
                of.append(i)
                host = host.partition(".")[2]
        digests = _digests(hosts)
        first, last = (np.searchsorted(self.hosts, digests, side) for side in ("left", "right"))
        candidates, owners = [], []
        for j in np.flatnonzero(last > first):
            path = urls[of[j]][1]
            for n in self.lengths[first[j]: last[j]]:
                if n <= len(path):
                    candidates.append(hosts[j] + path[: int(n)])
                    owners.append(of[j])
        digests = _digests(candidates)
        place = np.searchsorted(self.digests, digests)
        best: list[tuple[str | None, bool]] = [(None, True)] * len(urls)
        hits = np.flatnonzero((place < len(self.digests)) & (self.digests[np.minimum(place, len(self.digests) - 1)] == digests)) \
            if len(self.digests) else []
        for j in hits:
            at = int(place[j])
            while at < len(self.digests) and self.digests[at] == digests[j]:
                if self.text(at) == candidates[j] and len(candidates[j]) > len(best[owners[j]][0] or ""):
                    best[owners[j]] = candidates[j], bool(self.allowed[at])
                at += 1
        return best


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url",
          otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict; existing ones are replaced.

    The longest rule that fits decides; a URL that no rule fits has a null
    rule and the verdict ``otherwise``. Hosts are compared in lower case,
    paths as they are. A null URL, or one without ``://``, has an empty host
    and path.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(), name)
    write_rules(rules, path)
    pages.sparkSession.sparkContext.addFile(path)

    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Rules(SparkFiles.get(name))
        for urls in batches:
            parts = [split_url(u) for u in urls.to_pylist()]
            found = known.longest(parts)
            yield pa.StructArray.from_arrays([
                pa.array([host for host, _ in parts], pa.string()), pa.array([path for _, path in parts], pa.string()),
                pa.array([rule for rule, _ in found], pa.string()),
                pa.array([otherwise if rule is None else ALLOW if good else BLOCK for rule, good in found], pa.string()),
            ], names=["host", "path", "rule", "verdict"])

    judged.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    look_up = F.arrow_udf(judged, "host string, path string, rule string, verdict string")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    found = unused(pages, "judged")
    return pages.select(*kept, look_up(F.col(url_col)).alias(found)).select(*kept, f"{found}.*")
