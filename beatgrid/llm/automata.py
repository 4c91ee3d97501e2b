"""Minimal acyclic automata over sorted sequences, with a number for every sequence.

States with the same continuations are one state, so sequences share their
ends as well as their beginnings. Every transition also says how many
sequences sort before those that take it; along a path these add up to the
sequence's place in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Acceptor:
    """Transitions in order of their source state and symbol; ``first[s]`` is where those of state ``s`` start."""

    root: int
    final: np.ndarray
    first: np.ndarray
    symbol: np.ndarray
    target: np.ndarray
    before: np.ndarray

    @property
    def source(self) -> np.ndarray:
        """Source state of every transition."""
        return np.repeat(np.arange(len(self.final)), np.diff(self.first))


def minimal_acceptor(sequences: Iterable[Sequence[int]]) -> Acceptor:
    """The smallest automaton that accepts exactly the given sequences, which must be sorted and distinct.

    Only the states along the latest sequence are still open. The others have
    all their transitions and are looked up among the finished ones.
    """
    states: dict[tuple, int] = {}
    path: list[list] = [[False]]  # of each open state: whether a sequence ends there, then symbols and targets in turn
    latest: Sequence[int] = ()

    def finish(depth: int) -> None:
        while len(path) > depth + 1:
            state = tuple(path.pop())
            path[-1] += (latest[len(path) - 1], states.setdefault(state, len(states)))

    for sequence in sequences:
        shared = 0
        for a, b in zip(latest, sequence):
            if a != b:
                break
            shared += 1
        finish(shared)
        path.extend([False] for _ in range(len(sequence) - shared))
        path[-1][0] = True
        latest = sequence
    finish(0)
    root = states.setdefault(tuple(path[0]), len(states))

    sizes: list[int] = []
    before: list[int] = []
    for final, *moves in states:  # targets come before their sources
        size = int(final)
        for target in moves[1::2]:
            before.append(size)
            size += sizes[target]
        sizes.append(size)
    moves = [x for state in states for x in state[1:]]
    return Acceptor(
        root, np.array([s[0] for s in states]), np.cumsum([0] + [len(s) // 2 for s in states]),
        np.array(moves[::2], np.int64), np.array(moves[1::2], np.int64), np.array(before, np.int64))
