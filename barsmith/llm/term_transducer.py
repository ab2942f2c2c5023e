"""Minimal acyclic transducers that map sorted byte strings to their ordinals and back."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


class TransducerBuilder:
    """Built from ascending different keys. A state is kept once for all keys that can end alike."""

    def __init__(self):
        self.states: dict[tuple, int] = {}
        self.last, self.keys = b"", 0
        # States along the last key that may still change: [is an end, outgoing (label, target) pairs].
        self.open: list[list] = [[False, []]]

    def add(self, key: bytes) -> None:
        shared = next((i for i, (a, b) in enumerate(zip(key, self.last)) if a != b), min(len(key), len(self.last)))
        self._close(shared)
        self.open += [[False, []] for _ in range(len(key) - shared)]
        self.open[-1][0] = True
        self.last, self.keys = key, self.keys + 1

    def _close(self, depth: int) -> None:
        """Fix the states of the last key below ``depth``."""
        while len(self.open) > depth + 1:
            is_end, edges = self.open.pop()
            target = self.states.setdefault((is_end, tuple(edges)), len(self.states))
            self.open[-1][1].append((self.last[len(self.open) - 1], target))

    def finish(self) -> Transducer:
        self._close(0)
        states = [*self.states, (self.open[0][0], tuple(self.open[0][1]))]
        held, edges, targets, skips = [], [], [], []
        for state, (is_end, own) in enumerate(states):
            before = int(is_end)
            for label, target in own:
                edges.append(state << 8 | label)
                targets.append(target)
                skips.append(before)
                before += held[target]
            held.append(before)
        return Transducer(np.array(edges, np.int64), np.array(targets, np.int32), np.array(skips, np.int64),
                          np.array([is_end for is_end, _ in states], bool))


@dataclass
class Transducer:
    """Transitions in order of (state << 8 | byte). Skips along a key's path add up to its ordinal."""

    edges: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    ends: np.ndarray
    root: int = field(init=False)

    def __post_init__(self):
        self.root = len(self.ends) - 1

    def step(self, states: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The transition taken from each state, and whether there is one."""
        wanted = states.astype(np.int64) << 8 | labels
        at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        return at, self.edges[at] == wanted

    def ordinals(self, prefix: bytes, words: list[bytes]) -> np.ndarray:
        """Ordinals of the keys ``prefix`` + word, -1 for those that aren't held."""
        out = np.full(len(words), -1, np.int64)
        state, base = np.array([self.root]), 0
        for label in prefix:
            at, known = self.step(state, np.array([label])) if len(self.edges) else (None, [False])
            if not known[0]:
                return out
            state, base = self.targets[at], base + int(self.skips[at[0]])
        letters = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(word) for word in words], np.int64)
        starts = np.cumsum(sizes) - sizes
        rows, states, total, depth = np.arange(len(words)), np.repeat(state, len(words)), np.full(len(words), base), 0
        while len(rows):
            done = sizes[rows] == depth
            ended = done & self.ends[states]
            out[rows[ended]] = total[ended]
            rows, states, total = rows[~done], states[~done], total[~done]
            if not len(rows) or not len(self.edges):
                break
            at, known = self.step(states, letters[starts[rows] + depth])
            rows, states, total, depth = rows[known], self.targets[at[known]], (total + self.skips[at])[known], depth + 1
        return out

    def key(self, ordinal: int) -> bytes:
        """The key with this ordinal."""
        state, found = self.root, bytearray()
        while ordinal or not self.ends[state]:
            first, behind = np.searchsorted(self.edges, (state << 8, (state + 1) << 8))
            at = first + np.searchsorted(self.skips[first:behind], ordinal, side="right") - 1
            found.append(int(self.edges[at]) & 255)
            state, ordinal = int(self.targets[at]), ordinal - int(self.skips[at])
        return bytes(found)
