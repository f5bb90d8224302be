"""Word-level generalised suffix automaton for matching n-gram windows of many items in a stream."""

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

UNKNOWN = -1

_ROOT = 0
_LANE_WORDS = 64


class _AutomatonBuilder:
    """Online suffix automaton construction (Blumer et al., 1985), from the root for each item."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _add(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest string is this state's plus the word; clone if needed."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state][word] == target:
            self.moves[state][word], state = clone, self.link[state]
        return clone

    def extend(self, state: int, word: int) -> int:
        """Extend the string of ``state`` with ``word`` and return the resulting state."""
        if word in self.moves[state]:
            return self._solid_target(state, word)
        new_state = self._add(self.length[state] + 1, _ROOT, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word], state = new_state, self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid_target(state, word)
        return new_state


class WindowAutomaton:
    """Matches any ``width`` consecutive words of an item, or the whole item if it is shorter.

    Items are sequences of zero-based word ids and are identified by their input position.
    """

    def __init__(self, items: Sequence[Sequence[int]], width: int):
        builder = _AutomatonBuilder()
        for words in items:
            state = _ROOT
            for word in words:
                state = builder.extend(state, word)
        self._width = width
        self._states = len(builder.moves)
        self._link = np.array(builder.link)
        self._length = np.array(builder.length)
        transitions = [
            (s, w, t) for s, edges in enumerate(builder.moves) for w, t in edges.items()
        ]
        sources, words, self._targets = np.array(transitions, np.int64).reshape(-1, 3).T
        self._moves = pd.Index(words * self._states + sources)
        self._mark_windows(builder, items)

    def _mark_windows(
        self, builder: _AutomatonBuilder, items: Iterable[Sequence[int]]
    ) -> None:
        """Mark window states with (size, item) and find each state's nearest marked ancestor."""
        self._windows: dict[int, set[tuple[int, int]]] = {}
        for item, words in enumerate(items):
            state, size = _ROOT, min(self._width, len(words))
            for position, word in enumerate(words, 1):
                state = builder.moves[state][word]
                while builder.length[builder.link[state]] >= size:
                    state = builder.link[state]
                if position >= size:
                    self._windows.setdefault(state, set()).add((size, item))
        self._marked_above = np.zeros(self._states, np.int64)
        self._shortest = np.full(self._states, self._width + 1)
        for state in np.argsort(self._length)[1:].tolist():
            parent = builder.link[state]
            is_marked = parent in self._windows
            self._marked_above[state] = (
                parent if is_marked else self._marked_above[parent]
            )
            sizes = [size for size, _ in self._windows.get(state, ())]
            self._shortest[state] = min([self._shortest[parent], *sizes])

    def _step(self, states: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> None:
        """Advance every lane by one word, following suffix links when no transition exists."""
        is_known = words != UNKNOWN
        states *= is_known
        lengths *= is_known
        lanes = np.flatnonzero(is_known)
        while len(lanes):
            edge_idx = self._moves.get_indexer(
                words[lanes] * self._states + states[lanes]
            )
            matched = lanes[edge_idx >= 0]
            lanes = lanes[(edge_idx < 0) & (states[lanes] != _ROOT)]
            states[matched] = self._targets[edge_idx[edge_idx >= 0]]
            lengths[matched] += 1
            states[lanes] = self._link[states[lanes]]
            lengths[lanes] = self._length[states[lanes]]

    def scan(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end positions of matching windows, with the state and match length at each.

        Match lengths are capped at ``width``, so the stream can be split into lanes that overlap
        by ``width - 1`` words, and all lanes can advance in one vectorised step.
        """
        overlap = self._width - 1
        lane_length = self._width - 1 + _LANE_WORDS
        padded = np.pad(
            stream.astype(np.int64), (overlap, _LANE_WORDS), constant_values=UNKNOWN
        )
        steps = sliding_window_view(padded, lane_length)[::_LANE_WORDS].T
        current = np.zeros((2, steps.shape[1]), np.int64)
        trace = np.empty((2, *steps.shape), np.int32)
        for step, words in enumerate(steps):
            self._step(*current, words)
            trace[:, step] = current
        states, lengths = (
            trace[:, overlap:].transpose(0, 2, 1).reshape(2, -1)[:, : len(stream)]
        )
        lengths = np.minimum(lengths, self._width)
        ends = np.flatnonzero(lengths >= self._shortest[states])
        return ends, states[ends], lengths[ends]

    def windows_at(self, state: int, length: int) -> list[tuple[int, int]]:
        """Return (size, item) for every window that is a suffix of the given match."""
        matches = []
        while state != _ROOT:
            matches += [
                window for window in self._windows.get(state, ()) if window[0] <= length
            ]
            state = int(self._marked_above[state])
        return matches
