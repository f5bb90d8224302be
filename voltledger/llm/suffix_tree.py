"""A probabilistic suffix tree over integer-encoded symbols.

Ron et al., "The Power of Amnesia", 1996. A node is a context, and its parent is that context
without its oldest symbol. A node is retained only if its next-symbol distribution diverges
significantly from its parent's. It then stores explicit discounted probabilities for the symbols
that differ, and backs off to its parent's distribution for the remaining probability mass.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd

START = 0
DISCOUNT = 0.75


@dataclass(frozen=True)
class Level:
    """The frequent n-grams of one length, indexed by their position in ``codes``.

    An n-gram's code is its context's index in the previous level, times the alphabet size, plus its
    last symbol. ``log_chances`` holds the log10 probability of that symbol given that context.
    ``log_backoffs`` has one entry per context, plus a final 0 for contexts not in the tree.
    """

    codes: pd.Index
    counts: np.ndarray
    suffixes: np.ndarray
    log_chances: np.ndarray
    log_backoffs: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """N-gram levels from unigrams up. Every text begins with ``START``, which is not scored."""

    levels: tuple[Level, ...]

    @classmethod
    def root(cls, counts: np.ndarray, probs: np.ndarray) -> Self:
        """Build a unigram-only tree from each symbol's count and smoothed probability."""
        codes = pd.RangeIndex(len(counts))
        suffixes = np.zeros(len(counts), np.int64)
        return cls((Level(codes, counts, suffixes, np.log10(probs), np.zeros(1)),))

    @property
    def alphabet(self) -> int:
        """The alphabet size."""
        return len(self.levels[0].codes)

    def _extensions(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return end positions and codes of (n+1)-grams whose prefix and suffix are frequent."""
        is_frequent = states >= 0
        ends = (
            np.flatnonzero(is_frequent[:-1] & is_frequent[1:] & (symbols[1:] != START))
            + 1
        )
        return ends, states[ends - 1] * self.alphabet + symbols[ends]

    def _descend(
        self, symbols: np.ndarray, states: np.ndarray, level: Level
    ) -> np.ndarray:
        """Return the index in ``level`` of the n-gram ending at each position, or -1 if absent."""
        ends, codes = self._extensions(symbols, states)
        next_states = np.full(len(symbols), -1)
        next_states[ends] = level.codes.get_indexer(codes)
        return next_states

    def candidates(self, symbols: np.ndarray) -> np.ndarray:
        """Return a code per occurrence of each n-gram that could be frequent in the next level."""
        states = symbols.astype(np.int64)
        for level in self.levels[1:]:
            states = self._descend(symbols, states, level)
        return self._extensions(symbols, states)[1]

    def log_chances(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol given its longest matching context."""
        states = symbols.astype(np.int64)
        scores = self.levels[0].log_chances[symbols]
        for level in self.levels[1:]:
            scores[1:] += level.log_backoffs[states[:-1]]
            states = self._descend(symbols, states, level)
            scores[states >= 0] = level.log_chances[states[states >= 0]]
        return np.where(symbols == START, 0.0, scores)

    def grown(self, codes: np.ndarray, counts: np.ndarray, penalty: float) -> Self:
        """Return a tree with one more level, built from the counts of its frequent n-grams.

        A context's count times its Kullback-Leibler divergence from its parent must exceed
        ``penalty * log(N)`` per explicit probability, where N is the total symbol count.
        """
        parent = self.levels[-1]
        context, symbol = np.divmod(codes, self.alphabet)
        suffixes = parent.codes.get_indexer(
            parent.suffixes[context] * self.alphabet + symbol
        )
        parent_probs = 10 ** parent.log_chances[suffixes]
        context_counts = parent.counts[context]
        gains = counts * np.log(counts / (context_counts * parent_probs))
        threshold = penalty * math.log(self.levels[0].counts.sum())
        is_explicit = gains - (counts - context_counts * parent_probs) > threshold

        def sum_by_context(values: np.ndarray | int) -> np.ndarray:
            return np.bincount(context, values * is_explicit, len(parent.counts))

        residual_counts = parent.counts - sum_by_context(counts)
        parent_residual = np.maximum(
            1 - sum_by_context(parent_probs), np.finfo(float).eps
        )
        ratio = (
            np.maximum(residual_counts, 1)
            / np.maximum(parent.counts, 1)
            / parent_residual
        )
        divergence = sum_by_context(gains) + residual_counts * np.log(ratio)
        is_explicit &= (divergence > threshold * sum_by_context(1))[context]

        explicit_probs = (counts - DISCOUNT) / context_counts
        is_retained = sum_by_context(1) > 0
        backoffs = np.where(
            is_retained, (1 - sum_by_context(explicit_probs)) / parent_residual, 1.0
        )
        probs = np.where(is_explicit, explicit_probs, parent_probs * backoffs[context])
        log_backoffs = np.append(np.log10(backoffs), 0.0)
        level = Level(pd.Index(codes), counts, suffixes, np.log10(probs), log_backoffs)
        return replace(self, levels=(*self.levels, level))
