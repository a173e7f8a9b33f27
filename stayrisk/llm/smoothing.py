"""Next-word probabilities using interpolated absolute discounting, with additive smoothing at the unigram level."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stayrisk.llm.context_tree import ROOT, ContextTree
from stayrisk.llm.successor_counts import Counts


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to probabilities. ``totals`` and ``kinds`` are the total and distinct successor counts per node."""

    tree: ContextTree
    totals: np.ndarray
    kinds: np.ndarray
    discount: float
    pseudo_count: float

    def at_root(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return unigram probabilities, treating all out-of-vocabulary words as one extra word type."""
        denominator = (
            self.totals[ROOT] - left_out + self.pseudo_count * (self.kinds[ROOT] + 1)
        )
        return (counts - left_out + self.pseudo_count) / denominator

    def after(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        n_distinct: np.ndarray,
        backoff_probs: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return next-word probabilities for the contexts, interpolated with ``backoff_probs`` from their suffixes."""
        counts = counts - left_out
        backoff_mass = self.discount * (n_distinct - left_out * (counts == 0))
        return (
            np.maximum(counts - self.discount, 0) + backoff_mass * backoff_probs
        ) / (totals - left_out)

    def path_counts(
        self, shard: Counts, symbols: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return how often each symbol followed each suffix of its node, with one row per depth starting at the root."""
        tree = self.tree
        paths = np.stack(
            [
                tree.deepest_among(tree.depths <= depth)[nodes]
                for depth in range(tree.height + 1)
            ]
        )
        counts = shard.get(symbols, paths)
        symbol_nodes = tree.node_of(symbols)
        counts[0] = np.where(symbol_nodes == ROOT, counts[0], self.totals[symbol_nodes])
        return counts

    def descend(
        self, counts: Sequence[np.ndarray], nodes: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the backoff (suffix) and full-context probabilities for each column of :meth:`path_counts`."""
        tree = self.tree
        probs = self.at_root(counts[0], left_out)
        backoff_probs = probs.copy()
        depths = tree.depths[nodes]
        for depth in range(1, tree.height + 1):
            suffixes = tree.deepest_among(tree.depths <= depth)
            idx = np.flatnonzero(depths >= depth)
            idx = idx[(self.totals[suffixes] > left_out)[nodes[idx]]]
            node, backoff_probs[idx] = suffixes[nodes[idx]], probs[idx]
            probs[idx] = self.after(
                counts[depth][idx],
                self.totals[node],
                self.kinds[node],
                backoff_probs[idx],
                left_out,
            )
        return backoff_probs, probs
