"""A suffix tree of a corpus's frequent contexts, in which each child prepends one word to its parent's context."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import Batches, splitmix64
from stayrisk.llm.symbol_blocks import Block
from stayrisk.runtime import collect_bounded

ROOT = 0


@dataclass(frozen=True)
class ContextTree:
    """Context nodes in level order, starting at the empty context ``ROOT``. ``keys`` holds each context's hash."""

    keys: pd.Index
    parents: np.ndarray
    depths: np.ndarray

    @property
    def size(self) -> int:
        return len(self.parents)

    @property
    def height(self) -> int:
        return int(self.depths[-1])

    def deepest_among(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's longest suffix (including itself) selected by ``mask``, or the root if there is none."""
        suffixes = np.where(mask, np.arange(self.size), ROOT)
        for _ in range(self.height):
            suffixes = np.where(mask, suffixes, suffixes[self.parents])
        return suffixes

    def node_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's single-word context node, or the root if the symbol is too rare to have one."""
        return np.maximum(self.keys.get_indexer(splitmix64(symbols)), ROOT)

    def longest_contexts(self, block: Block) -> np.ndarray:
        """Return the node matching the longest suffix of the text preceding each token."""
        nodes = np.roll(self.node_of(block.symbols)[block.tokens], 1)
        active_positions = np.flatnonzero(nodes)
        for depth in range(2, self.height + 1):
            prev_symbols = block.symbols[
                block.tokens.take(active_positions - depth, mode="wrap")
            ]
            children = self.keys.get_indexer(
                splitmix64(self.keys.values[nodes[active_positions]] + prev_symbols)
            )
            active_positions = active_positions[children > ROOT]
            nodes[active_positions] = children[children > ROOT]
        return nodes


def find_frequent_contexts(
    blocks: DataFrame, training_tokens: int, max_depth: int, min_support: float
) -> ContextTree:
    """Build a tree of all contexts preceding at least ``min_support`` of the training tokens, plus some rarer ones.

    Each block emits the contexts whose local support reaches ``min_support / 2``. A context's omitted counts total
    less than half the threshold, so filtering the summed counts at the other half misses no frequent context.
    Each token has one context per depth, so a depth has at most ``2 / min_support`` nodes regardless of corpus size.
    """
    candidates = blocks.mapInArrow(
        partial(_find_candidate_contexts, max_depth, min_support / 2),
        "depth long, key long, parent long, n long",
    )
    totals = candidates.groupBy("depth", "key").agg(
        F.min("parent").alias("parent"), F.sum("n").alias("n")
    )
    frequent = totals.where(F.col("n") >= min_support / 2 * training_tokens).drop("n")
    rows = collect_bounded(frequent, math.ceil(2 * max_depth / min_support), "contexts")
    depths, keys, parents = np.array([(0, 0, 0), *sorted(rows)], np.int64).T
    index = pd.Index(keys.astype(np.uint64))
    return ContextTree(index, index.get_indexer(parents.astype(np.uint64)), depths)


def _find_candidate_contexts(max_depth: int, share: float, batches: Batches) -> Batches:
    for _, block in Block.each(batches):
        positions = block.training_positions
        min_count = share * len(positions)
        parents = np.zeros(len(positions), np.uint64)
        for depth in range(1, max_depth + 1):
            prev_tokens = block.tokens[positions - depth]
            # Prune by first word: its frequency is an upper bound on the context's and is cheaper to compute.
            candidates = np.flatnonzero(
                (np.bincount(prev_tokens) >= min_count)[prev_tokens]
            )
            positions = positions[candidates]
            parents = parents[candidates]
            prev_tokens = prev_tokens[candidates]
            contexts, keys = pd.factorize(
                splitmix64(parents + block.symbols[prev_tokens])
            )
            counts = np.bincount(contexts)
            parent_keys = np.empty_like(keys)
            parent_keys[contexts] = parents
            yield pa.record_batch(
                {
                    "depth": np.full(len(keys), depth),
                    "key": keys.view(np.int64),
                    "parent": parent_keys.view(np.int64),
                    "n": counts,
                }
            ).filter(counts >= min_count)
            can_extend = (counts[contexts] >= min_count) & (prev_tokens != 0)
            positions = positions[can_extend]
            parents = keys[contexts[can_extend]]
