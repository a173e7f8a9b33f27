"""Counts of each symbol after each context, stored in shards whose number grows with the corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stayrisk.llm.arrays import (
    Batches,
    compress_integers,
    from_binary,
    decompress_integers,
    splitmix64,
    to_binary,
)
from stayrisk.llm.context_tree import ROOT, ContextTree
from stayrisk.llm.corpus import materialize
from stayrisk.llm.symbol_blocks import Block
from stayrisk.runtime import get_partition_count

PAIR_SCHEMA = "shard long, symbols binary, nodes binary"

_SHARDS_PER_TASK = 16


@dataclass(frozen=True)
class Counts:
    """Sparse successor counts: symbol ``symbols[i]`` followed context ``nodes[i]`` a total of ``counts[i]`` times."""

    symbols: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray

    @classmethod
    def each(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Counts"]:
        """Deserialize each row of a shard table into a ``Counts``."""
        for batch in batches:
            for row in batch.to_struct_array():
                symbols = np.repeat(
                    decompress_integers(row["symbols"], np.uint64),
                    decompress_integers(row["contexts"]),
                )
                yield cls(
                    symbols,
                    decompress_integers(row["nodes"]),
                    decompress_integers(row["counts"]),
                )

    @classmethod
    def summed(cls, partial_counts: Iterable["Counts"]) -> "Counts":
        """Sum partial counts into one entry per (symbol, node) pair, keeping each symbol's entries contiguous."""
        empty = cls(
            np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        )
        columns = zip(
            *(
                (part.symbols, part.nodes, part.counts)
                for part in (empty, *partial_counts)
            ),
            strict=True,
        )
        symbols, nodes, counts = map(np.concatenate, columns)
        symbol_codes, unique_symbols = pd.factorize(symbols)
        pair_keys, inverse = np.unique(symbol_codes << 32 | nodes, return_inverse=True)
        return cls(
            unique_symbols[pair_keys >> 32],
            pair_keys & (2**32 - 1),
            np.bincount(inverse, counts).astype(np.int64),
        )

    def get(self, symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Look up each symbol's count for the contexts in the matching column of ``nodes``; unseen pairs get zero."""
        symbol_codes, unique_symbols = pd.factorize(self.symbols)
        lookup_keys = pd.Index(unique_symbols).get_indexer(symbols) << 32 | nodes
        indices = pd.Index(symbol_codes << 32 | self.nodes).get_indexer(
            lookup_keys.ravel()
        )
        return np.append(self.counts, 0)[indices].reshape(lookup_keys.shape)


class Pairs(NamedTuple):
    """A block's distinct pairs, sorted by token and node. ``places`` maps each block position to its pair index.

    ``homes`` holds each pair's shard id, ``order`` sorts the pairs by shard, and ``moved`` is the inverse of ``order``.
    """

    tokens: np.ndarray
    nodes: np.ndarray
    places: np.ndarray
    homes: np.ndarray
    order: np.ndarray
    moved: np.ndarray


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning of (context, symbol) pairs into ``shards`` shards.

    All pairs of a rare symbol share a shard. A symbol frequent enough to be a context is salted with the last word of
    the preceding context, and its root count is taken from its own total as a context. Either way a pair is co-located
    with its shorter contexts, and each block deduplicates its pairs before the shuffle.
    """

    tree: ContextTree
    shards: int

    def pairs(
        self, symbols: np.ndarray, tokens: np.ndarray, nodes: np.ndarray
    ) -> Pairs:
        pair_indices, pair_keys = _distinct_pairs(tokens, nodes)
        tokens = pair_keys >> 32
        nodes = (pair_keys & (2**32 - 1)).astype(np.int32)
        last_words = self.tree.deepest_among(self.tree.depths == 1)
        salts = np.where(
            self.tree.node_of(symbols)[tokens] == ROOT, ROOT, last_words[nodes]
        ).astype(np.uint64)
        shard_ids = (splitmix64(symbols[tokens] + salts) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        inverse_order = np.empty(len(shard_ids), np.int64)
        inverse_order[order] = np.arange(len(order))
        return Pairs(tokens, nodes, pair_indices, shard_ids, order, inverse_order)

    def deal(
        self, symbols: np.ndarray, tokens: np.ndarray, nodes: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Partition a block's distinct pairs into one row per shard, and return each token's index into those pairs."""
        tokens, nodes, pair_indices, shard_ids, order, inverse_order = self.pairs(
            symbols, tokens, nodes
        )
        shards, lengths = np.unique(shard_ids[order], return_counts=True)
        shard_batch = pa.record_batch(
            {
                "shard": shards.astype(np.int64),
                "symbols": to_binary(symbols[tokens[order]], lengths),
                "nodes": to_binary(nodes[order], lengths),
            }
        )
        return shard_batch, inverse_order[pair_indices]


def count_successors(blocks: DataFrame, sharding: Sharding) -> DataFrame:
    """Materialize exact successor counts over all training tokens for every context in the tree, one row per shard."""
    tree = sharding.tree

    def count_block_pairs(batches: Batches) -> Batches:
        for _, block in Block.each(batches):
            positions = block.training_positions
            shard_batch, pair_indices = sharding.deal(
                block.symbols,
                block.tokens[positions],
                tree.longest_contexts(block)[positions],
            )
            lengths = from_binary(shard_batch["nodes"], np.int32)[1]
            yield shard_batch.append_column(
                "counts", to_binary(np.bincount(pair_indices).astype(np.int32), lengths)
            )

    def merge_shard_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        longest_context_counts = Counts.summed([])
        for batch in batches:
            columns = (
                ("symbols", np.uint64),
                ("nodes", np.int32),
                ("counts", np.int32),
            )
            longest_context_counts = Counts.summed(
                [
                    longest_context_counts,
                    Counts(
                        *(from_binary(batch[name], dtype)[0] for name, dtype in columns)
                    ),
                ]
            )
        merged = Counts.summed(_propagate_to_suffixes(longest_context_counts, tree))
        symbol_codes, symbols = pd.factorize(merged.symbols)
        columns = {
            "symbols": symbols,
            "contexts": np.bincount(symbol_codes),
            "nodes": merged.nodes,
            "counts": merged.counts,
        }
        yield pa.record_batch(
            {"shard": [key[0].as_py()]}
            | {name: [compress_integers(values)] for name, values in columns.items()}
        )

    num_partitions = max(
        get_partition_count(blocks.sparkSession), sharding.shards // _SHARDS_PER_TASK
    )
    by_shard = (
        blocks.mapInArrow(count_block_pairs, f"{PAIR_SCHEMA}, counts binary")
        .repartition(num_partitions, "shard")
        .groupBy("shard")
    )
    return materialize(
        by_shard.applyInArrow(
            merge_shard_counts,
            "shard long, symbols binary, contexts binary, nodes binary, counts binary",
        )
    )


def _distinct_pairs(
    tokens: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse indices and the sorted distinct pair keys. Most pairs are at the root and skip hashing."""
    non_root = np.flatnonzero(nodes != ROOT)
    codes = tokens.copy()
    vocab_size = tokens.max(initial=0) + 1
    non_root_codes, non_root_keys = pd.factorize(
        tokens[non_root] << 32 | nodes[non_root]
    )
    codes[non_root] = vocab_size + non_root_codes
    used_codes = np.flatnonzero(np.bincount(codes))
    pair_keys = np.append(np.arange(vocab_size) << 32, non_root_keys)[used_codes]
    order = np.argsort(pair_keys)
    code_to_index = np.empty(vocab_size + len(non_root_keys), np.int64)
    code_to_index[used_codes[order]] = np.arange(len(used_codes))
    return code_to_index[codes], pair_keys[order]


def _propagate_to_suffixes(counts: Counts, tree: ContextTree) -> Iterator[Counts]:
    """Yield the counts for each context and all its suffixes, since a symbol that follows one also follows those."""
    while len(counts.nodes):
        yield counts
        non_root = counts.nodes != ROOT
        counts = Counts(
            counts.symbols[non_root],
            tree.parents[counts.nodes[non_root]],
            counts.counts[non_root],
        )
