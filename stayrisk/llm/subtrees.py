"""Sharded subtrees for the contexts that extend the frequent ones. The shard count scales with the corpus.

Tokens are partitioned by their shortest infrequent context. Each shard therefore holds every occurrence of that
context and its extensions and can evaluate them independently, while tokens that follow a frequent word or phrase are
distributed across shards by the word preceding it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import (
    Batches,
    slice_by_weight,
    splitmix64,
    run_ids,
    run_starts,
    run_sums,
)
from stayrisk.llm.byte_planes import pack, pack_runs, unpack, unpack_runs
from stayrisk.llm.corpus import materialize_sequentially
from stayrisk.llm.counted_blocks import NO_WORD, CountedBlock, cogroup_with_shards
from stayrisk.llm.smoothing import Smoothing
from stayrisk.llm.successor_counts import Sharding
from stayrisk.runtime import get_partition_count

_SHARDED_EVENTS_SCHEMA = "shard long, n_events long, events binary, block long"
_SUBTREES_SCHEMA = (
    "shard long, n_states long, stems array<long>, levels array<array<binary>>"
)

# Keys pack a context id into the high bits and a word id into the low bits.
_WORD_BITS = 36
# Log probabilities are summed in fixed point so that a text's score does not depend on summation order.
_LOG_UNIT = 2.0**-28
_EVENT_BATCH_SIZE = 2**17
_CACHED_TOKENS = 2**14
_SHARDS_PER_TASK = 4


class Events(NamedTuple):
    """Token occurrences extracted from their block, each with its word and the node of its longest frequent context.

    ``earlier`` holds the words preceding that context, nearest first, and ``counts`` holds the counts along its path.
    ``text_steps`` is delta-encoded: its cumulative sum within a block's events gives their 1-based text indices.
    """

    text_steps: np.ndarray
    words: np.ndarray
    nodes: np.ndarray
    earlier: list[np.ndarray]
    counts: list[np.ndarray]


class Level(NamedTuple):
    """The contexts in a shard that extend a frequent context by the same number of words.

    ``contexts`` holds packed (parent, preceding word) keys, sorted by word. The parent is an index into the previous
    level, or a tree node for the first level. ``pairs`` holds sorted, packed (index into ``contexts``, next word) keys.
    """

    contexts: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    def cells(self) -> list[bytes]:
        (parents, prev_words), (context_ids, words) = (
            np.divmod(keys, 2**_WORD_BITS) for keys in (self.contexts, self.pairs)
        )
        return [
            pack(parents, np.diff(prev_words, prepend=0)),
            pack(np.diff(context_ids, prepend=0), words, self.counts),
        ]

    @classmethod
    def of(cls, cells: pa.ListScalar) -> "Level":
        (parents, word_deltas), (context_deltas, words, counts) = (
            unpack_runs([cell]) for cell in cells
        )
        return cls(
            _pack_keys(parents, np.cumsum(word_deltas)),
            _pack_keys(np.cumsum(context_deltas), words),
            counts,
        )


class LevelIndex:
    """A hash index over a level. ``counts`` ends with a zero sentinel for unseen pairs."""

    def __init__(self, level: Level) -> None:
        context_ids = level.pairs >> _WORD_BITS
        self.contexts = pd.Index(_hash_keys(level.contexts))
        self.pairs = pd.Index(_hash_keys(level.pairs))
        self.totals = np.bincount(context_ids, level.counts)
        self.kinds = np.bincount(context_ids)
        self.counts = np.append(level.counts, 0)


@dataclass(frozen=True)
class SubtreeWalk:
    """Routes tokens from blocks to shards and traverses each shard's subtrees. Runs on the executors."""

    smoothing: Smoothing
    sharding: Sharding
    max_depth: int

    @property
    def waves(self) -> int:
        """The number of sequential waves the shards are processed in, which limits the events on disk at once."""
        return min(2, self.sharding.shards)

    def deal(self, block: CountedBlock, wave: int, training: bool) -> pa.RecordBatch:
        """Partition a block's events across the shards of one wave, returning one row per shard."""
        n_shards = self.sharding.shards
        pad_size = self.max_depth + 1
        lengths = block.lengths
        # Prefix each text with padding and a boundary token so that no context extends into another text.
        prefix = np.append(np.full(pad_size - 1, len(block.words)), block.tokens[-1])
        tokens = np.insert(
            block.tokens,
            np.repeat(run_starts(lengths), pad_size),
            np.tile(prefix, len(lengths)),
        )
        words = np.append(block.words, block.words.dtype.type(NO_WORD)).take(tokens)
        segment_mask = np.column_stack(
            [np.zeros_like(block.trains), block.trains | (not training)]
        ).ravel()
        idx = np.flatnonzero(
            np.repeat(
                segment_mask,
                np.column_stack([np.full_like(lengths, pad_size), lengths]).ravel(),
            )
        )

        def get_prev_words(idx: np.ndarray, distances: np.ndarray) -> np.ndarray:
            return words.take(idx - distances, mode="clip") * (
                distances <= self.max_depth
            )

        def assign_shards(idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            nodes = block.nodes.take(tokens.take(idx)).astype(np.int64)
            prev_words = get_prev_words(idx, self.sharding.tree.depths.take(nodes) + 1)
            # A token with no longer context contributes nothing to subtree training and can be scored on any shard.
            keys = np.where(prev_words == NO_WORD, idx, _pack_keys(nodes, prev_words))
            shard_ids = ((_hash_keys(keys) >> 32) * n_shards >> 32).view(np.int64)
            selected = np.flatnonzero(
                in_wave.take(shard_ids) & ((prev_words != NO_WORD) | (not training))
            )
            return idx.take(selected), shard_ids.take(selected).astype(
                np.min_scalar_type(n_shards)
            )

        in_wave = np.arange(n_shards) % self.waves == wave
        chunks = map(assign_shards, np.array_split(idx, 1 + len(idx) // _CACHED_TOKENS))
        idx, shard_ids = map(np.concatenate, zip(*chunks, strict=True))
        order = np.argsort(shard_ids, kind="stable")
        sizes = np.bincount(shard_ids)
        text_ids = np.repeat(
            np.arange(len(lengths)),
            np.diff(np.searchsorted(idx, np.cumsum(lengths + pad_size)), prepend=0),
        )
        pairs = tokens.take(idx := idx.take(order)).astype(np.intp)
        depths = self.sharding.tree.depths.take(nodes := block.nodes.take(pairs))
        history = (
            get_prev_words(idx, depths + (offset + 1))
            for offset in range(self.max_depth)
        )
        shard_ids, text_ids = np.flatnonzero(sizes), text_ids.take(order)
        text_deltas = np.diff(text_ids, prepend=0)
        shard_starts = run_starts(sizes[shard_ids])
        text_deltas[shard_starts] = text_ids[shard_starts] + 1
        events = [
            text_deltas,
            words.take(idx),
            nodes,
            *history,
            *(counts.take(pairs) for counts in block.counts),
        ]
        return pa.record_batch(
            {
                "shard": shard_ids,
                "n_events": sizes[shard_ids],
                "events": pack_runs(events, sizes[shard_ids]),
            }
        )

    def events(self, event_rows: pa.Table) -> Events:
        text_deltas, words, nodes, *rest = unpack_runs(event_rows["events"])
        return Events(
            text_deltas, words, nodes, rest[: self.max_depth], rest[self.max_depth :]
        )

    def tested(
        self, events: Events, min_divergence: float
    ) -> Iterator[tuple[Level, np.ndarray]]:
        """Yield each level of a shard with a mask of the contexts that diverge enough from their suffix."""
        _, backoff_probs = self.smoothing.descend(
            events.counts, events.nodes, left_out=1
        )
        # Stable sorts on successively earlier words keep events grouped by context, then by next word.
        idx = _stable_argsort(events.words)
        idx = idx[_stable_argsort(events.nodes[idx])]
        context_ids = events.nodes[idx]
        backoff_probs = backoff_probs[idx]
        for prev_words in events.earlier:
            order = _stable_argsort(words := prev_words[idx])
            contexts, totals = _run_length_encode(_pack_keys(context_ids, words)[order])
            # Under leave-one-out, a context seen only once predicts the same as its suffix, as do all its extensions.
            is_repeated = (totals > 1) & (contexts & (2**_WORD_BITS - 1) != NO_WORD)
            order = order.compress(np.repeat(is_repeated, totals))
            contexts = contexts.compress(is_repeated)
            totals = totals.compress(is_repeated)
            idx, context_ids = idx[order], run_ids(totals)
            pairs, counts = _run_length_encode(
                _pack_keys(context_ids, events.words[idx])
            )
            pair_ctx = pairs >> _WORD_BITS
            backoff_probs = backoff_probs[order[run_starts(counts)]]
            probs = self.smoothing.after(
                counts,
                totals[pair_ctx],
                np.bincount(pair_ctx)[pair_ctx],
                backoff_probs,
                left_out=1,
            )
            gains = np.bincount(pair_ctx, counts * np.log(probs / backoff_probs))
            yield Level(contexts, pairs, counts), gains >= min_divergence
            backoff_probs = np.repeat(probs, counts)

    def predict(
        self, levels: list[LevelIndex], events: Events, states: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each word given its longest retained context."""
        idx = np.arange(len(events.words))
        context_ids = events.nodes
        _, probs = self.smoothing.descend(events.counts, states[events.nodes])
        for level, prev_words in zip(levels, events.earlier, strict=False):
            context_ids = level.contexts.get_indexer(
                _hash_keys(_pack_keys(context_ids, prev_words[idx]))
            )
            matched = np.flatnonzero(context_ids >= 0)
            idx = idx[matched]
            context_ids = context_ids[matched]
            counts = level.counts[
                level.pairs.get_indexer(
                    _hash_keys(_pack_keys(context_ids, events.words[idx]))
                )
            ]
            totals = level.totals[context_ids]
            n_distinct = level.kinds[context_ids]
            probs[idx] = self.smoothing.after(counts, totals, n_distinct, probs[idx])
        return probs


def build_subtrees(
    counted_blocks: DataFrame, walker: SubtreeWalk, min_divergence: float
) -> DataFrame:
    """Materialize one row per shard with its retained contexts. ``stems`` lists the subtrees' parent nodes."""

    def build_shard(event_rows: pa.Table) -> pa.Table:
        levels = list(
            _prune_levels(
                list(walker.tested(walker.events(event_rows), min_divergence))
            )
        )
        return pa.table(
            {
                "shard": event_rows["shard"][:1],
                "n_states": [sum(len(level.contexts) for level in levels)],
                "stems": pa.array(
                    [np.unique(levels[0].contexts >> _WORD_BITS)], pa.list_(pa.int64())
                ),
                "levels": [[level.cells() for level in levels]],
            }
        )

    def build_wave(wave: int) -> DataFrame:
        n_tasks = max(
            get_partition_count(counted_blocks.sparkSession),
            walker.sharding.shards // walker.waves // _SHARDS_PER_TASK,
        )
        sharded_events = _partition_events(
            counted_blocks, walker, wave, training=True
        ).repartition(n_tasks, "shard")
        return sharded_events.groupBy("shard").applyInArrow(
            build_shard, _SUBTREES_SCHEMA
        )

    return materialize_sequentially(map(build_wave, range(walker.waves)))


def score_texts(
    counted_blocks: DataFrame,
    walker: SubtreeWalk,
    subtrees: DataFrame,
    states: np.ndarray,
    n_replicas: int,
) -> DataFrame:
    """Return ``block, text, score`` for every text. ``states`` maps each node to its longest retained suffix."""

    def score_shard(event_rows: pa.Table, subtree_rows: pa.Table) -> pa.Table:
        levels = [
            LevelIndex(Level.of(cells))
            for row in subtree_rows["levels"]
            for cells in row
        ]
        sums = []
        sizes = event_rows["n_events"].to_numpy()
        for row_slice in slice_by_weight(sizes, _EVENT_BATCH_SIZE):
            events = walker.events(event_rows[row_slice])
            units = np.rint(
                -np.log10(walker.predict(levels, events, states)) / _LOG_UNIT
            ).astype(np.int64)
            text_starts = np.flatnonzero(events.text_steps)
            text_counts = run_sums(events.text_steps > 0, sizes[row_slice])
            sums.append(
                pack_runs(
                    [
                        events.text_steps[text_starts],
                        np.add.reduceat(units, text_starts),
                    ],
                    text_counts,
                )
            )
        return pa.table(
            {"block": event_rows["block"], "sums": pa.chunked_array(sums, pa.binary())}
        )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        parts = [
            (np.cumsum(text_deltas) - 1, units)
            for text_deltas, units in map(unpack, partial_sums["sums"])
        ]
        text_ids, units = (
            np.concatenate(arrays, dtype=np.int64)
            for arrays in zip(*parts, strict=True)
        )
        sums = np.zeros(text_ids.max() + 1, np.int64)
        np.add.at(sums, text_ids, units)
        block_id = partial_sums["block"][0].as_py()
        return pa.table(
            {
                "block": np.full(len(sums), block_id),
                "text": np.arange(len(sums)),
                "units": sums,
            }
        )

    def score_wave(wave: int) -> DataFrame:
        wave_subtrees = subtrees.where(F.col("shard") % walker.waves == wave).select(
            "shard", "levels"
        )
        groups = cogroup_with_shards(
            _partition_events(counted_blocks, walker, wave, training=False),
            wave_subtrees,
            n_replicas,
        )
        partial_sums = groups.applyInArrow(score_shard, "block long, sums binary")
        return partial_sums.groupBy("block").applyInArrow(
            merge_partial_sums, "block long, text long, units long"
        )

    by_text = materialize_sequentially(map(score_wave, range(walker.waves))).groupBy(
        "block", "text"
    )
    return by_text.agg((-F.sum("units") * _LOG_UNIT).alias("score"))


def _partition_events(
    counted_blocks: DataFrame, walker: SubtreeWalk, wave: int, training: bool
) -> DataFrame:
    """Return the events for the shards of one wave, with one row per block and shard."""

    def partition_blocks(batches: Batches) -> Batches:
        for block_id, block in CountedBlock.each(batches):
            rows = walker.deal(block, wave, training)
            yield rows.append_column(
                "block", pa.array(np.full(rows.num_rows, block_id))
            )

    return counted_blocks.mapInArrow(partition_blocks, _SHARDED_EVENTS_SCHEMA)


def _pack_keys(context_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
    return context_ids << _WORD_BITS | words


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return splitmix64(keys.view(np.uint64))


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. Sorting values with their indices packed into the low bits is several times faster."""
    index_bits = len(values).bit_length()
    if index_bits + int(values.max(initial=0)).bit_length() > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values << index_bits | np.arange(len(values))) & (2**index_bits - 1)


def _run_length_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and length of each run of equal keys."""
    starts = np.flatnonzero(keys != np.append(-1, keys[:-1]))
    return keys[starts], np.diff(starts, append=len(keys))


def _prune_levels(masked_levels: list[tuple[Level, np.ndarray]]) -> Iterator[Level]:
    """Yield each level pruned to the diverging contexts and their suffixes."""

    def reindex_keys(keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return _pack_keys(
            (np.cumsum(mask) - 1)[keys >> _WORD_BITS], keys & (2**_WORD_BITS - 1)
        )

    for (level, mask), (_, parent_mask) in pairwise(reversed(masked_levels)):
        parent_mask[level.contexts[mask] >> _WORD_BITS] = True
    for depth, (level, mask) in enumerate(masked_levels):
        contexts = (
            reindex_keys(level.contexts[mask], masked_levels[depth - 1][1])
            if depth
            else level.contexts[mask]
        )
        pair_mask = mask[level.pairs >> _WORD_BITS]
        yield Level(
            contexts,
            reindex_keys(level.pairs[pair_mask], mask),
            level.counts[pair_mask],
        )
