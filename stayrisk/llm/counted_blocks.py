"""Text blocks enriched with word IDs and each word's counts following the frequent contexts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from stayrisk.llm.arrays import Batches, from_binary, run_starts
from stayrisk.llm.byte_planes import pack, pack_runs, unpack, unpack_runs
from stayrisk.llm.context_tree import ROOT
from stayrisk.llm.corpus import materialize_sequentially
from stayrisk.llm.smoothing import Smoothing
from stayrisk.llm.successor_counts import PAIR_SCHEMA, Counts, Sharding
from stayrisk.llm.symbol_blocks import Block

# Sentinel ID for an out-of-vocabulary or missing word.
NO_WORD = 0

_COUNTED_BLOCKS_SCHEMA = "block long, doc_ids array<long>, texts binary, words binary, tokens binary, pairs binary"


@dataclass(frozen=True)
class CountedBlock:
    """A block of complete texts whose ``tokens`` index into its distinct (word, longest frequent context) pairs.

    For each pair, ``words`` holds the model's word ID and ``nodes`` holds the context. ``counts`` has one array per
    depth, starting at the root, with how often the word followed that suffix of the context in the training data.
    """

    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    nodes: np.ndarray
    counts: list[np.ndarray]

    @classmethod
    def each(
        cls, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, "CountedBlock"]]:
        """Deserialize each row of a counted blocks table, yielding ``(block_id, block)``."""
        for batch in batches:
            for row in batch.to_struct_array():
                (is_training, lengths), (tokens,) = unpack(row["texts"]), unpack(
                    row["tokens"]
                )
                (word_ids, unigrams, pairs_per_word), (nodes, *counts) = unpack(
                    row["words"]
                ), unpack(row["pairs"])
                words = np.repeat(word_ids, pairs_per_word)
                unigrams = np.repeat(unigrams, pairs_per_word)
                block = cls(
                    row["doc_ids"].values,
                    is_training > 0,
                    lengths,
                    tokens,
                    words,
                    nodes,
                    [unigrams, *counts],
                )
                yield row["block"].as_py(), block


def cogroup_with_shards(
    requests: DataFrame, shards: DataFrame, replicas: int
) -> PandasCogroupedOps:
    """Cogroup lookup requests with their shard, salting by block ID across ``replicas`` copies of each shard."""
    requests = requests.withColumn("copy", F.pmod(F.xxhash64("block"), F.lit(replicas)))
    shards = shards.withColumn(
        "copy", F.expr(f"explode(sequence(0L, {replicas - 1}L))")
    )
    return requests.groupBy("shard", "copy").cogroup(shards.groupBy("shard", "copy"))


def attach_block_counts(
    blocks: DataFrame,
    counts: DataFrame,
    sharding: Sharding,
    smoothing: Smoothing,
    replicas: int = 1,
) -> DataFrame:
    """Join ``blocks`` with the sharded ``counts`` and materialize. Each distinct pair is looked up once per block."""
    tree = sharding.tree

    def build_requests(batches: Batches) -> Batches:
        for block_id, block in Block.each(batches):
            requests, _ = sharding.deal(
                block.symbols, block.tokens, tree.longest_contexts(block)
            )
            yield requests.append_column(
                "block", pa.array(np.full(requests.num_rows, block_id))
            )

    def lookup_counts(
        key: tuple[pa.Scalar, ...], requests: pa.Table, shard_table: pa.Table
    ) -> pa.Table:
        shard = next(Counts.each(shard_table.to_batches()), None) or Counts.summed([])
        symbols, lengths = from_binary(requests["symbols"], np.uint64)
        path_counts = smoothing.path_counts(
            shard, symbols, from_binary(requests["nodes"], np.int32)[0]
        )
        packed_results = pack_runs(
            [_assign_word_ids(sharding, key[0].as_py(), shard, symbols), *path_counts],
            lengths,
        )
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "found": packed_results,
            }
        )

    def attach_counts(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        ((_, block),) = Block.each(block_table.to_batches())
        pairs = sharding.pairs(
            block.symbols, block.tokens, tree.longest_contexts(block)
        )
        word_ids, unigrams, *counts = unpack_runs(responses.sort_by("shard")["found"])
        pairs_per_word = np.bincount(pairs.tokens)
        first_indices = pairs.moved[run_starts(pairs_per_word)]
        depths = tree.depths[pairs.nodes]
        return pa.table(
            {
                "block": block_table["block"],
                "doc_ids": block_table["doc_ids"],
                "texts": [pack(block.trains, block.lengths)],
                "words": [
                    pack(
                        word_ids[first_indices], unigrams[first_indices], pairs_per_word
                    )
                ],
                "tokens": [pack(pairs.places)],
                "pairs": [
                    pack(
                        pairs.nodes,
                        *(
                            values[pairs.moved] * (i < depths)
                            for i, values in enumerate(counts)
                        ),
                    )
                ],
            }
        )

    groups = cogroup_with_shards(
        blocks.mapInArrow(build_requests, f"{PAIR_SCHEMA}, block long"),
        counts,
        replicas,
    )
    responses = groups.applyInArrow(
        lookup_counts, "block long, shard long, found binary"
    )
    return materialize_sequentially(
        [
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(attach_counts, _COUNTED_BLOCKS_SCHEMA)
        ]
    )


def _assign_word_ids(
    sharding: Sharding, shard_id: int, shard: Counts, symbols: np.ndarray
) -> np.ndarray:
    """Assign a unique ID to each known word, giving frequent words smaller IDs for better compression.

    A word with a context node uses its node ID. Any other word belongs to one shard and gets an ID from its rank there.
    """
    at_root = shard.nodes == ROOT
    nodes = sharding.tree.node_of(symbols)
    vocabulary = shard.symbols[at_root]
    ranks = pd.Index(
        vocabulary[np.lexsort((vocabulary, -shard.counts[at_root]))]
    ).get_indexer(symbols)
    word_ids = np.where(
        ranks < 0, NO_WORD, sharding.tree.size + ranks * sharding.shards + shard_id
    )
    return np.where(nodes == ROOT, word_ids, nodes)
