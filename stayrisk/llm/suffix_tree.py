"""A probabilistic suffix tree over words (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

A context is retained if its next-word distribution diverges from that of its suffix. The divergence is a
leave-one-out estimate, since over a large vocabulary any context differs from its suffix by chance.
Distributions are smoothed by absolute discounting into the suffix, down to additive smoothing at the
root, and every token is predicted from the longest retained context before it.

No cutoff is applied to contexts, words or counts. The few contexts too frequent for one shard are nodes sent to
every task, with their next-word counts distributed across the shards. All others stay in a table of subtrees, to
which the tokens are shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import Batches, run_sums
from stayrisk.llm.context_tree import ROOT, ContextTree, find_frequent_contexts
from stayrisk.llm.counted_blocks import CountedBlock, attach_block_counts
from stayrisk.llm.smoothing import Smoothing
from stayrisk.llm.subtrees import SubtreeWalk, build_subtrees, score_texts
from stayrisk.llm.successor_counts import Counts, Sharding, count_successors
from stayrisk.runtime import collect_bounded
from stayrisk.sources.folders import Folder

_UNIGRAM_SCORE_SCHEMA = "block long, text long, doc_id long, n_tokens long, n_known long, unigram_score double"

# A context that would fill this fraction of a shard is split across shards. Affects placement only; none is dropped.
_FREQUENT_FILL = 1 / 4


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree. Its states are the frequent contexts flagged in ``retained`` plus those in ``subtrees``.

    ``counts`` holds the successor counts of the frequent contexts. ``fitted_on`` holds the training blocks and the
    same blocks with counts attached, which are reused when scoring the training data.
    """

    smoothing: Smoothing
    retained: np.ndarray
    sharding: Sharding
    max_depth: int
    counts: DataFrame
    subtrees: DataFrame
    fitted_on: tuple[DataFrame, DataFrame] | None = None

    @property
    def training_tokens(self) -> int:
        return int(self.smoothing.totals[ROOT])

    def count_states(self) -> int:
        """Count the retained contexts, including the empty context."""
        return int(self.retained.sum()) + (
            self.subtrees.agg(F.sum("n_states")).first()[0] or 0
        )

    def score(self, blocks: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, unigram_score, score`` for every text in ``blocks``, from any corpus.

        Tokens are the words plus an end token; ``n_known`` counts those seen in training. Both scores are log10
        probabilities of the whole text: ``unigram_score`` uses only the root and ``score`` the full tree. A null or
        empty text has only the end token.
        """
        smoothing = self.smoothing
        sharding = self.sharding
        states = self.sharding.tree.deepest_among(self.retained)
        # Replicate each shard when the corpus is larger than the training corpus, to bound the lookups per replica.
        num_replicas = max(
            1,
            (blocks.agg(F.sum("n_tokens")).first()[0] or 0)
            // max(self.training_tokens, 2**20),
        )
        if self.fitted_on and blocks is self.fitted_on[0]:
            counted_blocks = self.fitted_on[1]
        else:
            counted_blocks = attach_block_counts(
                blocks, self.counts, sharding, smoothing, num_replicas
            )
        scores = score_texts(
            counted_blocks,
            SubtreeWalk(smoothing, sharding, self.max_depth),
            self.subtrees,
            states,
            num_replicas,
        )
        unigram_scores = counted_blocks.mapInArrow(
            partial(_score_unigrams, smoothing), _UNIGRAM_SCORE_SCHEMA
        )
        return unigram_scores.join(scores, ["block", "text"]).drop("block", "text")

    def save(self, folder: Folder) -> None:
        """Save the model: the node arrays go to one file, and executors write the counts and subtrees as tables."""
        smoothing = self.smoothing
        tree = self.smoothing.tree
        folder.write_table("counts", self.counts)
        folder.write_table("subtrees", self.subtrees)
        folder.write_arrays(
            "nodes",
            keys=tree.keys.to_numpy(),
            parents=tree.parents,
            depths=tree.depths,
            totals=smoothing.totals,
            kinds=smoothing.kinds,
            retained=self.retained,
        )
        folder.write_json(
            "suffix_tree",
            {
                "discount": smoothing.discount,
                "pseudo_count": smoothing.pseudo_count,
                "shards": self.sharding.shards,
                "max_depth": self.max_depth,
            },
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        nodes = folder.read_arrays("nodes")
        settings = folder.read_json("suffix_tree")
        tree = ContextTree(pd.Index(nodes["keys"]), nodes["parents"], nodes["depths"])
        smoothing = Smoothing(
            tree,
            nodes["totals"],
            nodes["kinds"],
            settings["discount"],
            settings["pseudo_count"],
        )
        tables = folder.read_table("counts"), folder.read_table("subtrees")
        return cls(
            smoothing,
            nodes["retained"],
            Sharding(tree, settings["shards"]),
            settings["max_depth"],
            *tables
        )


def fit_suffix_tree(
    blocks: DataFrame,
    max_depth: int = 4,
    min_divergence: float = 2.0,
    discount: float = 0.9,
    pseudo_count: float = 0.1,
    shard_tokens: int = 2**20,
) -> SuffixTreeModel:
    """Fit a suffix tree on all training texts in ``blocks``, the output of :func:`build_symbol_blocks`.

    Every context of up to ``max_depth`` words that occurs twice or more is tested; one that occurs once cannot
    diverge. It is retained, with its suffixes, if its count times its divergence in nats reaches ``min_divergence``.
    The model does not depend on ``shard_tokens``, nor on how the texts are ordered or split into blocks. Without
    training texts every token has probability one.
    """
    num_tokens = blocks.agg(F.sum("n_training")).first()[0] or 0
    tree = find_frequent_contexts(
        blocks,
        num_tokens,
        max_depth,
        _FREQUENT_FILL * shard_tokens / max(num_tokens, 1),
    )
    sharding = Sharding(tree, max(1, math.ceil(num_tokens / shard_tokens)))
    counts = count_successors(blocks, sharding)

    totals, distinct_counts = _sum_by_node(
        counts.mapInArrow(
            partial(_compute_context_sizes, tree), "node long, total long, kinds long"
        ),
        tree,
    )
    totals[ROOT], distinct_counts[ROOT] = num_tokens, distinct_counts[ROOT] + np.sum(
        tree.depths == 1
    )
    smoothing = Smoothing(
        tree,
        totals.astype(np.int64),
        distinct_counts.astype(np.int64),
        discount,
        pseudo_count,
    )

    (gains,) = _sum_by_node(
        counts.mapInArrow(
            partial(_compute_divergences, smoothing), "node long, gain double"
        ),
        tree,
    )
    counted_blocks = attach_block_counts(blocks, counts, sharding, smoothing)
    subtrees = build_subtrees(
        counted_blocks, SubtreeWalk(smoothing, sharding, max_depth), min_divergence
    )

    subtree_parents = collect_bounded(
        subtrees.select(F.explode("stems")).distinct(), tree.size, "nodes"
    )
    retained = gains >= min_divergence
    retained[[ROOT, *(node for (node,) in subtree_parents)]] = True
    for _ in range(tree.height):
        retained[tree.parents[retained]] = True
    return SuffixTreeModel(
        smoothing,
        retained,
        sharding,
        max_depth,
        counts,
        subtrees,
        (blocks, counted_blocks),
    )


def _score_unigrams(smoothing: Smoothing, batches: Batches) -> Batches:
    for block_id, block in CountedBlock.each(batches):
        lengths = block.lengths.astype(np.int64)
        unigram_counts = block.counts[0]
        yield pa.record_batch(
            {
                "block": np.full(len(lengths), block_id),
                "text": np.arange(len(lengths)),
                "doc_id": block.doc_ids,
                "n_tokens": lengths,
                "n_known": run_sums((unigram_counts > 0)[block.tokens], lengths),
                "unigram_score": run_sums(
                    np.log10(smoothing.at_root(unigram_counts))[block.tokens], lengths
                ),
            }
        )


def _compute_context_sizes(tree: ContextTree, batches: Batches) -> Batches:
    """Count total and distinct successors per node. Frequent symbols span shards, so they are excluded at the root."""
    for shard in Counts.each(batches):
        include_mask = (shard.nodes != ROOT) | (tree.node_of(shard.symbols) == ROOT)
        nodes, inverse, distinct_counts = np.unique(
            shard.nodes[include_mask], return_inverse=True, return_counts=True
        )
        totals = np.bincount(inverse, shard.counts[include_mask]).astype(np.int64)
        yield pa.record_batch(
            {"node": nodes, "total": totals, "kinds": distinct_counts}
        )


def _compute_divergences(smoothing: Smoothing, batches: Batches) -> Batches:
    for shard in Counts.each(batches):
        counts = smoothing.path_counts(shard, shard.symbols, shard.nodes)
        suffix_probs, context_probs = smoothing.descend(counts, shard.nodes, left_out=1)
        nodes, inverse = np.unique(shard.nodes, return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "gain": np.bincount(
                    inverse, shard.counts * np.log(context_probs / suffix_probs)
                ),
            }
        )


def _sum_by_node(partial_sums: DataFrame, tree: ContextTree) -> np.ndarray:
    """Sum each column of ``partial_sums`` after ``node`` into an array indexed by tree node."""
    sums = np.zeros((len(partial_sums.columns) - 1, tree.size))
    for node, *values in collect_bounded(
        partial_sums.groupBy("node").sum(*partial_sums.columns[1:]), tree.size, "nodes"
    ):
        sums[:, node] = values
    return sums
