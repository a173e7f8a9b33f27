import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stayrisk.llm.suffix_tree import SuffixTreeModel, fit_suffix_tree
from stayrisk.llm.symbol_blocks import build_symbol_blocks
from stayrisk.runtime import create_scratch_folder
from tests.llm.support import EDGE_CASE_TEXTS, lower, words

END_TOKEN = None


class ReferenceSuffixTree:
    """Pure-Python reference for the suffix tree model that stores counts for every context in dictionaries."""

    def __init__(self, texts, max_depth=4):
        self.max_depth = max_depth
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1
        self.totals = Counter(
            {
                context: token_counts.total()
                for context, token_counts in self.after.items()
            }
        )
        divergent_contexts = [c for c in self.totals if c and self.divergence(c) >= 2]
        self.states = {()} | {
            c[start:] for c in divergent_contexts for start in range(len(c))
        }

    def events(self, text):
        tokens = (END_TOKEN, *words(lower(text)), END_TOKEN)
        return [
            (tokens[max(0, i - self.max_depth) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token, n_held_out=0):
        token_counts = self.after[context]
        total = self.totals[context] - n_held_out
        count = token_counts[token] - n_held_out
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(token_counts) + 1))
        backoff_prob = self.probability(context[1:], token, n_held_out)
        n_distinct = len(token_counts) - (n_held_out and not count)
        return (
            (max(count - 0.9, 0) + 0.9 * n_distinct * backoff_prob) / total
            if total
            else backoff_prob
        )

    def divergence(self, context):
        return sum(
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.after[context].items()
        )

    def score(self, text):
        events = self.events(text)
        states = (
            next(c[start:] for start in range(len(c) + 1) if c[start:] in self.states)
            for c, _ in events
        )
        return (
            len(events),
            sum(token in self.after[()] for _, token in events),
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(
                math.log10(self.probability(state, token))
                for state, (_, token) in zip(states, events, strict=True)
            ),
        )


def assert_scores(actual, reference: ReferenceSuffixTree, rows):
    def sort_scores(scores):
        return sorted(map(tuple, scores), key=lambda row: (repr(row[:3]), row[3]))

    expected = sort_scores((doc_id, *reference.score(text)) for doc_id, text in rows)
    for actual_row, expected_row in zip(sort_scores(actual), expected, strict=True):
        assert actual_row == (
            *expected_row[:3],
            pytest.approx(expected_row[3], rel=1e-10),
            pytest.approx(expected_row[4], rel=1e-6),
        )


def phrases(seed: int) -> str:
    rng = random.Random(seed)
    choices = [
        "the red fox runs",
        "a red fox sleeps",
        "The end",
        *(f"rare{rng.randrange(500)}" for _ in range(3)),
    ]
    return " ".join(rng.choices(choices, k=rng.randint(0, 30)))


@pytest.mark.parametrize(
    ("block_bytes", "shard_tokens"), [(2**23, 2**20), (2000, 3000), (20_000, 400)]
)
def test_scores_match_reference_across_block_and_shard_sizes(
    documents, block_bytes, shard_tokens
):
    rows = [
        *EDGE_CASE_TEXTS,
        *((doc_id, phrases(doc_id)) for doc_id in range(100, 700)),
    ]
    blocks = build_symbol_blocks(
        documents(rows), F.col("doc_id") % 10 != 0, block_bytes
    )
    model = fit_suffix_tree(blocks, shard_tokens=shard_tokens)
    reference = ReferenceSuffixTree(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 10]
    )
    assert ("the", "red", "fox") in reference.states and (
        "a",
        "red",
        "fox",
        "sleeps",
    ) not in reference.states
    assert (model.count_states(), model.training_tokens) == (
        len(reference.states),
        reference.totals[()],
    )
    assert_scores(model.score(blocks).collect(), reference, rows)


@pytest.mark.parametrize("shard_tokens", [2**20, 10_000])
def test_learns_context_seen_twice_despite_low_relative_frequency(
    documents, shard_tokens
):
    rare_texts = ["north gate of the harbour", "south gate of the market"]
    rows = list(enumerate([*rare_texts, *rare_texts, *["most of the day " * 500] * 30]))
    blocks = build_symbol_blocks(documents(rows))
    reference = ReferenceSuffixTree(text for _, text in rows)
    context = ("north", "gate", "of", "the")
    assert (
        context in reference.states
        and reference.totals[context] == 2
        and reference.totals[()] > 60_000
    )
    assert_scores(
        fit_suffix_tree(blocks, shard_tokens=shard_tokens).score(blocks).collect(),
        reference,
        rows,
    )


def test_next_word_probabilities_sum_to_one():
    reference = ReferenceSuffixTree(map(phrases, range(300)))
    for state in reference.states:
        assert sum(
            reference.probability(state, token)
            for token in [*reference.after[()], "unknown"]
        ) == pytest.approx(1)


def test_model_scores_corpus_larger_than_training_set(documents):
    train_rows = [(doc_id, phrases(doc_id)) for doc_id in range(200)]
    model = fit_suffix_tree(
        build_symbol_blocks(documents(train_rows)), shard_tokens=2000
    )
    rows = [(1, "the red fox runs"), (2, "the red fox sleeps"), (3, "never seen")]
    large_rows = [(doc_id, "a b " * 150_000) for doc_id in range(10, 18)]
    actual = sorted(
        model.score(build_symbol_blocks(documents(rows + large_rows))).collect()
    )
    assert_scores(actual[:3], ReferenceSuffixTree(text for _, text in train_rows), rows)
    assert (
        actual[0].score > actual[1].score + 2
        and len({row[1:] for row in actual[3:]}) == 1
        and len(actual) == 11
    )


def test_saved_model_retains_contexts_from_all_shards(spark, documents):
    train_rows, rows = (
        [(doc_id, phrases(doc_id)) for doc_id in ids]
        for ids in (range(200), range(180, 260))
    )
    fit_suffix_tree(
        build_symbol_blocks(documents(train_rows)), 3, shard_tokens=1000
    ).save(model_dir := create_scratch_folder(spark))
    model = SuffixTreeModel.load(model_dir)
    reference = ReferenceSuffixTree((text for _, text in train_rows), 3)
    assert model.count_states() == len(reference.states) > model.retained.sum()
    assert_scores(
        model.score(build_symbol_blocks(documents(rows))).collect(), reference, rows
    )


def test_empty_training_set_gives_zero_log_probability(documents):
    blocks = build_symbol_blocks(documents([(1, "some words")]), F.lit(False))
    assert [tuple(row) for row in fit_suffix_tree(blocks).score(blocks).collect()] == [
        (1, 3, 0, 0.0, 0.0)
    ]
    empty_blocks = build_symbol_blocks(documents([]))
    assert fit_suffix_tree(empty_blocks).score(empty_blocks).collect() == []
