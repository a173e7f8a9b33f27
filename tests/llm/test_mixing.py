import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np

from stayrisk.llm.mixing import allocate_with_caps, mix_sources
from stayrisk.llm.queries import build_weighted_mixture
from tests.llm.support import EDGE_CASE_TEXTS, to_sorted_tuples, words


def make_numbered_documents(doc_counts: dict[str | None, int]) -> list[tuple]:
    rng = random.Random(0)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (
            doc_id,
            "\n".join(f"{doc_id}.{position}" for position in range(rng.randint(0, 60))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


def test_excess_is_redistributed_until_no_allocation_exceeds_its_cap():
    weights, caps = (
        [Fraction(value) for value in values]
        for values in ([5, 2, 1, 0], [10, 50, 500, 500])
    )
    assert allocate_with_caps(Fraction(100), weights, caps) == [10, 50, 40, 0]
    assert allocate_with_caps(Fraction(1000), weights, caps) == [10, 50, 500, 0]
    assert allocate_with_caps(Fraction(8), weights, caps) == [5, 2, 1, 0]


def test_sources_meet_targets_and_words_are_sampled_evenly(documents, as_if_large):
    rows = make_numbered_documents({"B": 10, "a": 600, "é": 90, None: 150})
    mix = mix_sources(
        documents(rows),
        {"B": 5, "a": 2, "é": 1, None: 5},
        block_words=16,
        shard_blocks=64,
    )
    usage = mix.usage().collect()
    assert to_sorted_tuples(row[:2] for row in usage) == to_sorted_tuples(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    sizes, targets = (
        {row.source: row[name] for row in usage} for name in ("source_size", "target")
    )
    remaining_budget = sum(sizes.values()) - 3 * sizes["B"] - 3 * sizes[None]
    assert targets == {
        "B": 3 * sizes["B"],
        None: 3 * sizes[None],
        "a": 2 * remaining_budget / 3,
        "é": remaining_budget / 3,
    }

    word_counts = Counter(
        word for row in mix.documents().collect() for word in words(row.text)
    )
    assert all(
        row.taken == sum(word_counts[word] for word in words(rows[row.doc_id][1]))
        for row in usage
    )
    for source, target in targets.items():
        counts = [
            word_counts[word]
            for _, text, doc_source in rows
            if doc_source == source
            for word in words(text)
        ]
        assert (
            sum(counts) == round(target)
            and max(counts) - min(counts) <= 1
            and max(counts) <= 3
        )


def test_source_counts_per_shard_follow_multinomial_distribution(documents):
    rows = make_numbered_documents({"a": 1000, "b": 1000})
    spans_df = mix_sources(
        documents(rows), {"a": 3, "b": 1}, block_words=8, shard_blocks=40
    ).spans
    assert not any(
        keyword in spans_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
    slot_sizes = Counter()
    source_a_slots = defaultdict(set)
    for span in spans_df.collect():
        slot_sizes[span.slot] += span.length
        source_a_slots[span.shard] |= {span.slot} if span.doc_id < 1000 else set()
    assert (
        sorted(slot_sizes) == list(range(len(slot_sizes)))
        and sum(size != 8 for size in slot_sizes.values()) <= 3
    )
    counts = [len(source_a_slots[shard]) for shard in range(len(slot_sizes) // 40)]
    assert (
        abs(np.mean(counts) - 30) < 0.1
        and 0.7 < np.var(counts) / (40 * 0.75 * 0.25) < 1.3
    )


def test_mix_depends_on_seed_but_not_on_row_order_or_partitioning(documents):
    rows = make_numbered_documents({"a": 200, "b": 50, "unweighted": 5})

    def collect_usage(docs_df, seed):
        return to_sorted_tuples(
            mix_sources(docs_df, {"a": 1, "b": 1}, block_words=16, seed=seed)
            .usage()
            .collect()
        )

    baseline = collect_usage(documents(rows), 1)
    assert (
        baseline
        == collect_usage(documents(rows[::-1]).repartition(3), 1)
        != collect_usage(documents(rows), 2)
    )
    assert {row[3:5] for row in baseline if row[5] == "unweighted"} == {(0.0, 0)}


def test_handles_edge_case_rows_and_empty_input(documents):
    docs_df = documents(
        [*((*row, None) for row in EDGE_CASE_TEXTS), (30, None, "wordless")]
    )
    mix = build_weighted_mixture(docs_df)
    expected = [
        (doc_id, len(words(text)), len(words(text)))
        for doc_id, text in [*EDGE_CASE_TEXTS, (30, None)]
    ]
    assert to_sorted_tuples(
        mix.usage().select("doc_id", "size", "taken").collect()
    ) == to_sorted_tuples(expected)
    assert mix.documents().dtypes == docs_df.dtypes
    assert to_sorted_tuples(
        row[:2] for row in mix.documents().collect()
    ) == to_sorted_tuples(r for r in EDGE_CASE_TEXTS if words(r[1]))
    assert build_weighted_mixture(documents([])).usage().collect() == []
