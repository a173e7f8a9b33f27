import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayrisk.llm.arrays import sigmoid
from stayrisk.llm.ngram_features import NgramHasher, labelled_sample
from stayrisk.llm.quality_classifier import train_subword_classifier
from stayrisk.llm.quality_rules import (
    apply_quality_rules,
    fit_platt_scaling,
    train_quality_regression,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, to_sorted_tuples, words

LABELS_SCHEMA = "doc_id long, label int"


def reference_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_labelled_text(doc_id: int) -> tuple[str, int]:
    """Return synthetic text and its quality label. Every third document is corrupted and labelled 0."""
    text = generate_text(doc_id, 60 + doc_id % 150)
    corrupted = [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        f"{generate_text(doc_id, 2).replace(' ', '')} " * 80,
    ]
    return (text, 1) if doc_id % 3 else (corrupted[doc_id // 3 % 3], 0)


@pytest.fixture
def corpus(documents, frame):
    """Return the raw rows and the documents and labels DataFrames. Only IDs 100-399 are labelled."""
    rows = [
        *EDGE_CASE_TEXTS,
        *((doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(100, 600)),
    ]
    return (
        rows,
        documents(rows),
        frame(
            LABELS_SCHEMA,
            [(doc_id, make_labelled_text(doc_id)[1]) for doc_id in range(100, 400)],
        ),
    )


def test_batched_features_match_per_document_features():
    hasher = NgramHasher(bits=12)
    texts = [text or "" for _, text in EDGE_CASE_TEXTS]
    weights = np.random.default_rng(0).normal(size=hasher.buckets)
    expected = [
        weights[buckets] @ freqs
        for buckets, freqs, _ in (hasher.shares(pa.array([text])) for text in texts)
    ]
    assert hasher.means(pa.array(texts), weights) == pytest.approx(expected)


@pytest.mark.parametrize("window", [1, 2, 7, 100])
def test_features_are_independent_of_window_size(monkeypatch, window):
    hasher = NgramHasher(bits=12)
    texts = pa.array([(text or "")[:300] for _, text in EDGE_CASE_TEXTS] + ["a a a b"])
    weights = np.random.default_rng(0).normal(size=hasher.buckets)
    expected_features = hasher.shares(texts)
    expected_means = hasher.means(texts, weights)
    monkeypatch.setattr("stayrisk.llm.ngram_features._WINDOW", window)
    np.testing.assert_equal(hasher.shares(texts), expected_features)
    assert hasher.means(texts, weights) == pytest.approx(expected_means)


def test_sample_is_bounded_deterministic_and_ignores_invalid_labels(corpus, frame):
    _, docs, labels = corpus

    def collect_sample(docs, labels, max_examples=1000, max_bytes=10**9):
        sample_df = labelled_sample(
            docs, labels, NgramHasher(), max_examples, max_bytes, seed=0
        )
        return [
            (row.buckets + row.shares, row.label) for row in sorted(sample_df.collect())
        ]

    sample = collect_sample(docs, labels, max_examples=40)
    byte_limit = sum(len(features) for features, _ in sample[:7])
    assert (
        len(sample) == 40
        and collect_sample(docs.repartition(3), labels, max_bytes=byte_limit)
        == sample[:7]
    )
    invalid_labels = [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (999, 1)]
    assert [
        label
        for _, label in collect_sample(
            docs, frame(LABELS_SCHEMA, [*invalid_labels, (12, 0), (12, 0)])
        )
    ] == [0]


def test_classifier_predicts_held_out_labels_and_matches_softmax(corpus):
    rows, docs, labels = corpus
    model = train_subword_classifier(docs, labels)
    scores = model.score(docs).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    score_by_id = dict(scores)
    assert score_by_id[1] == score_by_id[2] and all(
        round(score_by_id[doc_id]) == make_labelled_text(doc_id)[1]
        for doc_id in range(400, 600)
    )

    buckets, freqs, _ = model.hasher.shares(pa.array([dict(rows)[9]]))
    exp_logits = np.exp(model.output @ (freqs @ model.embeddings[buckets]) + model.bias)
    assert score_by_id[9] == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)
    filtered_df = model.keep(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in scores if row.score >= 0.5
    )


def test_classifier_does_not_truncate_long_documents(corpus, documents):
    _, docs, labels = corpus
    prefix = generate_text(0, 20_000)
    rows = [
        (1, prefix),
        (2, prefix + generate_text(1, 300_000).replace(" ", " | ")),
        (3, prefix),
    ]
    scores = dict(
        train_subword_classifier(docs, labels)
        .score(documents(rows).coalesce(1))
        .collect()
    )
    assert scores[1] == scores[3] > 0.5 > scores[2]


def test_regression_rejects_low_quality_documents_missed_by_base_rules(corpus):
    _, docs, labels = corpus
    result_df = apply_quality_rules(docs, train_quality_regression(docs, labels))
    held_out = result_df.where("doc_id BETWEEN 400 AND 599").collect()
    assert all(row.kept == make_labelled_text(row.doc_id)[1] for row in held_out)
    assert any(not row.kept and not row.base_failed for row in held_out)
    assert (
        np.mean(
            [
                (row.probability - make_labelled_text(row.doc_id)[1]) ** 2
                for row in held_out
            ]
        )
        < 0.01
    )


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 20, 50_000)
    assert fit_platt_scaling(
        margins, rng.random(50_000) < sigmoid(0.1 * margins + 1)
    ) == pytest.approx((0.1, 1), rel=0.05)


def test_statistics_match_reference_and_only_base_rules_apply_without_labels(
    documents, frame
):
    rng = random.Random(0)
    alphabet = ["a", "b", "A", "é", "#", " ", " ", "\n", "\n", "\r", "\x0b", " "]
    vocab = [f"w{i}" for i in range(60)]
    boundary_cases = [
        vocab[:49],
        vocab[:50],
        vocab[:45] + vocab[:15],
        vocab[:44] + vocab[:15],
    ]
    rows = [
        *EDGE_CASE_TEXTS,
        *((50 + i, " ".join(tokens)) for i, tokens in enumerate(boundary_cases)),
    ]
    rows += [
        (100 + i, "".join(rng.choices(alphabet, k=rng.randrange(400))))
        for i in range(500)
    ]
    docs = documents(rows)
    empty_labels = frame(LABELS_SCHEMA, [])
    actual = apply_quality_rules(
        docs, train_quality_regression(docs, empty_labels)
    ).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    )
    assert all(row.probability == 0.5 and row.kept != row.base_failed for row in actual)
    assert {row.doc_id for row in actual if row.kept} & {50, 51, 52, 53} == {51, 52}
    assert {
        row.score
        for row in train_subword_classifier(docs, empty_labels).score(docs).collect()
    } == {0.5}


def test_empty_input_returns_no_rows(documents, frame):
    docs = documents([])
    labels = frame(LABELS_SCHEMA, [(1, 1)])
    assert train_subword_classifier(docs, labels).score(docs).collect() == []
    assert (
        apply_quality_rules(docs, train_quality_regression(docs, labels)).collect()
        == []
    )
