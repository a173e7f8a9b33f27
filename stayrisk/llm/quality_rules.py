"""Filter documents using fixed thresholds on word statistics and a calibrated logistic regression score."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import (
    Batches,
    Words,
    run_ids,
    run_sums,
    sigmoid,
    split_text_batches,
)
from stayrisk.llm.corpus import document_id, text_or_empty
from stayrisk.llm.ngram_features import (
    Example,
    NgramHasher,
    SgdStep,
    generate_sgd_steps,
    fit_on_sample,
    labelled_sample,
)
from stayrisk.sources.folders import Folder

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityRegression:
    """A logistic regression whose log-odds of good quality are ``bias`` plus the mean of a text's n-gram ``weights``."""

    hasher: NgramHasher
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.hasher.means(texts, self.weights) + self.bias)

    def save(self, folder: Folder) -> None:
        self.hasher.save(folder)
        folder.write_arrays(
            "regression", weights=self.weights, bias=np.array(self.bias)
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        arrays = folder.read_arrays("regression")
        return cls(NgramHasher.load(folder), arrays["weights"], float(arrays["bias"]))


def train_quality_regression(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 2**27,
    epochs: int = 4,
    learning_rate: float = 1.0,
    hasher: NgramHasher | None = None,
    seed: int = 0,
) -> QualityRegression:
    """Train a logistic regression on the documents labelled 0 or 1 in ``labels`` (``doc_id, label``).

    Training uses a random sample from :func:`labelled_sample`, capped at ``max_examples`` untruncated texts and
    ``max_bytes`` of features. With no training examples, every probability is 0.5. Weights are averaged across
    cross-validation folds and calibrated with Platt scaling on the out-of-fold margins.
    """
    hasher = hasher or NgramHasher()

    def fit(examples: list[Example]) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(seed)
        weights = np.zeros(hasher.buckets)
        margins = np.zeros(len(examples))
        for fold in range(_CALIBRATION_FOLDS):
            train_set = [
                example
                for i, example in enumerate(examples)
                if i % _CALIBRATION_FOLDS != fold
            ]
            fold_weights = _run_sgd(
                generate_sgd_steps(
                    train_set, hasher.buckets, epochs, learning_rate, rng
                ),
                hasher.buckets,
            )
            holdout = slice(fold, None, _CALIBRATION_FOLDS)
            margins[holdout] = [
                fold_weights[example.buckets] @ example.shares
                for example in examples[holdout]
            ]
            weights += fold_weights / _CALIBRATION_FOLDS
        slope, bias = fit_platt_scaling(
            margins, np.array([example.label for example in examples], bool)
        )
        return slope * weights, np.array([bias])

    weights, (bias,) = fit_on_sample(
        labelled_sample(docs, labels, hasher, max_examples, max_bytes, seed), fit
    )
    return QualityRegression(hasher, weights, float(bias))


def apply_quality_rules(
    docs: DataFrame,
    model: QualityRegression,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS`` and ``base_failed, kept, probability`` per row, in one shuffle-free pass.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated word
    trigram. ``base_failed`` flags texts with too few words or too many repeated words. ``kept`` requires passing both
    rules and reaching ``min_probability``. Values equal to a threshold pass.

    Texts are not truncated. Null and empty texts have zero counts and fail. Duplicate rows and null ids are preserved.
    """

    def compute_metrics(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 2**20):
            columns = [
                batch["doc_id"],
                *_compute_text_statistics(batch["text"]),
                model.probabilities(batch["text"]),
            ]
            yield pa.record_batch(columns, ["doc_id", *STATISTICS, "probability"])

    schema = (
        ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
        + ", probability double"
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    is_kept = ~base_failed & (F.col("probability") >= min_probability)
    return (
        docs.select(document_id(), text_or_empty())
        .mapInArrow(compute_metrics, schema)
        .select(
            "doc_id",
            *STATISTICS,
            base_failed.alias("base_failed"),
            is_kept.alias("kept"),
            "probability",
        )
    )


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept mapping margins to log-odds, using damped Newton steps on Platt's smoothed labels."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design, params = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    for _ in range(30):
        probs = sigmoid(design @ params)
        hessian = (design.T * (probs * (1 - probs))) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        params = min((params + step / 2**halvings for halvings in range(10)), key=loss)
    return float(params[0]), float(params[1])


def _run_sgd(steps: Iterable[SgdStep], n_buckets: int) -> np.ndarray:
    """Fit logistic regression weights with SGD. Feature values sum to one, so the weights absorb the intercept."""
    weights = np.zeros(n_buckets)
    for example, learning_rate, direction in steps:
        coefs = weights.take(example.buckets)
        weights.put(
            example.buckets,
            coefs
            - learning_rate
            * (sigmoid(coefs @ example.shares) - example.label)
            * direction,
        )
    return weights


def _compute_text_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    return [
        words.lengths,
        run_sums(pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.lengths),
        pc.count_substring_regex(texts, _SYMBOL_PATTERN).to_numpy().astype(np.int64),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_ids = pc.list_parent_indices(lines_per_text).to_numpy()
    is_duplicate = pd.Index(
        text_ids * len(lines) + lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return np.bincount(text_ids[has_word & is_duplicate], minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids = run_ids(words.lengths)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids, _ = pd.factorize(
        (text_ids[starts] * vocab_size + words.ids[starts]) * vocab_size
        + words.ids[starts + 1]
    )
    repeated_starts = starts[
        pd.Index(bigram_ids * vocab_size + words.ids[starts + 2]).duplicated(keep=False)
    ]
    is_covered = np.zeros(len(text_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return run_sums(is_covered, words.lengths)
