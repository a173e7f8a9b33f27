"""A quality classifier on learned subword embeddings (based on Joulin et al., "Bag of Tricks", 2016).

Word and character n-grams are hashed into buckets, each with its own embedding. A text is represented by the mean of
its n-gram embeddings, and a softmax layer maps that mean to the probabilities of labels 0 and 1.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import sigmoid, split_text_batches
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


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary text classifier. ``embeddings`` has one row per bucket; ``output`` and ``bias`` have one per label."""

    hasher: NgramHasher
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self) -> Column:
        """Return the probability of label 1 for the full ``text``. Null text is scored as an empty string."""
        # Mean pooling and the output layer are linear, so tasks only need each bucket's effect on the logit difference.
        hasher = self.hasher
        logit_diffs = self.embeddings @ (self.output[1] - self.output[0])
        bias = float(self.bias[1] - self.bias[0])

        @F.arrow_udf("double")
        def predict_quality(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in split_text_batches(
                (pa.record_batch({"text": texts}) for texts in text_batches), 2**20
            ):
                yield pa.array(sigmoid(hasher.means(batch["text"], logit_diffs) + bias))

        return predict_quality(text_or_empty())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for every row, including duplicates and null ids, without a shuffle."""
        return docs.select(document_id(), self.probability().alias("score"))

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.where(self.probability() >= threshold)

    def save(self, folder: Folder) -> None:
        self.hasher.save(folder)
        folder.write_arrays(
            "classifier", embeddings=self.embeddings, output=self.output, bias=self.bias
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(NgramHasher.load(folder), **folder.read_arrays("classifier"))


def train_subword_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 2**27,
    dimensions: int = 16,
    epochs: int = 4,
    learning_rate: float = 0.2,
    hasher: NgramHasher | None = None,
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id, label``).

    Training uses a random sample from :func:`labelled_sample`, capped at ``max_examples`` untruncated texts and
    ``max_bytes`` of features. With no training examples, every text scores 0.5.
    """
    hasher = hasher or NgramHasher()

    def fit(examples: list[Example]) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((hasher.buckets, dimensions), np.float32)
        bias = np.zeros(2, np.float32)
        output = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
        _run_sgd(
            generate_sgd_steps(examples, hasher.buckets, epochs, learning_rate, rng),
            embeddings,
            output,
            bias,
        )
        return embeddings, output, bias

    embeddings, output, bias = fit_on_sample(
        labelled_sample(docs, labels, hasher, max_examples, max_bytes, seed), fit
    )
    return SubwordClassifier(
        hasher, embeddings.reshape(-1, dimensions), output.reshape(-1, dimensions), bias
    )


def _run_sgd(
    steps: Iterable[SgdStep],
    embeddings: np.ndarray,
    output: np.ndarray,
    bias: np.ndarray,
) -> None:
    """Minimize cross-entropy loss with stochastic gradient descent, updating the parameters in place."""
    for example, learning_rate, direction in steps:
        vectors = embeddings.take(example.buckets, axis=0)
        hidden = example.shares @ vectors
        logits = output @ hidden + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[example.label] -= 1
        embeddings[example.buckets] = vectors - np.outer(
            learning_rate * direction, error @ output
        )
        output -= learning_rate * np.outer(error, hidden)
        bias -= learning_rate * error
