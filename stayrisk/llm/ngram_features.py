"""Hashed word and character n-gram features, and labelled training samples for the quality models."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import (
    Batches,
    Words,
    splitmix64,
    run_ids,
    run_starts,
    run_sums,
    run_windows,
    split_text_batches,
    to_binary,
)
from stayrisk.llm.corpus import document_id, materialize, text_or_empty
from stayrisk.operators.ordering import first_per_key
from stayrisk.runtime import collect_bounded, create_small_dataframe
from stayrisk.sources.folders import Folder

_CHAR_HASH_PRIME = np.uint32(0x01000193)
_CHAR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DOUBLED_WORD = 1
_MIN_STEPS = 10_000
_BYTES_PER_FEATURE = 8
_WINDOW = 2**19
_PIECES_PER_TALLY = 8


class _Ngrams(NamedTuple):
    """N-grams of one type: their hash ``buckets``, the count per text (``lengths``) and their weight (``times``)."""

    buckets: np.ndarray
    lengths: np.ndarray
    times: int


@dataclass(frozen=True)
class NgramHasher:
    """Hashes words, word bigrams and character n-grams of ``char_sizes`` into ``2 ** bits`` buckets, preserving case.

    Words and bigrams are weighted by ``word_weight`` so the far more numerous character n-grams do not dominate.
    Long texts are hashed in windows to bound memory, without losing n-grams at window boundaries.
    """

    bits: int = 18
    char_sizes: tuple[int, ...] = (1, 2, 3)
    word_weight: int = 8

    @property
    def buckets(self) -> int:
        return 2**self.bits

    def save(self, folder: Folder) -> None:
        folder.write_json("hasher", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        config = folder.read_json("hasher")
        return cls(config["bits"], tuple(config["char_sizes"]), config["word_weight"])

    def means(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the mean of ``weights`` over each text's n-gram buckets."""
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts), np.int64)
        for buckets, lengths, ngram_weight in self._ngrams(texts):
            sums += ngram_weight * run_sums(weights.take(buckets), lengths)
            counts += ngram_weight * lengths
        return sums / counts

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct buckets, their relative frequencies, and the number of buckets per text."""
        keys, counts = np.zeros(0, np.int64), np.zeros(0)
        for chunks in batched(self._ngrams(texts), _PIECES_PER_TALLY):
            new_keys = (
                run_ids(chunk.lengths) << self.bits | chunk.buckets for chunk in chunks
            )
            ngram_weights = (
                np.full(len(chunk.buckets), chunk.times) for chunk in chunks
            )
            key_indices, keys = pd.factorize(
                np.concatenate([keys, *new_keys]), sort=True
            )
            counts = np.bincount(key_indices, np.concatenate([counts, *ngram_weights]))
        text_indices, buckets = np.divmod(keys, self.buckets)
        return (
            buckets,
            counts / np.bincount(text_indices, counts)[text_indices],
            np.bincount(text_indices),
        )

    def _ngrams(self, texts: pa.Array) -> Iterator[_Ngrams]:
        yield from self._word_ngrams(Words.of(texts))
        yield from self._character_ngrams(texts)

    def _word_ngrams(self, words: Words) -> Iterator[_Ngrams]:
        """Hash unigrams and bigrams. Repeated-word bigrams share a bucket, so repetition generalizes to unseen words."""
        # Each text's first word is preceded by an out-of-vocabulary sentinel whose hash is zero.
        vocab_hashes = np.append(words.hashes(), np.uint64(0))
        previous_ids = np.roll(words.ids, 1)
        previous_ids[run_starts(words.lengths)[words.lengths > 0]] = len(
            words.vocabulary
        )
        for start, stop, lengths in run_windows(words.lengths, _WINDOW):
            previous = vocab_hashes[previous_ids[start:stop]]
            current = vocab_hashes[words.ids[start:stop]]
            bigrams = splitmix64(
                np.where(previous == current, _DOUBLED_WORD, 3 * previous + current)
            )
            for hashes in (current, bigrams):
                yield _Ngrams(
                    (hashes >> (64 - self.bits)).view(np.int64),
                    lengths,
                    self.word_weight,
                )

    def _character_ngrams(self, texts: pa.Array) -> Iterator[_Ngrams]:
        """Hash character n-grams. Space padding stops them from spanning texts and gives empty texts n-grams too."""
        padding = " " * max(self.char_sizes)
        joined = padding.join(["", *texts.to_pylist(), ""])
        for start, stop, lengths in run_windows(
            pc.utf8_length(texts).to_numpy() + len(padding), _WINDOW
        ):
            code_points = np.frombuffer(
                joined[start : stop + len(padding)].encode("utf-32-le"), "<u4"
            )
            hashes = np.ones(stop - start, np.uint32)
            for size in range(1, len(padding) + 1):
                hashes = (
                    hashes * _CHAR_HASH_PRIME + code_points[size - 1 :][: len(hashes)]
                )
                if size in self.char_sizes:
                    yield _Ngrams(
                        hashes * _CHAR_HASH_MULTIPLIER >> (32 - self.bits), lengths, 1
                    )


class Example(NamedTuple):
    """A labelled text as a sparse feature vector: distinct n-gram buckets and their relative frequencies."""

    buckets: np.ndarray
    shares: np.ndarray
    label: int

    @classmethod
    def of(cls, row: pa.StructScalar) -> "Example":
        buckets = row["buckets"].as_buffer()
        frequencies = row["shares"].as_buffer()
        return cls(
            np.frombuffer(buckets, np.int32),
            np.frombuffer(frequencies, np.float32),
            row["label"].as_py(),
        )


class SgdStep(NamedTuple):
    """One SGD step. Adding ``direction`` to the example's bucket weights increases its mean weight by one."""

    example: Example
    rate: float
    direction: np.ndarray


def generate_sgd_steps(
    examples: Sequence[Example],
    num_buckets: int,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> Iterator[SgdStep]:
    """Yield SGD steps, reshuffling each epoch and decaying the learning rate to zero. Small samples get more epochs.

    Each bucket's update is scaled by its squared correlation with the label. Otherwise the model tends to overfit
    individual texts instead of learning the n-grams common to low-quality texts.
    """
    if not examples:
        return
    cross_products = np.zeros(num_buckets)
    sum_squares = np.full(num_buckets, 1e-30)
    base_rate = np.mean([example.label for example in examples])
    for example in examples:
        cross_products[example.buckets] += example.shares * (example.label - base_rate)
        sum_squares[example.buckets] += example.shares**2
    relevance = (cross_products**2 / sum_squares + 1e-6).astype(np.float32)

    epochs = max(epochs, _MIN_STEPS // len(examples))
    for epoch in range(epochs):
        for step, idx in enumerate(
            rng.permutation(len(examples)), epoch * len(examples)
        ):
            example, rate = examples[idx], learning_rate * (
                1 - step / (epochs * len(examples))
            )
            direction = example.shares * relevance.take(example.buckets)
            yield SgdStep(example, rate, direction / (direction @ example.shares))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher,
    max_examples: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Return full-text features for a random sample of documents labelled 0 or 1 in ``labels`` (``doc_id, label``).

    The sample is capped at ``max_examples`` texts and ``max_bytes`` of features. Null ids, other label values and
    ids with conflicting labels are ignored. Each id is sampled at most once.
    """
    mean_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy(document_id())
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = mean_labels.where("label IN (0, 1)").join(
        docs.select(document_id()), "doc_id", "left_semi"
    )
    with_sort_key = valid_labels.select(
        F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
        "doc_id",
        F.col("label").cast("int"),
    )
    sampled = create_small_dataframe(
        docs.sparkSession,
        with_sort_key.orderBy("lot").take(max_examples),
        "lot long, doc_id long, label int",
    )
    texts = docs.select(document_id(), text_or_empty()).join(
        F.broadcast(sampled), "doc_id"
    )

    def extract_features(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 2**19):
            buckets, frequencies, lengths = hasher.shares(batch["text"])
            yield pa.record_batch(
                {
                    "lot": batch["lot"],
                    "label": batch["label"],
                    "buckets": to_binary(buckets.astype(np.int32), lengths),
                    "shares": to_binary(frequencies.astype(np.float32), lengths),
                    "size": lengths,
                }
            )

    schema = "lot long, label int, buckets binary, shares binary, size long"
    examples = materialize(
        first_per_key(texts, ["lot"], ["text"]).mapInArrow(extract_features, schema)
    )
    total_bytes = 0
    for sort_key, num_features in sorted(
        collect_bounded(examples.select("lot", "size"), max_examples, "examples")
    ):
        if (total_bytes := total_bytes + _BYTES_PER_FEATURE * num_features) > max_bytes:
            return examples.where(F.col("lot") < sort_key)
    return examples


def fit_on_sample(
    sample: DataFrame, fit: Callable[[list[Example]], Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Run ``fit`` on a :func:`labelled_sample` in a single task, and collect only the flattened model parameters."""

    def fit_partition(batches: Batches) -> Batches:
        rows = sorted(
            (row for batch in batches for row in batch.to_struct_array()),
            key=lambda row: row["lot"].as_py(),
        )
        for parameters in fit([Example.of(row) for row in rows]):
            yield pa.record_batch(
                {"parameters": [np.asarray(parameters, np.float32).tobytes()]}
            )

    parameter_rows = (
        sample.coalesce(1).mapInArrow(fit_partition, "parameters binary").collect()
    )
    return [np.frombuffer(row.parameters, np.float32) for row in parameter_rows]
