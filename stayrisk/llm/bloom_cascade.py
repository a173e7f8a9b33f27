"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives from the universe,
the third stores the second level's false positives among the members, and so on until a level has none
(Larisch et al., "CRLite", 2017). Size is linear in the member count and only logarithmic in the universe size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import Batches, splitmix64
from stayrisk.llm.corpus import materialize

_LATER_ERROR_RATE = 1 / 32


def _bit_positions(
    keys: Sequence[str], seed: int, probes: int, num_bits: int
) -> Iterator[np.ndarray]:
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(key, seed) for key in keys), np.uint64, len(keys)
    )
    return (
        (splitmix64(hashes + probe) % num_bits).astype(np.int64)
        for probe in range(probes)
    )


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level: a bitmap of 64-bit ``words`` in which each key sets ``probes`` bits."""

    words: np.ndarray
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_words: int, probes: int, seed: int
    ) -> "BloomFilter":
        """Build the filter on the executors, collecting only the final bitmap of ``num_words`` words."""

        def set_bits(batches: Batches) -> Batches:
            for batch in batches:
                for positions in _bit_positions(
                    batch["key"].to_pylist(), seed, probes, 64 * num_words
                ):
                    yield pa.record_batch(
                        {"word": positions >> 6, "bits": 1 << (positions & 63)}
                    )

        nonzero = (
            keys.mapInArrow(set_bits, "word long, bits long")
            .groupBy("word")
            .agg(F.bit_or("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero[0].to_numpy()] = nonzero[1].to_numpy()
        return cls(words, probes, seed)

    def passes(self, keys: Sequence[str]) -> np.ndarray:
        matches = np.ones(len(keys), bool)
        for positions in _bit_positions(
            keys, self.seed, self.probes, 64 * len(self.words)
        ):
            matches &= (self.words[positions >> 6] >> (positions & 63)) & 1 == 1
        return matches


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that alternately store member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A key is a member if it matches an odd number of levels before its first miss."""
        encoded = keys.dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False)
        is_member = np.zeros(len(distinct_keys), bool)
        candidates = np.arange(len(distinct_keys))
        for level in self.levels:
            candidates = candidates[level.passes(distinct_keys[candidates])]
            is_member[candidates] ^= True
        return is_member[encoded.indices.to_numpy()]

    def members(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` is a member of the cascade."""

        def filter_members(batches: Batches) -> Batches:
            return (batch.filter(self.contains(batch["key"])) for batch in batches)

        return keys.mapInArrow(filter_members, keys.schema)


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    first_error_rate: float | None = None,
    max_bytes: int = 2**28,
) -> BloomCascade:
    """Encode which ``key`` values in ``universe`` are in ``members``. Nulls and duplicates are ignored.

    By default the first level yields about as many false positives as there are members, so only that many
    distinct universe keys are shuffled. Raises ``ValueError`` if the cascade exceeds ``max_bytes``, since every
    task gets a copy. Results may be incorrect for keys outside the universe.
    """
    included = materialize(members.select("key").dropna().distinct())
    candidates = universe.select("key").dropna()
    levels = []
    while num_keys := included.count():
        if levels:
            error_rate = _LATER_ERROR_RATE
        else:
            error_rate = first_error_rate or num_keys / (
                math.sqrt(2) * max(candidates.count(), 2 * num_keys)
            )
        probes = max(1, math.ceil(-math.log2(error_rate)))
        num_words = math.ceil(num_keys * probes / math.log(2) / 64)
        if 8 * num_words + sum(level.words.nbytes for level in levels) > max_bytes:
            raise ValueError(f"the cascade needs more than max_bytes={max_bytes}")
        levels.append(BloomFilter.of(included, num_words, probes, seed=len(levels)))
        false_positives = BloomCascade((levels[-1],)).members(candidates)
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                included, "key", "left_anti"
            )
        included, candidates = materialize(false_positives), included
    return BloomCascade(tuple(levels))
