"""Link 64-bit fingerprints within a Hamming distance by intersecting their half-radius Hamming balls.

Two fingerprints are at most ``r`` bits apart only if some variant lies within ``r / 2`` (rounded up) of both.
Each fingerprint is therefore expanded to all variants in that ball (2,081 for ``r = 4``) and matched on variant.

Variants are partitioned by their leading bits, the *bucket*. A fingerprint is shuffled once per bucket and expanded
into that bucket's variants afterwards, which makes the shuffle about 25 times smaller. Skewed buckets are instead
expanded before the shuffle and split into slices by variant hash. The number of fingerprints sharing a variant
cannot exceed the size of a ball, so group sizes are bounded.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import (
    Batches,
    slice_by_weight,
    from_binary,
    splitmix64,
    concat_ranges,
    run_starts,
    run_sums,
    to_binary,
)
from stayrisk.llm.components import EDGE_SCHEMA, to_star_edges
from stayrisk.llm.corpus import materialize
from stayrisk.operators.joins import salted_lookup
from stayrisk.runtime import get_partition_count

MAX_DISTANCE = 6

_FINGERPRINTS_PER_BUCKET = 256
_MAX_BROADCAST_BUCKETS = 1_000_000
_WHOLE_BUCKET = -1


class _HammingBall:
    """The XOR masks (``flips``) that define a Hamming ball, and the executor-side steps that use them.

    An expanded variant is encoded as a 64-bit *code*: its bits after the bucket prefix, followed by its mask index.
    Masks are ordered by popcount, so sorting the codes puts each variant's nearest fingerprint first.
    """

    def __init__(self, max_distance: int, num_fingerprints: int) -> None:
        bit_combinations = (
            bits
            for size in range(math.ceil(max_distance / 2) + 1)
            for bits in combinations(range(64), size)
        )
        self.max_distance = max_distance
        self.flips = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        self.bucket_bits = max(
            len(self.flips), num_fingerprints // _FINGERPRINTS_PER_BUCKET
        ).bit_length()
        self.tail_bits = 64 - self.bucket_bits
        self.by_bucket = np.argsort(self.flips >> self.tail_bits, kind="stable")
        self.bucket_flips, self.sizes = np.unique(
            self.flips >> self.tail_bits, return_counts=True
        )
        self.starts = run_starts(self.sizes)

    def address(self, batches: Batches) -> Batches:
        """Yield one row per batch and bucket, containing the fingerprints that have variants in that bucket."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            target_buckets = (
                (fingerprints >> self.tail_bits)[:, None] ^ self.bucket_flips
            ).ravel()
            row_indices, flip_indices = np.divmod(
                np.argsort(target_buckets), len(self.bucket_flips)
            )
            buckets, lengths = np.unique(target_buckets, return_counts=True)
            yield pa.record_batch(
                {
                    "bucket": buckets.view(np.int64),
                    "variants": run_sums(self.sizes[flip_indices], lengths),
                    "content": to_binary(fingerprints[row_indices], lengths),
                }
            )

    def split_crowded(self, batches: Batches) -> Batches:
        """Expand skewed buckets into codes and hash-partition them into slices. Other buckets pass through."""
        for batch in batches:
            unsplit = batch.filter(pc.is_null(batch["slices"])).select(
                ["bucket", "content"]
            )
            yield unsplit.append_column(
                "slice", pa.array(np.full(unsplit.num_rows, _WHOLE_BUCKET))
            )
            for row in batch.drop_null().to_pylist():
                for codes in self._codes(
                    row["bucket"], np.frombuffer(row["content"], np.uint64)
                ):
                    slice_ids = (
                        splitmix64(codes >> self.bucket_bits) % row["slices"]
                    ).view(np.int64)
                    slices, lengths = np.unique(slice_ids, return_counts=True)
                    yield pa.record_batch(
                        {
                            "bucket": np.full(len(slices), row["bucket"]),
                            "content": to_binary(codes[np.argsort(slice_ids)], lengths),
                            "slice": slices,
                        }
                    )

    def meet(self, group: pa.Table) -> pa.Table:
        """Pair fingerprints sharing a variant with the one nearest to it, verify distances, and drop redundant edges."""
        bucket, (codes, _) = group["bucket"][0].as_py(), from_binary(
            group["content"], np.uint64
        )
        if group["slice"][0].as_py() == _WHOLE_BUCKET:
            codes = np.concatenate(list(self._codes(bucket, codes)))
        codes = np.sort(codes)
        suffixes = codes >> self.bucket_bits
        duplicate_indices = np.flatnonzero(suffixes[1:] == suffixes[:-1]) + 1
        nearest_indices = np.searchsorted(suffixes, suffixes[duplicate_indices])
        left = self._senders(bucket, codes[duplicate_indices])
        right = self._senders(bucket, codes[nearest_indices])
        is_match = np.bitwise_count(left ^ right) <= self.max_distance
        return pa.table(
            list(
                to_star_edges(
                    left[is_match].view(np.int64), right[is_match].view(np.int64)
                )
            ),
            ["node", "parent"],
        )

    def _codes(self, bucket: int, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        prefix_indices = np.searchsorted(
            self.bucket_flips, (fingerprints >> self.tail_bits) ^ bucket
        )
        starts = self.starts[prefix_indices]
        sizes = self.sizes[prefix_indices]
        for chunk in slice_by_weight(sizes, 2**19):
            flip_indices = self.by_bucket[concat_ranges(starts[chunk], sizes[chunk])]
            variants = (
                np.repeat(fingerprints[chunk], sizes[chunk]) ^ self.flips[flip_indices]
            )
            yield (variants << self.bucket_bits) | flip_indices.view(np.uint64)

    def _senders(self, bucket: int, codes: np.ndarray) -> np.ndarray:
        variants = (codes >> self.bucket_bits) | (bucket << self.tail_bits)
        return variants ^ self.flips[codes & (2**self.bucket_bits - 1)]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, variants_per_group: int = 2**21
) -> DataFrame:
    """Return edges (``node, parent``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and hold distinct ``fingerprint`` values. A bucket with more than
    ``variants_per_group`` variants is split into slices of about that size; this does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    num_fingerprints = fingerprints.count()
    ball = _HammingBall(max_distance, num_fingerprints)
    bucketed = fingerprints.select("fingerprint").mapInArrow(
        ball.address, "bucket long, variants long, content binary"
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.sum("variants") / variants_per_group).alias("slices")
    )
    skewed_buckets = materialize(slice_counts.where("slices > 1"))
    if skewed_buckets.count() <= _MAX_BROADCAST_BUCKETS:
        with_slice_counts = bucketed.join(F.broadcast(skewed_buckets), "bucket", "left")
    else:
        with_slice_counts = salted_lookup(
            materialize(bucketed), skewed_buckets, "bucket", "content"
        )
    sliced = with_slice_counts.mapInArrow(
        ball.split_crowded, "bucket long, content binary, slice long"
    )
    num_partitions = max(
        get_partition_count(fingerprints.sparkSession),
        num_fingerprints * len(ball.flips) // 2**28,
    )
    groups = sliced.repartition(num_partitions, "bucket", "slice").groupBy(
        "bucket", "slice"
    )
    return groups.applyInArrow(lambda group: ball.meet(group), EDGE_SCHEMA)
