"""Near-duplicate detection using SimHash fingerprints of word shingles."""

import re
from collections.abc import Iterator
from itertools import batched, chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import Batches
from stayrisk.llm.components import connected_components
from stayrisk.llm.corpus import (
    document_id,
    filter_documents,
    materialize,
    text_key,
    text_or_empty,
)
from stayrisk.llm.hamming_balls import link_fingerprints
from stayrisk.operators.joins import salted_lookup

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
# Matches about 64 kB of text, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    """Generate shingles from ``text`` chunk by chunk, since a full word list would take ten times the text's memory."""
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    shifted = (
        islice(stream, i, None)
        for i, stream in enumerate(tee(chain(first_words, words), len(first_words)))
    )
    return map(b" ".join, zip(*shifted, strict=False))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ASCII-lowercased ``text``: a strict per-bit majority vote over XXH64 shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for digests in batched(
        map(xxhash.xxh64_digest, _iter_shingles(text, shingle_words), repeat(_SEED)),
        _SHINGLE_BATCH_SIZE,
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(digests)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept, text_key`` for every row of ``docs``.

    Fingerprints (signed 64-bit integers) are linked when their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest document id in the connected component, and ``kept`` marks that document.
    Fingerprints are deduplicated before the search.

    A text shorter than ``shingle_words`` forms a single shingle; long texts are not truncated. Null and blank texts
    have fingerprint zero, which is linked like any other. Duplicate rows get identical results. A row with a null id
    is kept only if all ids in its component are null, in which case ``component_id`` is null too. Other columns are
    ignored, and empty input produces empty output.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = (
                fingerprint(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.binary())
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(document_id(), text_key(), text_or_empty())
    fingerprinted = materialize(
        texts.mapInArrow(
            compute_fingerprints, "doc_id long, text_key long, fingerprint long"
        )
    )
    doc_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_key")
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
    )
    roots = connected_components(
        link_fingerprints(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    # Components and fingerprints can be heavily skewed, so attach the canonical documents with salted joins.
    components = materialize(
        nodes.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    canonical_by_root = components.groupBy("root").agg(F.min("first").alias("owner"))
    canonical_by_fingerprint = salted_lookup(
        components.drop("first"), canonical_by_root, "root", "fingerprint"
    )
    return salted_lookup(
        fingerprinted, canonical_by_fingerprint, "fingerprint", "doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        F.col("owner.doc_id").alias("component_id"),
        (doc_key == F.col("owner")).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row of ``docs`` per component found by :func:`find_near_duplicates`, preserving all columns."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
