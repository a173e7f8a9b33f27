"""Bin-pack documents into training sequences, splitting only documents that exceed the capacity.

Chunks longer than a third of the capacity are considered large. A sequence holds at most two, so they are paired by
greedy matching. The remaining chunks are then packed using best-fit decreasing.
"""

import math
from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.corpus import materialize
from stayrisk.llm.tokens import tokenize


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int = 0
) -> DataFrame:
    """Return token chunks (``doc_id, piece, start, length, ids``), splitting only documents longer than ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields one chunk with only the EOS token.
    Every row is a separate document, including duplicates and rows with null ids. Other columns are ignored.
    """
    return tokenize(docs, tokenizer_path, capacity, eos_token_id).drop("tokens_before")


def pack_chunks(
    chunks: DataFrame, capacity: int, group_pieces: int = 2**15
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to every row so that ``length`` sums to at most ``capacity`` per sequence.

    Chunks are hash-partitioned into groups of about ``group_pieces`` and packed in parallel using only their lengths.
    Compared with global packing, this costs about one extra sequence per group. Offsets are contiguous, and chunks of
    equal length are placed in input order. A null length counts as zero; a length over the capacity raises an error.
    Other columns are preserved regardless of name, and empty input produces empty output.
    """
    indexed_chunks = materialize(
        chunks.select(
            F.monotonically_increasing_id().alias("item"),
            F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
            F.struct(
                *(
                    chunks[f"`{name}`"]
                    for name in chunks.drop("sequence_id", "offset").columns
                )
            ).alias("row"),
        )
    )
    num_chunks, max_length = indexed_chunks.agg(F.count("*"), F.max("length")).first()
    if num_chunks and max_length > capacity:
        raise ValueError(
            f"a piece of length {max_length} exceeds the capacity of {capacity}"
        )
    num_groups = max(1, math.ceil(num_chunks / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        sequences, offsets = np.array(
            place(group["length"].to_pylist(), capacity), np.int64
        ).T
        sequence_ids = sequences * num_groups + group["group"][0].as_py()
        return pa.table(
            {
                "item": group["item"],
                "sequence_id": sequence_ids,
                "offset": offsets.copy(),
            }
        )

    lengths = indexed_chunks.select(
        "item", "length", F.pmod(F.xxhash64("item"), F.lit(num_groups)).alias("group")
    )
    assignments = lengths.groupBy("group").applyInArrow(
        pack_group, "item long, sequence_id long, offset long"
    )
    return indexed_chunks.join(assignments, "item").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``sequence_id, doc_ids, offsets, ids``, keeping boundaries for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def place(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Return the ``(sequence, offset)`` assigned to each chunk. ``lengths`` must be sorted in descending order."""
    num_large = sum(3 * length > capacity for length in lengths)
    assignments = [(0, 0)] * len(lengths)
    sequence_lengths = []

    def assign_item(item: int, sequence: int) -> None:
        if sequence == len(sequence_lengths):
            sequence_lengths.append(0)
        assignments[item] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += lengths[item]

    unmatched = list(reversed(range(num_large)))
    while unmatched:
        assign_item(unmatched.pop(), len(sequence_lengths))
        if num_candidates := bisect_right(
            unmatched, capacity - sequence_lengths[-1], key=lengths.__getitem__
        ):
            assign_item(unmatched.pop(num_candidates - 1), len(sequence_lengths) - 1)

    free_space = sorted(
        (capacity - used, sequence) for sequence, used in enumerate(sequence_lengths)
    )
    for item in range(num_large, len(lengths)):
        best_fit = bisect_left(free_space, (lengths[item], 0))
        sequence = (
            free_space.pop(best_fit)[1]
            if best_fit < len(free_space)
            else len(sequence_lengths)
        )
        assign_item(item, sequence)
        if sequence_lengths[sequence] < capacity:
            insort(free_space, (capacity - sequence_lengths[sequence], sequence))
    return assignments
