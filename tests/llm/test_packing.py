import math
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayrisk.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    place,
)
from stayrisk.llm.tokens import tokenize, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, to_sorted_tuples


def reference_token_ids(tokenizer_path: str, rows) -> list[tuple[int, list[int]]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]


def count_gapless_sequences(packed_rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(documents, name):
    rng = random.Random(0)
    fragments = [*" \t\n\r\x0b\x0c\x1f\x85  ́'sStΣİé1²😀.", "<|endoftext|>", "the"]
    rows = [
        *EDGE_CASE_TEXTS,
        *(
            (100 + index, "".join(rng.choices(fragments, k=30)))
            for index in range(2000)
        ),
    ]
    rows.append((99, "~ a~ ~~ ~b"))
    tokenized_rows = tokenize(
        documents(rows), get_tokenizer_path(name), max_length=10**9
    ).collect()
    actual = (
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in tokenized_rows
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_token_ids(get_tokenizer_path(name), rows)
    )


def test_large_chunks_pair_with_longest_fitting_chunk_and_small_chunks_use_best_fit():
    lengths = [70, 60, 50, 45, 40, 34, 30, 20, 5]
    assert place(lengths, 100) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 50),
        (1, 60),
        (3, 0),
        (0, 70),
        (3, 34),
        (2, 95),
    ]
    assert place([3, 3, 3, 3], 9) == [(0, 0), (0, 3), (0, 6), (1, 0)]


def test_edge_case_documents_round_trip_through_packed_sequences(
    documents, tokenizer_path
):
    rows = [*EDGE_CASE_TEXTS, (20, "a " * 63), (21, "a " * 64)]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(rows), tokenizer_path, 64), 64, group_pieces=500
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    chunks = packed_df.collect()
    assert count_gapless_sequences(chunks, 64) == len(sequences)
    actual = (
        (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in chunks
    )
    expected = (
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in reference_token_ids(tokenizer_path, rows)
        for start in range(0, len(ids), 64)
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_grouped_packing_sequence_count_is_near_lower_bound(frame):
    lengths = (
        np.random.default_rng(0)
        .lognormal(6, 1, 20_000)
        .clip(1, 2048)
        .astype(int)
        .tolist()
    )
    chunks_df = frame(
        "length long, item string, offset int",
        [(length, "own", -1) for length in [*lengths, None]],
    )
    packed_rows = pack_chunks(chunks_df, 2048, group_pieces=4000).collect()
    assert len(packed_rows) == 20_001 and {row.item for row in packed_rows} == {"own"}
    assert (
        count_gapless_sequences(packed_rows, 2048)
        <= math.ceil(sum(lengths) / 2048) + 10
    )


def test_handles_empty_input_and_rejects_oversized_chunks(
    documents, frame, tokenizer_path
):
    assert (
        pack_chunks(tokenize_and_chunk(documents([]), tokenizer_path, 64), 64).collect()
        == []
    )
    with pytest.raises(ValueError, match="exceeds"):
        pack_chunks(frame("length long", [(65,)]), 64)
