import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayrisk.llm.__main__ import main
from stayrisk.llm.permutation import permute
from stayrisk.llm.training_shards import (
    read_sequences,
    verify_shards,
    write_training_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_packing import reference_token_ids


def test_permutation_is_bijective_key_dependent_and_uncorrelated(frame):
    sizes_df = frame(
        "size long, key int",
        [(size, key) for size in [*range(1, 70), 9803] for key in (1, 2)],
    )
    indices_df = sizes_df.selectExpr("*", "explode(sequence(0, size - 1)) AS i")
    permutations = defaultdict(list)
    for size, key, _, slot in sorted(
        indices_df.select(
            "*", permute(F.col("i"), F.col("size"), F.col("key"))
        ).collect()
    ):
        permutations[size, key].append(slot)
    assert all(
        sorted(slots) == list(range(size)) for (size, _), slots in permutations.items()
    )
    series = [
        range(9803),
        permutations[9803, 1],
        permutations[9803, 2],
        np.roll(permutations[9803, 1], 1),
    ]
    assert np.abs(np.corrcoef(series) - np.eye(4)).max() < 0.04


def test_shards_contain_each_token_once_and_reads_are_resumable(
    documents, tokenizer_path, tmp_path
):
    def write_and_read(dir_name: str, key: int):
        output_dir = str(tmp_path / dir_name)
        index_df = write_training_shards(
            documents(EDGE_CASE_TEXTS),
            output_dir,
            tokenizer_path,
            100,
            shard_sequences=32,
            key=key,
        )
        return sorted(index_df.collect()), [
            token_ids.tolist() for token_ids in read_sequences(output_dir)
        ]

    index, sequences = write_and_read("first", key=1)
    token_stream = [
        (doc_id, token_id)
        for doc_id, token_ids in reference_token_ids(tokenizer_path, EDGE_CASE_TEXTS)
        for token_id in token_ids
    ]
    assert (
        [row.slot for row in index]
        == sorted(row.sequence_id for row in index)
        == list(range(len(sequences)))
    )
    assert sum(row.n_tokens for row in index) == len(token_stream)
    for row, token_ids in zip(index, sequences, strict=True):
        doc_ids, expected = zip(
            *token_stream[100 * row.sequence_id : 100 * (row.sequence_id + 1)],
            strict=True,
        )
        assert token_ids == [*expected, *[0] * (100 - row.n_tokens)] and set(
            row.doc_ids
        ) == set(doc_ids)
        shard_bytes = (tmp_path / "first" / f"shard-{row.shard:08d}.bin").read_bytes()
        assert (
            zlib.crc32(shard_bytes[row.byte_offset : row.byte_offset + 200])
            == row.ids_crc32
        )

    for slot in (32, 77, len(sequences), len(sequences) + 100):
        assert [
            token_ids.tolist()
            for token_ids in read_sequences(str(tmp_path / "first"), slot)
        ] == sequences[slot:]
    for rank, world_size in ((0, 3), (2, 3), (5, 70)):
        rank_sequences = read_sequences(str(tmp_path / "first"), 77, rank, world_size)
        assert [token_ids.tolist() for token_ids in rank_sequences] == sequences[
            77 + rank :: world_size
        ]
    assert write_and_read("again", key=1) == (index, sequences)
    _, reordered = write_and_read("other key", key=2)
    assert reordered != sequences and sorted(reordered) == sorted(sequences)
    with pytest.raises(FileExistsError):
        write_and_read("first", key=1)


def test_empty_input_writes_no_shards(spark, documents, tokenizer_path, tmp_path):
    assert (
        write_training_shards(documents([]), str(tmp_path), tokenizer_path).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
    assert verify_shards(spark, str(tmp_path)).collect() == []


def test_corrupt_shards_fail_verification_and_truncated_reads_raise(
    spark, documents, tokenizer_path, tmp_path
):
    write_training_shards(
        documents([(1, generate_text(1, 2000))]),
        str(tmp_path),
        tokenizer_path,
        50,
        shard_sequences=8,
    )
    assert main(["verify-shards", str(tmp_path)]) == 0

    # Simulate corruption: truncation at a record boundary, a flipped bit, a trailing byte and a missing file.
    truncated, flipped, extended, missing, *_ = sorted(tmp_path.glob("shard-*.bin"))
    truncated.write_bytes(truncated.read_bytes()[:500])
    flipped.write_bytes(bytes([flipped.read_bytes()[0] ^ 1]) + flipped.read_bytes()[1:])
    extended.write_bytes(extended.read_bytes() + b"\0")
    missing.unlink()
    failed_df = (
        verify_shards(spark, str(tmp_path))
        .where("NOT passed")
        .select("shard", "damaged")
    )
    assert dict(failed_df.collect()) == {0: 3, 1: 1, 2: 0, 3: 8}
    assert main(["verify-shards", str(tmp_path)]) == 1
    with pytest.raises(EOFError, match="slot 5"):
        list(read_sequences(str(tmp_path)))
