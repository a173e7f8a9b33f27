"""Write token ids to binary shards in the order in which training will read them.

The documents' tokens are concatenated and split into fixed-length sequences. A keyed permutation assigns each
sequence a slot, and each range of slots becomes a file of fixed-stride records. A trainer reads the files
sequentially and needs only the next slot number to resume.
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.llm.arrays import Batches, slice_by_weight, run_starts
from stayrisk.llm.corpus import materialize
from stayrisk.llm.permutation import permute
from stayrisk.llm.tokens import load_tokenizer, tokenize
from stayrisk.runtime import (
    collect_bounded,
    create_small_dataframe,
    get_partition_count,
)
from stayrisk.sources.folders import Folder

_INDEX_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, ids_crc32 long, doc_ids array<long>"
_MAX_INPUT_PARTITIONS = 2**22
_ROW_TOKENS = 2**16
_TASK_BYTES = 2**28


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot. Saved alongside the shards once they are written."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Bytes per sequence."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_shards(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    end_id: int = 0,
) -> DataFrame:
    """Write ``shard-*.bin``, ``index`` and finally ``layout.json`` to the new or empty folder ``output_path``.

    Returns the index, one row per sequence: ``slot, sequence_id, shard, byte_offset, n_tokens, ids_crc32, doc_ids``.
    Ids are little-endian, in 16 bits where the vocabulary allows. Documents are concatenated in input order, so
    the same input and ``key`` give the same bytes. The tokens are shuffled once.

    A null or empty text yields only ``end_id``, which also pads the final incomplete sequence. A long text spans
    multiple sequences. Duplicate rows and null ids are written like any other. Other columns are ignored, and
    empty input produces no shards.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, output_path)
    if folder.names():
        raise FileExistsError(output_path)
    dtype = (
        "<u2"
        if max(end_id, *load_tokenizer(tokenizer_path).get_vocab().values()) < 2**16
        else "<u4"
    )
    token_stream, num_tokens = _assign_token_offsets(
        tokenize(docs, tokenizer_path, _ROW_TOKENS, end_id, dtype)
    )
    layout = ShardLayout(
        num_tokens, sequence_length, shard_sequences, dtype, end_id, key
    )

    shards_per_task = max(
        1,
        min(
            layout.shards // get_partition_count(spark),
            _TASK_BYTES // (layout.stride * shard_sequences),
        ),
    )
    num_partitions = max(1, math.ceil(layout.shards / shards_per_task))
    fragments = _split_into_fragments(token_stream, layout).repartitionById(
        num_partitions, F.expr(f"int(shard div {shards_per_task})")
    )
    index_rows = fragments.sortWithinPartitions("slot", "offset").mapInArrow(
        partial(_write, folder.uri, layout), _INDEX_SCHEMA
    )
    index = folder.write_table(
        "index", index_rows.withColumn("doc_ids", F.array_distinct("doc_ids"))
    )
    folder.write_json("layout", asdict(layout))
    return index


def read_sequences(
    folder: str, first_slot: int = 0, rank: int = 0, ranks: int = 1
) -> Iterator[np.ndarray]:
    """Yield the sequences in ``folder`` (a URI or an absolute path) in training order, starting at ``first_slot``.

    Slots are assigned round-robin to data-parallel readers, each with its own ``rank`` below ``ranks``. The global
    order is independent of the number of readers, so a run can resume with a different world size.
    """
    if first_slot < 0 or not 0 <= rank < ranks:
        raise ValueError(
            "first_slot and rank cannot be negative, and rank must be below ranks"
        )
    file_system, path = pyarrow.fs.FileSystem.from_uri(folder)
    with file_system.open_input_stream(f"{path}/layout.json") as file:
        layout = ShardLayout(**json.loads(file.read()))
    assigned_slots = range(first_slot + rank, layout.sequences, ranks)
    for shard, slots in groupby(
        assigned_slots, lambda slot: slot // layout.shard_sequences
    ):
        with file_system.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            for slot in slots:
                record = file.read_at(
                    layout.stride, slot % layout.shard_sequences * layout.stride
                )
                if len(record) < layout.stride:
                    raise EOFError(
                        f"{_shard_name(shard)} ends before the end of slot {slot}"
                    )
                yield np.frombuffer(record, layout.dtype)


def verify_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Check every shard in ``folder`` against the checksums in the index.

    Returns ``shard, sequences, damaged, passed``. A sequence that is modified, truncated or in a missing file counts as
    ``damaged``. A shard has ``passed`` if it has no such sequence and no trailing bytes. Only the index is shuffled.
    """
    shard_folder = Folder(spark, folder)
    uri = shard_folder.uri
    layout = ShardLayout(**shard_folder.read_json("layout"))

    def verify_shard(index: pa.Table) -> pa.Table:
        shard, (file_system, path) = index["shard"][
            0
        ].as_py(), pyarrow.fs.FileSystem.from_uri(uri)
        try:
            with file_system.open_input_stream(f"{path}/{_shard_name(shard)}") as file:
                content = memoryview(file.read())
        except FileNotFoundError:
            content = memoryview(b"")
        actual_checksums = [
            zlib.crc32(content[start : start + layout.stride])
            for start in index["byte_offset"].to_pylist()
        ]
        num_damaged = np.count_nonzero(
            actual_checksums != index["ids_crc32"].to_numpy()
        )
        passed = (
            not num_damaged and len(content) == len(actual_checksums) * layout.stride
        )
        return pa.table(
            {
                "shard": [shard],
                "sequences": [len(actual_checksums)],
                "damaged": [num_damaged],
                "passed": [passed],
            }
        )

    # The index is tiny compared with the shard files, so base the partition count on their size.
    num_partitions = max(
        get_partition_count(spark), layout.sequences * layout.stride // _TASK_BYTES
    )
    expected_checksums = shard_folder.read_table("index").select(
        "shard", "byte_offset", "ids_crc32"
    )
    by_shard = expected_checksums.repartition(num_partitions, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        verify_shard, "shard long, sequences long, damaged long, passed boolean"
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _assign_token_offsets(tokenized: DataFrame) -> tuple[DataFrame, int]:
    """Set ``start`` to each row's global token offset and count all tokens, without shuffling the token data."""
    materialized = materialize(
        tokenized.withColumn("part", F.spark_partition_id()), effort=6
    )
    partition_totals = sorted(
        collect_bounded(
            materialized.groupBy("part").sum("length"),
            _MAX_INPUT_PARTITIONS,
            "input partitions",
        )
    )
    sizes = np.array([size for _, size in partition_totals], np.int64)
    base_offsets = zip(
        (partition_id for partition_id, _ in partition_totals),
        run_starts(sizes).tolist(),
        strict=True,
    )
    with_offsets = materialized.join(
        F.broadcast(
            create_small_dataframe(
                materialized.sparkSession, base_offsets, "part int, base long"
            )
        ),
        "part",
    )
    return with_offsets.withColumn("start", F.expr("base + tokens_before")), int(
        sizes.sum()
    )


def _split_into_fragments(token_stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and assign each fragment a ``shard``, ``slot`` and ``offset``."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    start_expr = f"greatest(start, number * {seq_len})"
    fragments = token_stream.selectExpr(
        "doc_id",
        f"""
        inline(transform(sequence(start div {seq_len}, (start + length - 1) div {seq_len}), number -> named_struct(
            'sequence_id', number,
            'offset', {start_expr} % {seq_len},
            'ids', substring(ids, int(({start_expr} - start) * {itemsize} + 1), int(({seq_len} - {start_expr} % {seq_len}) * {itemsize}))
        )))""",
    )
    slot = permute(
        F.col("sequence_id"), F.lit(max(1, layout.sequences)), F.lit(layout.key)
    )
    with_slots = fragments.mapInArrow(_compress, fragments.schema).withColumn(
        "slot", slot
    )
    return with_slots.withColumn("shard", F.expr(f"slot div {layout.shard_sequences}"))


def _compress(batches: Batches) -> Batches:
    """Compress token ids with Zstandard. They are skewed rather than repetitive, which the shuffle codec cannot exploit."""
    compressor = zstandard.ZstdCompressor()
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["ids"]).to_numpy(), 2**22
        ):
            compressed_ids = pa.array(
                (
                    compressor.compress(ids.as_buffer())
                    for ids in batch["ids"][row_slice]
                ),
                pa.binary(),
            )
            yield batch[row_slice].drop_columns("ids").append_column(
                "ids", compressed_ids
            )


def _write(folder: str, layout: ShardLayout, batches: Batches) -> Batches:
    """Write one task's shards from its sorted fragments, buffering one shard in memory at a time."""
    pending = []
    for batch in batches:
        shards, starts, lengths = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard, start, length in zip(shards, starts, lengths, strict=True):
            if pending and pending[0]["shard"][0].as_py() != shard:
                yield _write_shard(folder, layout, pa.concat_batches(pending))
                pending = []
            pending.append(batch.slice(start, length))
    if pending:
        yield _write_shard(folder, layout, pa.concat_batches(pending))


def _write_shard(
    folder: str, layout: ShardLayout, fragments: pa.RecordBatch
) -> pa.RecordBatch:
    """Write one shard to a unique temporary file and then rename it, so task retries are idempotent."""
    shard = fragments["shard"][0].as_py()
    slots, first_indices, record_indices = np.unique(
        fragments["slot"].to_numpy(), return_index=True, return_inverse=True
    )
    records = np.full((len(slots), layout.sequence_length), layout.end_id, layout.dtype)
    token_counts = np.zeros(len(slots), np.int64)
    decompressor = zstandard.ZstdDecompressor()
    for row, offset, compressed_ids in zip(
        record_indices.tolist(),
        fragments["offset"].to_pylist(),
        fragments["ids"],
        strict=True,
    ):
        ids = np.frombuffer(
            decompressor.decompress(compressed_ids.as_buffer()), layout.dtype
        )
        token_counts[row] = offset + len(ids)
        records[row, offset : token_counts[row]] = ids

    file_system, path = pyarrow.fs.FileSystem.from_uri(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as file:
        file.write(pa.py_buffer(records))
    file_system.move(temp_path, f"{path}/{_shard_name(shard)}")
    return pa.record_batch(
        {
            "slot": slots,
            "sequence_id": fragments["sequence_id"].take(first_indices),
            "shard": np.full(len(slots), shard),
            "byte_offset": slots % layout.shard_sequences * layout.stride,
            "n_tokens": token_counts,
            "ids_crc32": pa.array(map(zlib.crc32, records), pa.int64()),
            "doc_ids": pa.ListArray.from_arrays(
                np.append(first_indices, fragments.num_rows), fragments["doc_id"]
            ),
        }
    )
