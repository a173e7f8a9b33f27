"""Materialize a corpus as blocks of word symbols, so a multi-pass language model tokenizes each text only once."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import (
    Batches,
    Words,
    compress_integers,
    decompress_integers,
    split_text_batches,
)
from stayrisk.llm.corpus import document_id, materialize, text_or_empty

# End-of-text symbol, which also serves as the context of the next text's first word.
BOUNDARY = np.array([1], np.uint64)

_BLOCK_SCHEMA = "doc_ids array<long>, trains array<boolean>, n_tokens long, n_training long, symbols binary, tokens binary"


@dataclass(frozen=True)
class Block:
    """A concatenation of complete texts. ``tokens`` are indices into ``symbols``, and token 0 is the boundary."""

    doc_ids: pa.Array
    trains: np.ndarray
    symbols: np.ndarray
    tokens: np.ndarray

    @classmethod
    def each(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, "Block"]]:
        """Deserialize each row of a block table into ``(block_id, block)``."""
        for batch in batches:
            for row in batch.to_struct_array():
                training_mask = row["trains"].values.to_numpy(zero_copy_only=False)
                block = cls(
                    row["doc_ids"].values,
                    training_mask,
                    decompress_integers(row["symbols"], np.uint64),
                    decompress_integers(row["tokens"]),
                )
                yield row["block"].as_py(), block

    @property
    def lengths(self) -> np.ndarray:
        """The token count of each text, including its boundary token."""
        return np.diff(np.flatnonzero(self.tokens == 0), prepend=-1)

    @property
    def training_positions(self) -> np.ndarray:
        return np.flatnonzero(np.repeat(self.trains, self.lengths))


def build_symbol_blocks(
    docs: DataFrame, trains: Column | None = None, block_bytes: int = 2**23
) -> DataFrame:
    """Materialize ``docs`` as blocks of about ``block_bytes`` of text; ``trains`` flags the training rows.

    A symbol is the 64-bit hash of an ASCII-lowercased word. A null or blank text has only a boundary token. Each
    row is a separate text, even if it is a duplicate or has no id. Rows where ``trains`` is null are excluded from
    training. Long texts are not split, other columns are ignored, and empty input produces no blocks.
    """
    is_training = F.lit(True) if trains is None else F.coalesce(trains, F.lit(False))
    texts = docs.select(document_id(), is_training.alias("trains"), text_or_empty())
    blocks = texts.mapInArrow(partial(_encode, block_bytes), _BLOCK_SCHEMA)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _encode(block_bytes: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, block_bytes):
        words = Words.of(pc.ascii_lower(batch["text"]))
        # Assign small ids to frequent words so the tokens compress well.
        frequency_order = np.argsort(-np.bincount(words.ids), kind="stable")
        tokens = np.insert(
            (np.argsort(frequency_order) + 1)[words.ids], np.cumsum(words.lengths), 0
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "trains": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["trains"]
                ),
                "n_tokens": [len(tokens)],
                "n_training": [
                    np.sum(
                        words.lengths + 1,
                        where=batch["trains"].to_numpy(zero_copy_only=False),
                    )
                ],
                "symbols": [
                    compress_integers(
                        np.append(BOUNDARY, words.hashes()[frequency_order])
                    )
                ],
                "tokens": [compress_integers(tokens)],
            }
        )
