"""Encode whole documents as token ids using a ``tokenizers`` file."""

import os
from collections.abc import Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stayrisk.llm.arrays import (
    Batches,
    Words,
    from_binary,
    concat_ranges,
    run_ids,
    run_starts,
    split_text_batches,
    to_binary,
)
from stayrisk.llm.corpus import document_id, text_or_empty

_MAX_CACHED_WORDS = 2**20
_WORDS_PER_CALL = 512
_WORD_SEPARATOR = " ~ "
_WHITESPACE_PROBE = " One two,\tthree\n\nit's  4 5\r\n(é)\x0b-\x0c- "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load the tokenizer at ``path`` with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int = 0,
    dtype: str = "<u4",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``max_length`` tokens.

    Returns ``doc_id, piece, start, length, ids, tokens_before``, where ``ids`` holds values of ``dtype``. ``start`` is
    the chunk's token offset in the document, and ``tokens_before`` its offset in the partition. A null or empty text
    yields only ``end_id``. Duplicate rows and null ids pass through.

    The tokenizer is broadcast, so only the driver needs the file. A whitespace-invariant tokenizer encodes each
    distinct word once, which gives the same ids several times faster.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    use_word_cache = _is_whitespace_invariant(tokenizer)
    # Workers reuse broadcast values across tasks, which preserves the parsed tokenizer and its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode_batches(batches: Batches) -> Batches:
        # Spark already keeps every core busy, so the tokenizer's own threads would only compete with it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        state, partition_offset = broadcast_state.value, 0
        if "encode" not in state:
            worker_tokenizer = state["tokenizer"]
            state["encode"] = (
                _WordCache(worker_tokenizer).encode
                if use_word_cache
                else partial(_encode_full_texts, worker_tokenizer)
            )
        for batch in split_text_batches(batches):
            ids, lengths = state["encode"](batch["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype(dtype, copy=False)
            chunk_counts = lengths // max_length + 1
            doc_indices = run_ids(chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_lengths = np.minimum(
                lengths[doc_indices] + 1 - chunk_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": chunk_lengths,
                    "ids": to_binary(ids, chunk_lengths),
                    "tokens_before": partition_offset + run_starts(chunk_lengths),
                }
            )
            partition_offset += len(ids)

    schema = "doc_id long, piece int, start long, length long, ids binary, tokens_before long"
    return docs.select(document_id(), text_or_empty()).mapInArrow(
        encode_batches, schema
    )


def _is_whitespace_invariant(tokenizer: Tokenizer) -> bool:
    """Check that per-word encoding matches full-text encoding on mixed whitespace, and the separator is one token."""
    texts = [_WORD_SEPARATOR, _WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
    separator_ids, text_ids, *word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    return len(separator_ids) == 1 and text_ids == list(chain.from_iterable(word_ids))


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32
        )
        for text in texts
    ]
    return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


class _WordCache:
    """Array-backed cache of token ids for the first words a worker sees, which are mostly the frequent ones."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # A word hashes to a slot, which holds an index into the two arrays. Index 0 marks an empty slot.
        self._slots = np.zeros(4 * _MAX_CACHED_WORDS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        encoded_vocab = self._look_up(
            words.vocabulary, words.hashes() % len(self._slots)
        )
        ids_by_text = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(words.lengths)), encoded_vocab.take(words.ids)
        )
        return from_binary(pc.binary_join(ids_by_text, b""), np.uint32)

    def _look_up(self, words: pa.Array, slots: np.ndarray) -> pa.Array:
        cache_indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words)
        new_words = words.filter(is_miss)
        slots = slots[is_miss.to_numpy(zero_copy_only=False)]
        encoded_batches = (
            _encode_words(self._tokenizer, batch)
            for batch in batched(np.asarray(new_words), _WORDS_PER_CALL)
        )
        new_ids = pa.concat_arrays([self._ids[:0], *encoded_batches])
        if (
            to_cache := np.flatnonzero(self._slots[slots] == 0)[
                : _MAX_CACHED_WORDS - len(self._words)
            ]
        ).size:
            self._slots[slots[to_cache]] = len(self._words) + np.arange(len(to_cache))
            self._words = pa.concat_arrays([self._words, new_words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return pc.replace_with_mask(self._ids.take(cache_indices), is_miss, new_ids)


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> pa.Array:
    """Return each word's token ids as bytes. Encoding one separator-delimited text is far cheaper than many texts."""
    (encoding,) = tokenizer.encode_batch_fast(
        [_WORD_SEPARATOR.join([*words, ""])], add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.uint32)
    separator_positions = np.flatnonzero(ids == ids[-1])
    if len(separator_positions) == len(words):
        ids = np.delete(ids, separator_positions)
        lengths = np.diff(separator_positions, prepend=-1) - 1
    else:
        # A word contains the separator token, so fall back to encoding each word separately.
        ids, lengths = _encode_full_texts(tokenizer, pa.array(words))
    return to_binary(ids, lengths)
