"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import counts_to_offsets, counts_to_run_ids, concat_ranges
from tillhouse.llm.words import row_blocks, split_words, text_blocks

# A task clears its word cache once the cached words and token ids exceed this size.
MEMORY_BYTES = 48 << 20
# A task reads up to this many input splits, since its cache hit rate improves as it processes more text.
SPLITS_PER_TASK = 8
_BYTES_PER_CALL = 64 << 10


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    ``tokenizer_path`` is a ``tokenizers`` file on the driver. Set ``by_word`` if the tokenizer discards whitespace
    and never merges across it: each task then caches the token ids of distinct words, with identical results.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text yields only ``end_id``. Every row is tokenised,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = (_WordEncoder if by_word else _Encoder)(
            Tokenizer.from_str(tokenizer_json)
        )
        for block in row_blocks(batches):
            yield _chunk_tokens(
                block["doc_id"], *encoder.encode(block["text"]), capacity, end_id
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    if by_word:
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        texts = texts.coalesce(
            max(parallelism, texts.rdd.getNumPartitions() // SPLITS_PER_TASK)
        )
    return texts.mapInArrow(
        tokenise, "doc_id long, piece int, start long, length long, ids binary"
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        ids, token_counts = [np.zeros(0, np.uint32)], []
        for block in text_blocks(texts.fill_null(""), _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                block.to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            token_counts.extend(map(len, encodings))
        return np.concatenate(ids), counts_to_offsets(np.array(token_counts, np.int64))


class _WordEncoder:
    """Produces the same token ids as ``_Encoder`` using a per-word cache."""

    def __init__(self, tokenizer: Tokenizer):
        self._encoder = _Encoder(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of these distinct words, tokenising and caching any that are missing."""
        if self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > MEMORY_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids, offsets = self._encoder.encode(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        codes, distinct_words = words.distinct()
        cache_indices = self._places(distinct_words)
        starts = self._offsets[cache_indices]
        ends = self._offsets[cache_indices + 1]
        token_counts = (ends - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], token_counts)],
            counts_to_offsets(token_counts)[words.first],
        )


def _chunk_tokens(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.RecordBatch:
    terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    token_counts = np.diff(offsets) + 1
    piece_counts = (token_counts + capacity - 1) // capacity
    doc_indices = counts_to_run_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(lengths)),
        pa.py_buffer(terminated_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            ).cast(pa.binary()),
        }
    )
