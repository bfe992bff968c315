"""Vectorised word tokenisation and hashing over blocks of texts. Null texts are treated as empty."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import counts_to_offsets, run_start_mask, splitmix64

# Approximate amount of text a task processes at a time. A single longer text is processed whole.
BLOCK_BYTES = 4 << 20

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
# Arbitrary odd bases for the two Rabin-Karp polynomial hashes.
_KEY_BASE = 0x9E3779B97F4A7C15
_ROUTE_BASE = 0xD1342543DE82EF93


def word_count(text: Column | str) -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``block_bytes`` each, without splitting any text."""
    return (texts[row_slice] for row_slice in _block_slices(texts, block_bytes))


def row_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like ``text_blocks``, but for record batches with a ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _block_slices(batch["text"], block_bytes)
    )


def _block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = [
        *np.flatnonzero(run_start_mask(starts // block_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets of their boundaries."""
    _, offsets, data = (
        texts.fill_null("")
        .cast(pa.large_string())
        .take(np.arange(len(texts)))
        .buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The words of a block of texts, indexed consecutively across the block.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]`` and contains
    words ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the dictionary of distinct words."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        encoded = (
            from_utf8(self.data, bounds)
            .take(np.arange(0, len(bounds) - 1, 2))
            .dictionary_encode()
        )
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes, pending = splitmix64(lengths), slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def split_words(texts: pa.Array) -> Words:
    """Split the texts on ASCII whitespace, without normalising the words."""
    data, offsets = to_utf8(texts)
    return _words_from_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def plain_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on whitespace, punctuation and common symbols."""
    data, offsets = to_utf8(pc.utf8_lower(texts))
    word_mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    # U+0080 to U+00BF and U+2000 to U+2BFF cover the non-ASCII spaces, quotes, dashes and symbols.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(data == 0xE2)
    word_mask[two_byte[:, None] + np.arange(2)] = False
    word_mask[three_byte[data[three_byte + 1] < 0xB0, None] + np.arange(3)] = False
    return _words_from_mask(data, offsets, word_mask)


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def rabin_karp(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _KEY_BASE
) -> np.ndarray:
    """Return the polynomial hash in ``base`` modulo 2^64 of each span of word hashes, in constant time per span."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def hash_buckets(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Assign each span of words to a bucket using a second polynomial hash.

    Different spans collide only if both their 64-bit keys and their buckets match. With fixed-size buckets,
    the collision probability per span is about 10^-13 regardless of corpus size.
    """
    return (
        ((rabin_karp(hashes, starts, ends, _ROUTE_BASE) >> 32) * num_buckets) >> 32
    ).astype(np.uint32)
