"""Build each document's set of word shingles, ordered by ascending document frequency.

A shingle unique to one document cannot appear in any intersection, so it is counted but not stored. Most documents
consist mainly of unique shingles and cannot reach the similarity threshold, so none of their shingles are stored.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    pack_int_columns,
    concat_ranges,
    sorted_distinct,
    unpack_int_columns,
)
from tillhouse.llm.corpus import estimate_bucket_count, group_without_coalescing
from tillhouse.llm.parcels import PayloadEncoder, decode_hashes, decode_integers
from tillhouse.llm.words import rabin_karp, hash_buckets, row_blocks, split_words

# A block sends a bucket a frequency request for the shingle hashes in ``keys``; ``body`` packs their block-local ids
# and row counts. The response's ``body`` packs only the shared shingles. Each block also emits one membership payload,
# the only kind with ``doc_ids``, which passes through its bucket unchanged: its ``body`` maps rows to shingles.
_PAYLOAD_DDL = "block long, bucket int, keys binary, body binary, doc_ids array<long>"
_PAYLOAD_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "keys": pa.binary(),
        "body": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_SET_DDL = "row_id long, doc_id long, size long, shared long, tokens binary, prefix array<long>, twins binary"
_SET_SCHEMA = pa.schema(
    {
        "row_id": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "shared": pa.int64(),
        "tokens": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "twins": pa.binary(),
    }
)
_SERIAL_BITS = 47


def build_shingle_sets(
    documents: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return a generated ``row_id``, the ``doc_id``, the set ``size`` and the ``shared`` shingle count for each row.

    Rows with enough shared shingles to reach ``threshold`` also have ``tokens``, the packed ranks of those shingles;
    ``prefix``, the ones among the row's rarest ``size - ceil(threshold * size) + 1`` shingles; and ``twins``, an
    equivalence key for rows that are near-duplicates of each other and equally similar to every other row.
    Materialise the result before reusing it.

    Frequencies are exact. Each block of documents requests each distinct shingle once, so a shingle that appears in
    every document adds only one entry per block to its bucket.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    num_buckets = estimate_bucket_count(texts)

    def emit_requests(batches):
        for block in row_blocks(batches):
            yield from _build_frequency_requests(
                block, shingle_size, num_buckets
            ).to_batches()

    # Sort so that row ids and blocks are deterministic across task retries.
    indexed_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    responses = group_without_coalescing(
        indexed_texts.mapInArrow(emit_requests, _PAYLOAD_DDL), "bucket"
    ).applyInArrow(_build_frequency_responses, _PAYLOAD_DDL)
    return group_without_coalescing(responses, "block").applyInArrow(
        lambda parcels: _assemble_sets(parcels, num_buckets, threshold), _SET_DDL
    )


def _extract_shingles(
    texts: pa.Array, shingle_size: int, num_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return each distinct shingle's hash key and bucket, then the distinct (row, shingle id) pairs as two arrays."""
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_size + 1, 1)
    )
    rows = counts_to_run_ids(shingle_counts)
    starts = concat_ranges(words.first[:-1], shingle_counts)
    hashes = words.hashes()
    ends = np.minimum(starts + shingle_size, words.first[rows + 1])
    shingle_ids, keys = pd.factorize(rabin_karp(hashes, starts, ends))
    bucket_ids = np.empty(len(keys), np.uint32)
    bucket_ids[shingle_ids] = hash_buckets(hashes, starts, ends, num_buckets)
    packed_pairs = sorted_distinct(rows << 32 | shingle_ids)
    return keys, bucket_ids, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _build_frequency_requests(
    block: pa.RecordBatch, shingle_size: int, num_buckets: int
) -> pa.Table:
    keys, bucket_ids, rows, shingle_ids = _extract_shingles(
        block["text"], shingle_size, num_buckets
    )
    block_id = block["row_id"][0]
    encoder = PayloadEncoder(bucket_ids)
    body = encoder.integers(np.arange(len(keys)), np.bincount(shingle_ids))
    requests = encoder.rows(
        _PAYLOAD_SCHEMA,
        block=block_id,
        bucket=encoder.destinations,
        keys=encoder.hashes(keys),
        body=body,
    )

    passthrough_bucket = (
        xxhash.xxh3_64_intdigest(block_id.as_py().to_bytes(8)) % num_buckets
    )
    membership = dict(
        block=block_id,
        bucket=passthrough_bucket,
        body=pack_int_columns(rows, shingle_ids),
        doc_ids=block["doc_id"].to_pylist(),
    )
    return pa.concat_tables(
        [pa.Table.from_pylist([membership], _PAYLOAD_SCHEMA), requests]
    )


def _build_frequency_responses(parcels: pa.Table) -> pa.Table:
    memberships = parcels.filter(parcels["keys"].is_null())
    requests = parcels.filter(parcels["keys"].is_valid())
    (shingle_ids, row_counts), request_sizes = decode_integers(requests["body"], 2)
    codes, _ = pd.factorize(decode_hashes(requests["keys"]))
    frequency = np.bincount(codes, row_counts).astype(np.int64)
    serial = np.cumsum(frequency > 1)
    shared_indices = np.flatnonzero(frequency[codes] > 1)

    encoder = PayloadEncoder(counts_to_run_ids(request_sizes)[shared_indices])
    responses = encoder.rows(
        _PAYLOAD_SCHEMA,
        block=requests["block"].to_numpy()[encoder.destinations],
        bucket=parcels["bucket"][0],
        body=encoder.integers(
            shingle_ids[shared_indices],
            frequency[codes[shared_indices]],
            serial[codes[shared_indices]],
        ),
    )
    return pa.concat_tables([memberships.cast(_PAYLOAD_SCHEMA), responses])


def _rank_by_frequency(frequency: np.ndarray, serial: np.ndarray) -> np.ndarray:
    """Return positive ranks ordered by frequency truncated to ten significant bits, made unique by ``serial``."""
    mantissa, exponent = np.frexp(frequency)
    return (
        exponent * 1024 + (mantissa * 1024).astype(np.int64)
    ) << _SERIAL_BITS | serial


def _assemble_sets(
    parcels: pa.Table, num_buckets: int, threshold: Fraction
) -> pa.Table:
    (membership,) = parcels.filter(parcels["doc_ids"].is_valid()).to_pylist()
    rows, shingle_ids = unpack_int_columns(membership["body"], 2)
    rank_by_shingle = np.zeros(len(shingle_ids), np.int64)
    responses = parcels.filter(parcels["doc_ids"].is_null())
    (shared_ids, frequency, serial), response_sizes = decode_integers(
        responses["body"], 3
    )
    rank_by_shingle[shared_ids] = _rank_by_frequency(
        frequency,
        serial * num_buckets
        + np.repeat(responses["bucket"].to_numpy(), response_sizes),
    )

    ranks = rank_by_shingle[shingle_ids]
    num_rows = len(membership["doc_ids"])
    sizes = np.bincount(rows, minlength=num_rows)
    shared_counts = np.bincount(rows[ranks > 0], minlength=num_rows)
    ranks = ranks[ranks > 0]
    offsets = counts_to_offsets(shared_counts)
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    is_groupable = (
        shared_counts * threshold.denominator
        >= (2 * sizes - shared_counts) * threshold.numerator
    )
    row_ids = membership["block"] + np.arange(num_rows)
    tokens = [None] * num_rows
    prefixes = [None] * num_rows
    equivalence_keys = [None] * num_rows
    for row in np.flatnonzero(shared_counts >= min_overlap):
        sorted_ranks = np.sort(ranks[offsets[row] : offsets[row + 1]])
        tokens[row], prefixes[row] = (
            pack_int_columns(sorted_ranks),
            sorted_ranks[: shared_counts[row] - min_overlap[row] + 1],
        )
        equivalence_keys[row] = xxhash.xxh3_128_digest(
            np.append(
                sorted_ranks, [sizes[row], -1 if is_groupable[row] else row_ids[row]]
            )
        )
    return pa.table(
        [
            row_ids,
            membership["doc_ids"],
            sizes,
            shared_counts,
            tokens,
            prefixes,
            equivalence_keys,
        ],
        schema=_SET_SCHEMA,
    )
