"""Substring deduplication: remove passages that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from tillhouse.llm.corpus import estimate_bucket_count, group_without_coalescing
from tillhouse.llm.parcels import PayloadEncoder, decode_hashes, decode_integers
from tillhouse.llm.words import (
    from_utf8,
    rabin_karp,
    hash_buckets,
    row_blocks,
    split_words,
)
from tillhouse.operators.sieve import mark_possible_matches
from tillhouse.sources.folders import materialise

# ``places`` packs each window's doc_id and start. If ``keys`` holds their hashes, the windows are candidates still to
# be counted and are bucketed by content. Otherwise they are known repeats and are bucketed by document.
_PAYLOAD_DDL = "bucket int, keys binary, places binary"
_PAYLOAD_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "keys": pa.binary(), "places": pa.binary()}
)
_SPANS_DDL = "spans array<struct<start: long, end: long>>"


def remove_repeated_spans(documents: DataFrame, window_size: int = 20) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each text, keeping every passage's first occurrence.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` with its original whitespace, and ``spans``.
    Null text is treated as empty. Rows that share an id are treated as one document: they do not count as duplicates
    of each other, and their combined spans are removed from each row. Rows with a null id are excluded from matching
    and keep their full text. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    spans = materialise(find_repeated_spans(texts, window_size), "spans")
    # Shuffle only texts that may have spans. Never broadcast the spans, as their files understate their in-memory size.
    flagged_texts = mark_possible_matches(texts, spans, "doc_id", "_touched")
    with_spans = flagged_texts.where("_touched").join(
        spans.hint("merge"), "doc_id", "left"
    )
    with_spans = with_spans.unionByName(
        flagged_texts.where("NOT _touched"), allowMissingColumns=True
    ).drop("_touched")
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    return with_spans.mapInArrow(
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, text string, {_SPANS_DDL}",
    )


def find_repeated_spans(documents: DataFrame, window_size: int = 20) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (maximal half-open intervals of repeated words) for documents with repeats.

    Words are delimited by ASCII whitespace. A word is repeated if it lies in a run of ``window_size`` consecutive
    words that also occurs earlier: in a document with a smaller id, or at an earlier position in the same document.

    Each window gets a Rabin-Karp hash. Each block of documents deduplicates locally and emits only the first window
    per hash for counting, so a passage in every document adds only one entry per block to its bucket. The buckets
    count hashes across the corpus, and a second shuffle groups the repeats by document to merge them into intervals.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    texts = documents.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    num_buckets = estimate_bucket_count(texts)

    def hash_windows(batches):
        for block in row_blocks(batches):
            yield from _build_window_payloads(
                block, window_size, num_buckets
            ).to_batches()

    # Sort so that blocks, and therefore payloads, are deterministic across task retries.
    payloads = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        hash_windows, _PAYLOAD_DDL
    )
    repeats = group_without_coalescing(payloads, "bucket").applyInArrow(
        lambda bucket: _find_repeats_in_bucket(bucket, num_buckets), _PAYLOAD_DDL
    )
    return group_without_coalescing(repeats, "bucket").applyInArrow(
        lambda bucket: _merge_spans(bucket, window_size), f"doc_id long, {_SPANS_DDL}"
    )


def _build_window_payloads(
    block: pa.RecordBatch, window_size: int, num_buckets: int
) -> pa.Table:
    words = split_words(block["text"])
    window_counts = np.maximum(words.counts - window_size + 1, 0)
    doc_ids = np.repeat(block["doc_id"].to_numpy(), window_counts)
    starts = concat_ranges(0, window_counts)
    hashes = words.hashes()
    word_offsets = concat_ranges(words.first[:-1], window_counts)
    keys = rabin_karp(hashes, word_offsets, word_offsets + window_size)
    is_repeat = _has_earlier_occurrence(keys, doc_ids, starts)

    first_indices = np.flatnonzero(~is_repeat)
    encoder = PayloadEncoder(
        hash_buckets(
            hashes,
            word_offsets[first_indices],
            word_offsets[first_indices] + window_size,
            num_buckets,
        )
    )
    positions = encoder.integers(doc_ids[first_indices], starts[first_indices])
    candidates = encoder.rows(
        _PAYLOAD_SCHEMA,
        bucket=encoder.destinations,
        keys=encoder.hashes(keys[first_indices]),
        places=positions,
    )
    return pa.concat_tables(
        [
            _build_repeat_payloads(doc_ids[is_repeat], starts[is_repeat], num_buckets),
            candidates,
        ]
    )


def _has_earlier_occurrence(
    keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Flag each window for which another input window has the same key and a smaller ``(doc_id, start)``."""
    codes, distinct_keys = pd.factorize(keys)
    is_repeat = np.bincount(codes)[codes] > 1
    earliest = np.flatnonzero(is_repeat)
    for values in (doc_ids, starts):
        min_by_key = np.full(len(distinct_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_by_key, codes[earliest], values[earliest])
        earliest = earliest[values[earliest] == min_by_key[codes[earliest]]]
    is_repeat[earliest] = False
    return is_repeat


def _build_repeat_payloads(
    doc_ids: np.ndarray, starts: np.ndarray, num_buckets: int
) -> pa.Table:
    encoder = PayloadEncoder(splitmix64(doc_ids) % num_buckets)
    return encoder.rows(
        _PAYLOAD_SCHEMA,
        bucket=encoder.destinations,
        places=encoder.integers(doc_ids, starts),
    )


def _find_repeats_in_bucket(payloads: pa.Table, num_buckets: int) -> pa.Table:
    known_repeats = payloads.filter(payloads["keys"].is_null())
    candidates = payloads.filter(payloads["keys"].is_valid())
    (doc_ids, starts), _ = decode_integers(candidates["places"], 2)
    is_repeat = _has_earlier_occurrence(
        decode_hashes(candidates["keys"]), doc_ids, starts
    )
    return pa.concat_tables(
        [
            known_repeats.cast(_PAYLOAD_SCHEMA),
            _build_repeat_payloads(doc_ids[is_repeat], starts[is_repeat], num_buckets),
        ]
    )


def _merge_spans(payloads: pa.Table, window_size: int) -> pa.Table:
    positions, _ = decode_integers(payloads["places"], 2)
    doc_ids, starts = positions[:, np.lexsort(positions[::-1])]
    is_span_start = run_start_mask(doc_ids)
    is_span_start[1:] |= np.diff(starts) > window_size
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], starts[np.roll(is_span_start, -1)] + window_size],
        ["start", "end"],
    )
    doc_offsets = np.flatnonzero(run_start_mask(doc_ids[is_span_start]))
    spans_by_doc = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(spans)).astype(np.int32), spans
    )
    return pa.table(
        {"doc_id": doc_ids[is_span_start][doc_offsets], "spans": spans_by_doc}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches):
        words = split_words(block["text"])
        spans = block["spans"].flatten()
        rows = pc.list_parent_indices(block["spans"]).to_numpy()
        starts = words.first[rows] + spans.field("start").to_numpy()
        ends = np.minimum(
            words.first[rows] + spans.field("end").to_numpy(), words.first[rows + 1]
        )
        rows, starts, ends = (
            rows[starts < ends],
            starts[starts < ends],
            ends[starts < ends],
        )

        # Remove each span together with its trailing whitespace.
        byte_starts = words.starts[starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends], words.offsets[rows + 1]
        )
        segment_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(words.data),
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        text_lengths = np.diff(words.offsets) - np.bincount(
            rows, byte_ends - byte_starts, len(block)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(rows, ends - starts, len(block)).astype(
                    np.int64
                ),
                "text": from_utf8(
                    words.data[keep_mask], counts_to_offsets(text_lengths)
                ).cast(pa.string()),
                "spans": block["spans"],
            }
        )
