"""Licence notice detection: retrieve candidate templates with MinHash LSH, then verify them by exact containment."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    positions_by_value,
    concat_ranges,
    splitmix64,
    sorted_distinct,
)
from tillhouse.llm.license_notices import LICENSE_NOTICES
from tillhouse.llm.words import Words, plain_words, rabin_karp, text_blocks

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
# A template occurrence is guaranteed to fit in one window even if insertions lengthen it by up to this factor.
MAX_SPAN_RATIO = 1.25

_HASHES_PER_BATCH = 1 << 18
_MATCHES_DDL = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

# A licence name and the sorted shingle hashes of one of its notices.
Template = tuple[str, np.ndarray]


class LicenseMatch(NamedTuple):
    license: str
    containment: float
    start: int
    end: int


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return each row's ``doc_id``, the sorted names of its ``licenses``, and its ``matches`` in text order.

    ``templates`` maps each licence to its notice texts. A template matches when a text window contains at least the
    fraction ``containment`` of its three-word shingles, ignoring case and punctuation. Sliding windows cover the whole
    text, and the number of LSH bands is chosen so that the false-negative rate for such a window is at most
    ``miss_probability``. Each match has a ``license``, a ``containment`` score, and word offsets ``start`` (inclusive)
    and ``end`` (exclusive). When matches mostly overlap, only the best is kept.

    Null and empty texts have no matches. Duplicate rows and rows with a null id are scanned as usual. Other
    columns are ignored. There is no shuffle: the templates are shipped in the UDF closure.
    """
    index = TemplateIndex(templates, containment, miss_probability)

    def find_matches(texts: pa.Array) -> pa.Array:
        matches = [
            text_matches
            for block in text_blocks(texts)
            for text_matches in index.matches(block)
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    scanned = documents.select(
        "doc_id", F.arrow_udf(find_matches, _MATCHES_DDL)("text").alias("matches")
    )
    return scanned.select(
        "doc_id",
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def compute_min_bands(similarity: float, miss_probability: float) -> int:
    """Return the fewest LSH bands that miss a pair of this Jaccard similarity with at most ``miss_probability``."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


def _hash_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the offsets that delimit each text."""
    counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
    starts = concat_ranges(words.first[:-1], counts)
    return rabin_karp(
        words.hashes(), starts, starts + SHINGLE_WORDS
    ), counts_to_offsets(counts)


class TemplateIndex:
    """An index of templates, grouped by scale so that each is compared with windows of a similar length."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        containment: float,
        miss_probability: float,
    ):
        if not (0 < containment <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "containment and miss_probability must lie between 0 and 1"
            )
        by_stride: dict[int, list[Template]] = {}
        for name, notices in templates.items():
            for notice in notices:
                shingles, _ = _hash_shingles(plain_words(pa.array([notice])))
                if not len(shingles):
                    raise ValueError(
                        f"a template of {name} has fewer than {SHINGLE_WORDS} words"
                    )
                stride = max(
                    8, 1 << math.ceil(math.log2(MAX_SPAN_RATIO * len(shingles)))
                )
                by_stride.setdefault(stride, []).append(
                    (name, sorted_distinct(shingles))
                )
        self.scales = [
            _ScaleIndex(stride, group, containment, miss_probability)
            for stride, group in by_stride.items()
        ]
        self._known = np.concatenate(
            [np.zeros(0, np.uint64), *(scale.known for scale in self.scales)]
        )

    def matches(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        shingles, offsets = _hash_shingles(plain_words(texts))
        known_positions = np.flatnonzero(pd.Index(shingles).isin(self._known))
        all_hits = sorted(
            {
                hit
                for scale in self.scales
                for hit in scale.matches(shingles, offsets, known_positions)
            }
        )
        by_text = {
            text_id: _suppress_overlapping_matches([match for _, match in hits])
            for text_id, hits in groupby(all_hits, lambda hit: hit[0])
        }
        return [by_text.get(text_id, []) for text_id in range(len(texts))]


def _suppress_overlapping_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    """Drop matches that are more than half covered by better ones, since licence versions differ by few words."""
    covered, selected = set(), []
    for match in sorted(
        matches, key=lambda match: (-match.containment, match.start - match.end)
    ):
        span = range(match.start, match.end)
        if 2 * len(covered.intersection(span)) <= len(span):
            covered.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


class _ScaleIndex:
    """An LSH index of templates that fit in ``stride``. Windows span two strides, so any occurrence fits in one."""

    def __init__(
        self,
        stride: int,
        templates: list[Template],
        containment: float,
        miss_probability: float,
    ):
        self.stride, self._templates = stride, templates
        self.known = np.concatenate([shingles for _, shingles in templates])
        sizes = np.array([len(shingles) for _, shingles in templates])
        self._needed = np.ceil(np.round(containment * sizes, 9))
        self.least_similarity = float(
            (self._needed / (2 * stride + sizes - self._needed)).min()
        )
        self.bands = compute_min_bands(self.least_similarity, miss_probability)
        self._multipliers = (
            splitmix64(np.arange(1, self.bands * ROWS_PER_BAND + 1)).astype(np.uint32)
            | 1
        )

        keys = np.concatenate(
            [self._band_keys(shingles[None])[0] for _, shingles in templates]
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._keys = pd.Index(unique_keys)
        self._key_offsets = counts_to_offsets(counts)
        self._key_templates = np.argsort(keys) // self.bands

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute LSH keys of shape (window, band) from shingle hashes of shape (window, position)."""
        signatures = np.full(
            (len(windows), len(self._multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for shingles in (windows >> 32).astype(np.uint32).T:
            np.minimum(
                signatures, shingles[:, None] * self._multipliers, out=signatures
            )
        keys = np.arange(self.bands)
        for row in np.split(signatures, ROWS_PER_BAND, axis=1):
            keys = splitmix64(keys) + row
        return keys

    def matches(
        self, shingles: np.ndarray, offsets: np.ndarray, known_positions: np.ndarray
    ) -> Iterator[tuple[int, LicenseMatch]]:
        window_counts = -(-np.diff(offsets) // self.stride)
        text_ids = counts_to_run_ids(window_counts)
        starts = offsets[text_ids] + concat_ranges(0, window_counts) * self.stride
        # Windows with too few template shingles cannot pass verification, so skip computing their signatures.
        hits = known_positions[np.isin(shingles[known_positions], self.known)]
        hits_per_stride = np.bincount(
            np.searchsorted(starts, hits, "right") - 1, minlength=len(starts) + 1
        )
        candidates = np.flatnonzero(
            hits_per_stride[:-1] + hits_per_stride[1:] >= self._needed.min()
        )

        batch_size = _HASHES_PER_BATCH // len(self._multipliers) + 1
        for batch in np.split(
            candidates, range(batch_size, len(candidates), batch_size)
        ):
            batch_text_ids = text_ids[batch]
            positions = np.minimum(
                starts[batch, None] + np.arange(2 * self.stride),
                offsets[batch_text_ids + 1, None] - 1,
            )
            windows = shingles[positions]
            word_offsets = positions - offsets[batch_text_ids, None]
            for template_id, rows in self._retrieve(windows):
                yield from self._confirm(
                    template_id, batch_text_ids[rows], windows[rows], word_offsets[rows]
                )

    def _retrieve(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate template's id with the indices of the windows that share a band key with it."""
        buckets = self._keys.get_indexer(self._band_keys(windows).ravel())
        collisions = np.flatnonzero(buckets >= 0)
        starts = self._key_offsets[buckets[collisions]]
        ends = self._key_offsets[buckets[collisions] + 1]
        template_ids = self._key_templates[concat_ranges(starts, ends - starts)]
        rows = np.repeat(collisions // self.bands, ends - starts)
        return (
            (template_id, sorted_distinct(rows[positions]))
            for template_id, positions in positions_by_value(template_ids)
        )

    def _confirm(
        self,
        template_id: int,
        text_ids: np.ndarray,
        windows: np.ndarray,
        word_offsets: np.ndarray,
    ) -> Iterator[tuple[int, LicenseMatch]]:
        name, shingles = self._templates[template_id]
        shingle_indices = np.searchsorted(shingles, windows).clip(max=len(shingles) - 1)
        is_match = shingles[shingle_indices] == windows
        contained = np.zeros((len(windows), len(shingles)), bool)
        contained[np.nonzero(is_match)[0], shingle_indices[is_match]] = True
        overlap = contained.sum(axis=1)
        for row in np.flatnonzero(overlap >= self._needed[template_id]):
            offsets = word_offsets[row, is_match[row]]
            yield int(text_ids[row]), LicenseMatch(
                name,
                int(overlap[row]) / len(shingles),
                int(offsets[0]),
                int(offsets[-1]) + SHINGLE_WORDS,
            )
