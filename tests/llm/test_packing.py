import os
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import tokens
from tillhouse.llm.packing import assemble_sequences, pack_pieces
from tillhouse.llm.packing_plan import best_fit_decreasing, plan_sequences
from tillhouse.llm.queries import (
    TOKENIZER_FILE,
    build_packing_manifest,
    sequence_packing,
)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_pieces(rows, capacity, path):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, len(
                token_ids[start : start + capacity]
            ), token_ids[start : start + capacity].tobytes()


def reference_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return sorted(gaps)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    sequences = [list(rows) for _, rows in groupby(placements, lambda row: row[0])]
    for rows in sequences:
        *offsets, total = accumulate((length for *_, length in rows), initial=0)
        assert [offset for _, offset, _ in rows] == offsets and total <= capacity
    return len(sequences)


def test_packing_is_near_optimal_on_sample_corpus(spark, corpus_dir, corpus):
    packed_df = sequence_packing(spark, corpus_dir)
    expected = list(
        brute_force_pieces(
            [(row["doc_id"], row["text"]) for row in corpus], 2048, tokenizer_path()
        )
    )
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    lengths = [row[3] for row in expected]
    assert validate_and_count_sequences(packed_df, 2048) <= min(
        len(reference_best_fit(lengths, 2048)), 1.005 * sum(lengths) / 2048 + 1
    )


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_token_ids_round_trip_through_packing(
    as_if_large, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 0)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "it's a<|endoftext|>b ΟΔΟΣ ́x"]),
        (4, "one"),
        (None, "no id"),
    ]
    documents_df = with_conflicting_columns(create_documents_df(as_if_large, rows))
    packed_df = pack_pieces(
        tokens.tokenize_and_chunk(
            documents_df, tokenizer_path(name), 50, by_word=by_word
        ),
        50,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 50)
    assert_same_rows(
        [
            (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
            for row in packed_df.collect()
        ],
        brute_force_pieces(rows, 50, tokenizer_path(name)),
    )


@pytest.mark.parametrize("seed", range(40))
def test_plan_assigns_each_chunk_once_and_best_fit_matches_reference(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 60)
    length_counts = Counter(
        rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randrange(150))
    )
    assigned_counts = Counter()
    for layout in plan_sequences(length_counts, capacity):
        assert (
            0
            <= layout.gap
            == capacity - sum(length * num_chunks for length, num_chunks in layout.runs)
        )
        for length, num_chunks in layout.runs:
            assigned_counts[length] += num_chunks * layout.sequences
    assert assigned_counts == length_counts
    gaps = [
        layout.gap
        for layout in best_fit_decreasing(length_counts, capacity)
        for _ in range(layout.sequences)
    ]
    assert gaps == reference_best_fit(length_counts.elements(), capacity)


def test_exact_fit_packing_outperforms_best_fit_at_scale():
    scale = 10**12
    length_counts = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert (
        sum(layout.sequences for layout in best_fit_decreasing(length_counts, 100))
        == 11 * scale
    )
    assert (
        sum(layout.sequences for layout in plan_sequences(length_counts, 100))
        == 9 * scale
    )


def test_rejects_out_of_range_chunk_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(7).toDF("length"), 5)


def test_empty_input(spark):
    assert build_packing_manifest(create_documents_df(spark, [])).collect() == []
