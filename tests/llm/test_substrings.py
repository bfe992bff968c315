import hashlib
import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import collect_sorted_rows, measure_shuffle_write
from tillhouse.llm.queries import substring_dedup
from tillhouse.llm.substrings import remove_repeated_spans
from tillhouse.sources.folders import materialise


def brute_force_remove_repeats(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_into_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        yield doc_id, len(words), len(removed), " ".join(remaining_words)


def test_substring_dedup_matches_brute_force_on_sample_corpus(
    spark, corpus_dir, corpus
):
    expected = list(
        brute_force_remove_repeats([(row["doc_id"], row["text"]) for row in corpus], 20)
    )
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert collect_sorted_rows(substring_dedup(spark, corpus_dir).drop("spans")) == [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in expected
    ]


@pytest.mark.parametrize("window", [1, 6])
def test_matches_brute_force_with_edge_cases_and_shared_passage(as_if_large, window):
    rng = random.Random(2)
    passage = generate_random_words(rng, 9)
    texts = [
        " ".join(
            generate_random_words(rng, rng.randrange(40), 4)
            + passage
            + generate_random_words(rng, 5)
        )
        for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), 200), texts + EDGE_CASE_TEXTS))
    deduped_rows = remove_repeated_spans(
        with_conflicting_columns(create_documents_df(as_if_large, rows, 7)), window
    ).collect()
    assert sorted(
        (*row[:3], " ".join(split_into_words(row.text))) for row in deduped_rows
    ) == list(brute_force_remove_repeats(rows, window))
    assert all(
        prev_span.end < next_span.start
        for row in deduped_rows
        for prev_span, next_span in zip(row.spans, row.spans[1:])
    )


def test_preserves_whitespace_and_handles_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\na  b c\ty \n z "),
        (2, "q"),
        (None, "a b c"),
        (3, "w b c"),
    ]
    assert collect_sorted_rows(
        remove_repeated_spans(create_documents_df(spark, rows), 2),
        "doc_id",
        "text",
        "n_removed",
    ) == [
        (None, "a b c", 0),
        (1, "a b c", 0),
        (1, "a b c", 0),
        (2, " x\ny \n z ", 3),
        (2, "q", 0),
        (3, "w ", 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []


def test_texts_without_repeated_spans_are_not_shuffled(as_if_large):
    rng = random.Random(3)
    rows = [(doc_id, f"{rng.randbytes(5000).hex()} end") for doc_id in range(200)]
    documents_df = materialise(
        create_documents_df(as_if_large, [*rows, (200, rows[0][1])])
    )
    deduped_rows = []
    _, shuffle_bytes = measure_shuffle_write(
        as_if_large,
        lambda: deduped_rows.extend(remove_repeated_spans(documents_df, 2).collect()),
    )
    assert sorted((row.doc_id, row.text) for row in deduped_rows) == [*rows, (200, "")]
    assert 0 < shuffle_bytes < sum(len(text) for _, text in rows) / 10
