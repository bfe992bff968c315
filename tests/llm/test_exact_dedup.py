import hashlib
import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings
from tillhouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tillhouse.llm.queries import exact_dedup


def brute_force_exact_duplicates(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    for text, ids in ids_by_text.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id is not None and doc_id == keep_id,
                digest,
            )
            for doc_id in ids
        )


def test_matches_brute_force_on_sample_corpus(spark, corpus_dir, corpus):
    expected = brute_force_exact_duplicates(
        (row["doc_id"], row["text"]) for row in corpus
    )
    assert_same_rows(exact_dedup(spark, corpus_dir).collect(), expected)


def test_handles_edge_cases_and_group_spanning_tasks_and_batches(as_if_large):
    common_prefix = "the same long opening that no splitter can tell apart "
    texts = (
        EDGE_CASE_TEXTS * 2
        + ["one two three", " one two three ", "One"]
        + ["hot \n copy", "hot copy"] * 300
    )
    rows = [*enumerate(texts + [f"{common_prefix}{i % 70}" for i in range(200)], -5)]
    rows += [rows[4], rows[4], (None, "one"), (None, "nameless")]
    with settings(as_if_large, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = exact_duplicates(
            with_conflicting_columns(create_documents_df(as_if_large, rows))
        ).collect()
    assert_same_rows(actual, brute_force_exact_duplicates(rows))


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(
            spark, [(3, "a b"), (2, "a\tb"), (2, "a\tb"), (5, None), (7, "")]
        )
    )
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == [
        (2, "a\tb", "own"),
        (5, None, "own"),
    ]


def test_empty_input(spark):
    assert exact_duplicates(create_documents_df(spark, [])).collect() == []
