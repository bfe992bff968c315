import random
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.mixing import plan_source_mix, sample_mixed_documents, source_targets
from tillhouse.llm.queries import assign_cyclic_weights, source_mix
from tillhouse.operators.frames import literal_rows

SCHEMA = "doc_id long, source string, text string"


def brute_force_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = dict.fromkeys(sizes, 0)
    remaining_budget = Fraction(sum(sizes.values()))
    while remaining_budget:
        uncapped_weight = sum(
            weights[source] for source in sizes if targets[source] < 3 * sizes[source]
        )
        for source in sizes:
            targets[source] = min(
                targets[source] + remaining_budget * weights[source] / uncapped_weight,
                3 * sizes[source],
            )
        remaining_budget = Fraction(sum(sizes.values()) - sum(targets.values()))
    return targets


def assert_valid_mix(mix_plan, rows):
    expected_sizes = sorted(
        (doc_id or 0, len(split_into_words(text))) for doc_id, _, text in rows
    )
    assert sorted((row.doc_id or 0, row.size) for row in mix_plan) == expected_sizes
    rows_by_source = {}
    for row in mix_plan:
        rows_by_source.setdefault(row.source, []).append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in brute_force_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copies = [row.copies for row in source_rows if row.size] or [0]
        assert max(copies) <= min(3, min(copies) + 1)


def test_mix_meets_targets_on_sample_corpus(spark, corpus_dir, corpus):
    rows = [(row["doc_id"], row["source"], row["text"]) for row in corpus]
    assert_valid_mix(source_mix(spark, corpus_dir).collect(), rows)


def test_mix_is_independent_of_partitioning_with_edge_cases_and_skew(
    spark, as_if_large
):
    rng = random.Random(1)
    sources = ["hot"] * 30 + ["", "Z", "é", "😀", "￿", None]
    rows = [
        (doc_id, rng.choice(sources), "word " * rng.randrange(300))
        for doc_id in range(600)
    ]
    rows += [(700 + i, "odd", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], rows[0], (None, "Z", "no id"), (900, "silent", None)]
    documents_df = with_conflicting_columns(
        literal_rows(as_if_large, rows, SCHEMA).repartition(5)
    )
    mix_plan = plan_source_mix(
        documents_df, assign_cyclic_weights(documents_df)
    ).collect()
    assert_valid_mix(mix_plan, rows)

    reordered_df = with_conflicting_columns(literal_rows(spark, rows[::-1], SCHEMA))
    mixed_df = sample_mixed_documents(reordered_df, assign_cyclic_weights(reordered_df))
    assert mixed_df.dtypes == reordered_df.dtypes
    assert collect_sorted_rows(mixed_df, "ifnull(doc_id, -1)", "copies") == sorted(
        (-1 if row.doc_id is None else row.doc_id, "own")
        for row in mix_plan
        for _ in range(row.copies)
    )


def test_redistributed_excess_can_push_another_source_to_its_cap(spark):
    sources_df = literal_rows(
        spark,
        [(10, 1.0), (120, 1.0), (770, 1.0), (100, None)],
        "source_size long, weight double",
    )
    assert collect_sorted_rows(
        source_targets(sources_df, 1, 3), "source_size", "target"
    ) == [
        (10, 30),
        (100, 0),
        (120, 360),
        (770, 610),
    ]
    assert collect_sorted_rows(source_targets(sources_df, 9, 2), "target") == [
        (0,),
        (20,),
        (240,),
        (1540,),
    ]


def test_empty_input(spark):
    documents_df = literal_rows(spark, [], SCHEMA)
    assert (
        plan_source_mix(documents_df, assign_cyclic_weights(documents_df)).collect()
        == []
    )
