import random
import string
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import components, jaccard
from tillhouse.llm.jaccard import drop_near_duplicates, near_duplicates
from tillhouse.llm.queries import jaccard_join
from tillhouse.operators.frames import literal_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(texts, shingle_size=5, threshold_pct=80):
    shingle_sets = []
    for words in (
        split_into_words((text or "").translate(ASCII_LOWER)) for text in texts
    ):
        shingle_sets.append(
            {
                " ".join(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and component_ids[a] != component_ids[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                min_id, max_id = sorted((component_ids[a], component_ids[b]))
                component_ids = [
                    min_id if component_id == max_id else component_id
                    for component_id in component_ids
                ]
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_matches_brute_force_on_sample_corpus(spark, corpus_dir, corpus):
    assert [row["doc_id"] for row in corpus] == list(range(len(corpus)))
    assert collect_sorted_rows(
        jaccard_join(spark, corpus_dir)
    ) == brute_force_near_duplicates([row["text"] for row in corpus])


def test_handles_clusters_chains_threshold_pairs_and_edge_cases(as_if_large):
    rng, texts = random.Random(3), []
    for length in (12, 40, 90, 200):
        original = mutated = generate_random_words(rng, length)
        for _ in range(40):
            mutated = apply_random_edits(rng, mutated, 1) or original
            texts += [
                " ".join(apply_random_edits(rng, original, rng.randint(1, 6))),
                " ".join(mutated),
            ]
    letters = list(string.ascii_lowercase)
    texts += [
        " ".join(letters[:9]),
        " ".join(letters[:8]).upper(),
        " ".join(letters[10:18]),
        " ".join(letters[10:17]),
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É", "é", "again " * 5, "again " * 4]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        near_duplicates(
            with_conflicting_columns(create_documents_df(as_if_large, texts, 5))
        )
    ) == brute_force_near_duplicates(texts)


def test_finds_edges_missed_by_hubs_in_short_small_vocabulary_texts(spark):
    rng = random.Random(4)
    texts = [
        " ".join(generate_random_words(rng, rng.randint(1, 12), 30)) for _ in range(500)
    ]
    assert collect_sorted_rows(
        near_duplicates(create_documents_df(spark, texts), 1, 0.6)
    ) == brute_force_near_duplicates(texts, 1, 60)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(5)
    pair_counts = []
    original_verify = jaccard._verified
    base_words = generate_random_words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, base_words, i % 3)) for i in range(3000)]

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert collect_sorted_rows(
        near_duplicates(create_documents_df(spark, texts))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 20 * len(texts)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (4, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (None, "c"),
        (5, None),
        (6, ""),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "component_id") == [
        (2, "A  b", "own"),
        (5, None, "own"),
        (6, "", "own"),
    ]


@pytest.mark.parametrize("links_per_task", [0, 100])
def test_single_task_and_iterative_connected_components_agree(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    edges_df = literal_rows(
        spark, [(7, 3), (3, 9), (1, 9), (20, 21), (21, 20)], "a long, b long"
    )
    component_ids = dict(components.find_connected_components(edges_df).collect())
    assert component_ids == dict.fromkeys(
        [1, 3, 7, 9], component_ids[1]
    ) | dict.fromkeys([20, 21], component_ids[20])
    assert component_ids[1] in (1, 3, 7, 9) and component_ids[20] in (20, 21)


def test_components_are_contracted_per_partition_then_merged_by_joins(
    spark, monkeypatch
):
    edge_counts = []
    original_fn = components.connected_components
    monkeypatch.setattr(
        components,
        "connected_components",
        lambda edges: edge_counts.append(edges.count()) or original_fn(edges),
    )
    chains_df = (
        spark.range(400, numPartitions=4)
        .filter("id != 250")
        .selectExpr("id AS a", "id + 1 AS b")
    )
    actual = sorted(
        map(tuple, components.find_connected_components(chains_df).collect())
    )
    first_component = actual[0][1]
    second_component = actual[-1][1]
    assert actual == [
        (node, first_component if node <= 250 else second_component)
        for node in range(401)
    ]
    assert 0 <= first_component <= 250 < second_component <= 400
    assert edge_counts == [3]


def test_empty_input(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []
