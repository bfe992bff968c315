import math

import numpy as np
import pyarrow.parquet
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import neighbours
from tillhouse.llm.neighbours import build_index
from tillhouse.llm.queries import nearest_neighbours
from tillhouse.llm.router import partition_graph, build_knn_graph
from tillhouse.operators.frames import literal_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in query_ids:
        nearest = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        )


def test_recall_on_sample_embeddings(spark, data_dir):
    table = pyarrow.parquet.read_table(
        data_dir / "sf0.1" / "embeddings.parquet"
    ).to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    actual = collect_sorted_rows(
        nearest_neighbours(spark, str(data_dir / "sf0.1")).drop("part")
    )
    ground_truth = list(
        brute_force_knn(
            vectors, sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert all(
        score == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in ground_truth}
    ) >= 0.9 * len(ground_truth)


def test_clustered_data_needs_few_probes_and_full_search_is_exact_with_duplicates(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(11)
    points = (
        1e4
        + 20 * rng.normal(size=(16, 6))[rng.integers(16, size=1500)]
        + rng.normal(size=(1500, 6))
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = literal_rows(as_if_large, list(vectors.items()), SCHEMA)
    index = build_index(vectors_df)
    assert (
        index.sizes.sum() == len(vectors)
        and index.recall >= 0.97
        and index.probes <= index.router.parts / 4
    )
    result_df = index.search(
        vectors_df.filter("vec_id % 50 = 0"), probes=index.router.parts
    )
    assert_same_rows(
        result_df.drop("part").collect(), brute_force_knn(vectors, range(0, 1500, 50))
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 0.0],
        5: [1e30, 1e-30],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(literal_rows(spark, rows, SCHEMA))
    assert_same_rows(
        build_index(vectors_df).search(vectors_df).drop("part").collect(),
        brute_force_knn(valid_vectors, valid_vectors),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = literal_rows(spark, rows, SCHEMA)
    assert build_index(vectors_df).search(vectors_df).collect() == []


def test_graph_partitions_are_balanced_with_low_edge_cut():
    rng = np.random.default_rng(12)
    graph = build_knn_graph(rng.random((1003, 2)))
    partition_ids = partition_graph(graph, 3, rng)
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.2
