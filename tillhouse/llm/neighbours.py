"""Approximate nearest neighbour search over learned partitions."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import counts_to_offsets, concat_ranges
from tillhouse.llm.router import Router, fit_router
from tillhouse.sources.folders import materialise

SAMPLE_ROWS = 16_384
CALIBRATION_QUERIES = 256
# Approximate limits on the number of indexed rows and queries that a task compares at a time.
ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 16_384

_DISTANCES_PER_BATCH = 1 << 20
_MIN_SAMPLES_PER_PARTITION = 16


@dataclass(frozen=True)
class VectorIndex:
    """Materialised ``rows`` with their partition (``part``), partition ``sizes``, and measured ``recall`` at ``probes``."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray
    probes: int
    recall: float = 1.0

    def search(
        self, queries: DataFrame, k: int = 10, probes: int | None = None
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query ``(vec_id, embedding)``, excluding its own id.

        Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id``, ``score`` (Euclidean distance
        in double precision) and the neighbour's ``part``. Each query searches its ``probes`` most probable partitions,
        or more if those have too few rows; probing all partitions gives an exact search. A partition's rows are salted
        into shards and its queries into blocks to avoid skew from duplicate vectors or hot partitions.

        Queries that would be invalid for indexing return no rows. Duplicate ids keep the lexicographically smallest
        vector.
        """
        router, sizes, probes = self.router, self.sizes, probes or self.probes
        valid_queries = _deduplicate_by_id(
            _filter_valid_vectors(queries).filter(
                F.size("embedding") == len(router.centre)
            )
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(
                batches, _DISTANCES_PER_BATCH // router.parts + 1
            ):
                ranked = router.ranked_parts(_to_matrix(batch["embedding"]))
                preceding_rows = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
                probed = (
                    (np.arange(router.parts) < probes) | (preceding_rows <= k)
                ) & (sizes[ranked] > 0)
                partitions = pa.ListArray.from_arrays(
                    counts_to_offsets(probed.sum(axis=1)),
                    ranked[probed].astype(np.int32),
                )
                yield batch.append_column("parts", partitions)

        routed = materialise(
            valid_queries.mapInArrow(
                route_queries, f"{valid_queries.schema.toDDL()}, parts array<int>"
            ),
            "queries",
        )
        query_probes = routed.select(
            "vec_id", "embedding", F.explode("parts").alias("part")
        )
        num_shards, num_blocks = (
            F.lit(-(-counts // limit))[F.col("part")]
            for counts, limit in (
                (sizes, ROWS_PER_SHARD),
                (_count_rows_per_partition(query_probes, router), QUERIES_PER_BLOCK),
            )
        )
        salted_queries = query_probes.withColumn(
            "block", _hash_salt(num_blocks)
        ).withColumn("shard", _explode_salts(num_shards))
        salted_rows = (
            self.rows.filter(num_blocks > 0)
            .withColumn("block", _explode_salts(num_blocks))
            .withColumn("shard", _hash_salt(num_shards))
        )
        group_keys = ("part", "block", "shard")
        candidates = (
            salted_queries.groupBy(*group_keys)
            .cogroup(salted_rows.groupBy(*group_keys))
            .applyInArrow(
                lambda block, shard: _find_k_nearest(block, shard, k),
                "query_id long, vec_id long, score double, part int",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "part"
        ).filter(F.col("rank") <= k)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index every row ``(vec_id, embedding)`` and calibrate the probe count to reach the target ``recall`` at ``k``.

    About sqrt(row count) partitions are learned from at most ``sample_rows`` distinct vectors. The probe count is
    calibrated against an exact search for up to ``CALIBRATION_QUERIES`` rows held out from router training.

    Rows are dropped if their id is null, or if their vector is null, is all zeros, has a null or non-finite component,
    or does not have the most common dimension. Duplicate ids keep the lexicographically smallest vector. Other columns
    are ignored. An empty index returns no results.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dim_counts = (
        valid_vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
    )
    dim, num_rows = dim_counts.first() or (1, 0)
    rows = valid_vectors.filter(F.size("embedding") == dim)

    sample_hash = F.xxhash64(F.lit(seed), "vec_id")
    holdout = materialise(
        rows.orderBy(sample_hash, "embedding").limit(
            min(CALIBRATION_QUERIES, num_rows // 3)
        ),
        "trial",
    )
    train_rows = rows.join(F.broadcast(holdout), "vec_id", "left_anti")
    downsampled = (
        train_rows.filter(
            F.pmod(sample_hash, F.lit(max(num_rows // (4 * sample_rows), 1))) == 0
        )
        .select("embedding")
        .distinct()
    )
    sample = (
        downsampled.orderBy(F.xxhash64(F.lit(seed), "embedding"))
        .limit(sample_rows)
        .toArrow()["embedding"]
    )
    max_partitions = max(
        min(math.isqrt(num_rows), len(sample) // _MIN_SAMPLES_PER_PARTITION), 1
    )
    points = _to_matrix(sample.combine_chunks()) if len(sample) else np.zeros((1, dim))
    router = fit_router(points, max_partitions.bit_length() - 1, seed)

    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_to_matrix(embeddings)).argmax(axis=1), pa.int32()
        )

    indexed = materialise(
        _deduplicate_by_id(rows).withColumn(
            "part", F.arrow_udf(predict_partition, "int")("embedding")
        ),
        "index",
    )
    return _calibrate_probes(
        VectorIndex(
            router, indexed, _count_rows_per_partition(indexed, router), router.parts
        ),
        holdout,
        k,
        recall,
    )


def _calibrate_probes(
    exact_index: VectorIndex, holdout: DataFrame, k: int, recall: float
) -> VectorIndex:
    """Return the index with the smallest probe count that reaches the target ``recall`` on the holdout queries."""
    ground_truth = exact_index.search(holdout, k).select("query_id", "part").toArrow()
    if not len(ground_truth):
        return exact_index
    queries = _deduplicate_by_id(holdout).toArrow().sort_by("vec_id")
    partition_ranks = np.argsort(
        exact_index.router.ranked_parts(
            _to_matrix(queries["embedding"].combine_chunks())
        ),
        axis=1,
    )
    hit_ranks = partition_ranks[
        np.searchsorted(queries["vec_id"], ground_truth["query_id"]),
        ground_truth["part"],
    ]
    recalls = np.cumsum(np.bincount(hit_ranks)) / len(ground_truth)
    last_probe = int(np.searchsorted(recalls, min(recall, 1.0)))
    return replace(
        exact_index, probes=last_probe + 1, recall=float(recalls[last_probe])
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _count_rows_per_partition(rows: DataFrame, router: Router) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(router.parts)])


def _hash_salt(num_salts: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _find_k_nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows: select candidates by matrix product, then rerank by exact distance."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "part": pa.int32(),
        }
    )
    if not len(queries) or not len(rows):
        return schema.empty_table()
    rows = _limit_duplicate_vectors(rows.sort_by("vec_id"), k + 1)
    ids = rows["vec_id"].to_numpy()
    points = _to_matrix(rows["embedding"].combine_chunks())
    sq_norms = (points * points).sum(axis=1)
    kth = min(k, len(ids) - 1)
    results = []
    for batch in _slice_batches(
        queries.to_batches(),
        _DISTANCES_PER_BATCH // (len(ids) + k * points.shape[1]) + 1,
    ):
        query_ids = batch["vec_id"].to_numpy()
        query_points = _to_matrix(batch["embedding"])
        sq_norm_sums = sq_norms + (query_points * query_points).sum(axis=1)[:, None]
        approx_sq_distances = sq_norm_sums - 2 * query_points @ points.T
        tolerance = 1e-12 * sq_norm_sums
        threshold = np.partition(approx_sq_distances + tolerance, kth, axis=1)[
            :, kth, None
        ]
        query_idx, row_idx = np.nonzero(
            ~(approx_sq_distances - tolerance > threshold) & (ids != query_ids[:, None])
        )
        distances = np.sqrt(
            np.square(query_points[query_idx] - points[row_idx]).sum(axis=1)
        )
        top_k = np.lexsort([row_idx, distances, query_idx])[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        columns = [
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            distances[top_k],
            rows["part"].take(row_idx[top_k]),
        ]
        results.append(pa.table(columns, schema=schema))
    return pa.concat_tables(results)


def _limit_duplicate_vectors(rows: pa.Table, max_copies: int) -> pa.Table:
    """Keep the first ``max_copies`` of each vector. Ties go to the smaller id, so later ones never make the top k."""
    points = _to_matrix(rows["embedding"].combine_chunks())
    _, group_ids = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(), return_inverse=True
    )
    return rows.take(
        np.sort(
            np.argsort(group_ids, kind="stable")[
                concat_ranges(0, np.bincount(group_ids)) < max_copies
            ]
        )
    )
