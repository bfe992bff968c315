"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

This is the grouped prefix join of Bouros, Ge and Mamoulis ("Spatio-textual similarity joins", 2012), with the length
and position filters of Xiao, Wang, Lin and Yu ("Efficient similarity joins for near duplicate detection", 2008).
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import counts_to_offsets, unpack_int_columns
from tillhouse.llm.components import find_connected_components
from tillhouse.llm.corpus import select_documents_by_id
from tillhouse.llm.shingle_sets import build_shingle_sets
from tillhouse.operators.lookup import lookup
from tillhouse.sources.folders import materialise

# Approximate total number of shingles in the sets that one task verifies probes against.
SHINGLES_PER_SHARD = 1_000_000


def near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per row.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. A document's set contains its distinct shingles
    of ``width`` words, or a single shingle of all its words if it is shorter. Two documents share an edge if the
    Jaccard similarity of their sets is at least ``threshold``. Nothing is sampled or capped.

    Sets with the same size and prefix form a group, and only groups with overlapping prefixes can match. To avoid
    quadratic comparisons in large near-duplicate clusters, the join runs in two passes. The first compares each group
    with one hub per prefix shingle, which connects most clusters. The second filters all group pairs, but only expands
    and verifies members that are not yet connected. The resulting components are the same as for the full join.

    Text that is null or has no words has an empty set and matches nothing. Each row is a separate document, so
    repeated rows are duplicates. Rows with a null id are matched as usual; a component with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(10_000)
    shingle_sets = materialise(build_shingle_sets(documents, width, similarity), "sets")
    candidate_sets = shingle_sets.filter("twins IS NOT NULL")
    groups, members = _group_sets(candidate_sets)
    num_shingles = members.agg(F.sum("shared")).first()[0] or 0
    shards = max(
        math.ceil(num_shingles / SHINGLES_PER_SHARD),
        documents.sparkSession.sparkContext.defaultParallelism,
    )

    hub_edges = _verified(
        _get_hub_candidate_pairs(groups, members, similarity),
        members,
        similarity,
        shards,
    )
    assignments = _assign_components(members, hub_edges)
    cross_component_edges = _verified(
        _get_cross_component_pairs(groups, assignments, similarity),
        members,
        similarity,
        shards,
    )
    if not cross_component_edges.isEmpty():
        assignments = _assign_components(
            members, hub_edges.union(cross_component_edges)
        )

    rows = candidate_sets.select("row_id", "doc_id", "size", "twins")
    rows = materialise(
        lookup(
            rows, assignments.select("twins", "component"), "twins", "row_id", "inner"
        ),
        "rows",
    )
    component_ids = materialise(
        rows.groupBy("component").agg(F.min("doc_id").alias("component_id")), "names"
    )
    labelled = lookup(rows, component_ids, "component", "row_id", "inner").select(
        "doc_id", "size", "component_id"
    )
    singletons = shingle_sets.filter("twins IS NULL").selectExpr(
        "doc_id", "size", "doc_id AS component_id"
    )
    return labelled.union(singletons).withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id in each ``near_duplicates`` component. Rows with a null id are dropped."""
    return select_documents_by_id(
        documents,
        near_duplicates(documents, width, threshold).filter("doc_id = component_id"),
    )


def _group_sets(candidate_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the groups and their members, deduplicating identical sets. A group's id is its smallest ``node``."""
    group_keys = ["size", "shared", "prefix"]
    nodes = candidate_sets.groupBy("twins").agg(
        F.min("row_id").alias("node"),
        *(F.first(name).alias(name) for name in [*group_keys, "tokens"]),
    )
    groups = materialise(
        candidate_sets.groupBy(*group_keys).agg(F.min("row_id").alias("group")),
        "groups",
    )
    return groups, materialise(nodes.join(groups, group_keys).drop("prefix"), "members")


def _build_prefix_postings(groups: DataFrame) -> DataFrame:
    """Return one row per prefix ``token``, where ``rest`` counts the set's shingles from that token onwards."""
    exploded = groups.select("*", F.posexplode("prefix").alias("place", "token"))
    return exploded.withColumn("rest", F.col("shared") - F.col("place")).drop(
        "prefix", "place"
    )


def _passes_length_position_filter(similarity: Fraction) -> Column:
    """Build a predicate for whether two sets whose first common token is this one can still reach the threshold."""
    max_overlap = F.least("rest", "other_rest")
    return (
        max_overlap * similarity.denominator
        >= (F.col("size") + F.col("other_size") - max_overlap) * similarity.numerator
    )


def _get_hub_candidate_pairs(
    groups: DataFrame, members: DataFrame, similarity: Fraction
) -> DataFrame:
    """Pair each member with the first member of its own group and of the hub for each of its prefix tokens.

    A token's hub is the group with the largest fraction of its set remaining, which is most likely the original.
    """
    postings = _build_prefix_postings(groups)
    hub = F.max(
        F.struct((F.col("rest") / F.col("size")).alias("part"), "group", "size", "rest")
    )
    hubs = (
        postings.groupBy("token")
        .agg(hub.alias("hub"), F.count("*").alias("groups"))
        .filter("groups > 1")
    )
    hubs = hubs.selectExpr(
        "token", "hub.group AS a", "hub.size AS other_size", "hub.rest AS other_rest"
    )
    hub_matches = lookup(
        postings, materialise(hubs, "hubs"), "token", "group", "inner"
    ).filter(_passes_length_position_filter(similarity))
    group_pairs = (
        hub_matches.select("a", "group")
        .union(groups.selectExpr("group AS a", "group"))
        .distinct()
    )
    return (
        group_pairs.join(members.selectExpr("group", "node AS b"), "group")
        .filter("a != b")
        .select("a", "b")
    )


def _assign_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    assignments = members.select("twins", "node", "group").join(
        find_connected_components(edges), "node", "left"
    )
    return materialise(
        assignments.withColumn("component", F.coalesce("component", "node")), "placed"
    )


def _get_cross_component_pairs(
    groups: DataFrame, assignments: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return all member pairs from different components whose groups pass the prefix, length and position filters.

    The smaller set of each pair is indexed, which allows a shorter prefix. Probes are first joined to one summary
    row per token and component, so the groups in a probe's own component are never enumerated.
    """
    probes = _build_prefix_postings(
        groups.join(assignments.select("group", "component").distinct(), "group")
    )
    index = probes.selectExpr(
        "token",
        *(f"{name} AS other_{name}" for name in ("group", "component", "size", "rest")),
    )
    overlap_denominator = similarity.denominator + similarity.numerator
    index = index.filter(
        F.col("other_rest") * overlap_denominator
        >= F.col("other_size") * 2 * similarity.numerator
    )
    component_bounds = index.groupBy("token", "other_component").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    is_other_smaller = F.expr(
        "other_size < size OR other_size = size AND other_component < component"
    )
    is_candidate = (
        (F.col("component") != F.col("other_component"))
        & is_other_smaller
        & _passes_length_position_filter(similarity)
    )
    candidate_probes = (
        probes.join(materialise(component_bounds, "index"), "token")
        .filter(is_candidate)
        .drop("other_size", "other_rest")
    )
    group_pairs = candidate_probes.join(index, ["token", "other_component"]).filter(
        is_candidate
    )
    group_pairs = group_pairs.select(
        "group", "component", "other_group", "other_component"
    ).distinct()

    probe_members = assignments.selectExpr("group", "component", "node AS a")
    index_members = assignments.selectExpr(
        "group AS other_group", "component AS other_component", "node AS b"
    )
    member_pairs = group_pairs.join(probe_members, ["group", "component"]).join(
        index_members, ["other_group", "other_component"]
    )
    return member_pairs.select("a", "b")


def _verified(
    pairs: DataFrame, members: DataFrame, similarity: Fraction, shards: int
) -> DataFrame:
    """Materialise the candidate pairs ``(a, b)`` that meet the similarity threshold.

    Each probe set is shuffled once to each shard that contains any of its candidates.
    """

    def shard_id(node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), F.lit(shards)).alias("shard")

    candidates_by_shard = pairs.groupBy("a", shard_id("b")).agg(
        F.collect_list("b").alias("partners")
    )
    probes = candidates_by_shard.join(
        members.selectExpr("node AS a", "size AS a_size", "tokens AS a_tokens"), "a"
    )
    targets = members.select(shard_id("node"), "node", "size", "tokens")
    cogrouped = (
        probes.repartition(shards, "shard")
        .groupBy("shard")
        .cogroup(targets.repartition(shards, "shard").groupBy("shard"))
    )
    return materialise(
        cogrouped.applyInArrow(
            lambda a, b: _find_similar_pairs(a, b, similarity), "a long, b long"
        ),
        "links",
    )


def _find_similar_pairs(
    probes: pa.Table, targets: pa.Table, similarity: Fraction
) -> pa.Table:
    targets = targets.sort_by("node")
    target_nodes = targets["node"].to_numpy()
    target_sizes = targets["size"].to_numpy()
    target_sets = (
        [unpack_int_columns(tokens, 1)[0] for tokens in targets["tokens"].to_pylist()]
        if len(probes)
        else []
    )
    edges = [np.zeros((2, 0), np.int64)]
    for node, size, tokens, candidates in zip(
        *(probes[name] for name in ("a", "a_size", "a_tokens", "partners"))
    ):
        probe_tokens, candidate_indices = unpack_int_columns(tokens.as_py(), 1)[
            0
        ], np.searchsorted(target_nodes, candidates.values.to_numpy())
        candidate_tokens = np.concatenate([target_sets[i] for i in candidate_indices])
        is_common = (
            probe_tokens.take(
                np.searchsorted(probe_tokens, candidate_tokens), mode="clip"
            )
            == candidate_tokens
        )
        overlap = np.add.reduceat(
            is_common,
            counts_to_offsets([len(target_sets[i]) for i in candidate_indices])[:-1],
            dtype=np.int64,
        )
        union = size.as_py() + target_sizes[candidate_indices] - overlap
        matched_nodes = target_nodes[
            candidate_indices[
                overlap * similarity.denominator >= union * similarity.numerator
            ]
        ]
        edges.append(
            np.stack([np.full_like(matched_nodes, node.as_py()), matched_nodes])
        )
    return pa.table(list(np.concatenate(edges, axis=1)), names=["a", "b"])
