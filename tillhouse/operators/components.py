"""Connected components for arbitrary graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.folders import materialise, materialise_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return the ``component`` id of each ``node`` that is connected to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each iteration merges every node into its lowest-ranked neighbour under a new pseudo-random ranking
    and drops the resulting self-loops. An iteration removes a constant fraction of the nodes on average, so even
    a long chain converges in a logarithmic number of iterations. Neighbours are aggregated to their minimum before
    any shuffle and never collected into lists. Each iteration is materialised to truncate lineage, and only the
    final result is retained.
    """
    return materialise_result(
        edges.sparkSession, lambda: _contract_graph(edges), "components"
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings: list[DataFrame] = []
    edges = materialise(_normalise_edges(edges), "edges")
    while not edges.isEmpty():
        mappings.append(
            materialise(_min_neighbours(edges, seed=len(mappings)), "mergers")
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1], edges), "b", mappings[-1], edges
        )
        edges = materialise(_normalise_edges(contracted), "edges")

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        prev_mapping = mappings.pop()
        components = materialise(
            _relabel_nodes(prev_mapping, "component", components, prev_mapping),
            "components",
        )
    return components


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
        .toDF("a", "b")
        .distinct()
    )


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"least(struct(xxhash64({seed}, a), a AS id), struct(xxhash64({seed}, b), b AS id))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids from ``mapping``.

    ``stored_df`` has the same values in that column and is scanned to detect skew.
    """
    row_id = F.xxhash64(*df.columns)
    targets = mapping.selectExpr(f"node AS {column}", "component AS _target")
    joined = lookup(
        df.withColumn("_row", row_id),
        targets,
        column,
        "_row",
        key_scan=lambda _: stored_df.withColumn("_row", row_id),
    )
    return joined.withColumn(column, F.coalesce("_target", column)).selectExpr(
        *df.columns
    )
