"""Load fact tables: skip existing rows, resolve dimension keys and append."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.feeds import Feed, Rule
from tillhouse.model.schema import FACTS, MONTH_KEY, UNKNOWN_KEY, Dimension, Fact
from tillhouse.model.staging import format_rule_errors
from tillhouse.operators.lookup import KeyScan, lookup
from tillhouse.operators.sieve import mark_possible_matches, split_by_possible_matches
from tillhouse.operators.sizes import fits_broadcast, fits_one_task
from tillhouse.session import map_concurrently, session_settings
from tillhouse.sources.folders import materialise
from tillhouse.sources.tables import ROW_ID
from tillhouse.warehouse.buckets import (
    BLOCK,
    COPARTITIONED_JOIN_SETTINGS,
    PLACE,
    with_block_ids,
)
from tillhouse.warehouse.dimensions import current_members
from tillhouse.warehouse.logs import lookup_issues
from tillhouse.warehouse.store import Batch, TableLayout, Warehouse

# Persisted on each fact row so that warnings can be logged without repeating the lookups.
FAILED_LOOKUPS = "failed_lookups"
ORDER_NOT_FOUND = "online_order_id not found in loaded online order fact"


def load_facts(
    batch: Batch,
    facts: Sequence[Fact],
    transformed: Callable[[Feed], DataFrame],
    key_scan: Callable[[Feed], KeyScan | None] = lambda feed: None,
) -> list[DataFrame]:
    """Run ``load_fact`` for several facts concurrently, loading each parent before its children."""

    def load_with_children(root_fact: Fact) -> list[DataFrame]:
        ordered_facts = [
            root_fact,
            *(fact for fact in facts if fact.parent is root_fact),
        ]
        return [
            load_fact(batch, fact, transformed(fact.feed), key_scan(fact.feed))
            for fact in ordered_facts
        ]

    root_facts = [fact for fact in facts if fact.parent not in facts]
    with session_settings(batch.spark, COPARTITIONED_JOIN_SETTINGS):
        return [
            warnings
            for results in map_concurrently(batch.spark, root_facts, load_with_children)
            for warnings in results
        ]


def load_fact(
    batch: Batch, fact: Fact, transformed: DataFrame, key_scan: KeyScan | None = None
) -> DataFrame:
    """Append transformed rows with new business keys, and return lookup warnings for all input rows.

    ``key_scan`` is forwarded to ``lookup`` and must cover ``fact.id_column`` for every row. If it is omitted,
    ``transformed`` should be cheap to rescan.
    """
    id_column = fact.id_column
    incoming_ids = (
        key_scan(id_column).select(id_column).distinct() if key_scan else transformed
    )
    key_scan = key_scan or (lambda column: transformed)
    new_rows, existing_rows = transformed, None
    if batch.has(fact.table):
        existing_ids = materialise(
            batch.matching(fact.id_table, incoming_ids).select(id_column), "stored-ids"
        )
        new_rows, existing_rows = _split_new_and_existing(
            transformed, existing_ids, id_column
        )

    if fact.parent:
        parents = read_parent_rows(batch, fact, transformed)
        append_facts(batch, fact, join_parent(new_rows, fact, parents, key_scan))
        return orphan_warnings(transformed, fact, parents, key_scan)

    dimension_keys = member_keys(batch, fact)
    append_facts(
        batch, fact, resolve_dimension_keys(new_rows, dimension_keys, key_scan)
    )
    warnings = dimension_lookup_warnings(batch.written(fact.table), fact)
    if existing_rows is None or not dimension_keys:
        return warnings
    return warnings.union(_existing_row_warnings(existing_rows, fact, dimension_keys))


def append_facts(batch: Batch, fact: Fact, resolved: DataFrame) -> None:
    """Append rows with new surrogate keys, partitioned by month, and update the id table. Call once per batch and fact."""
    date_column = fact.date_column
    # Each task writes one file per month it contains. Repartitioning by month would shuffle the full-width rows.
    with_month_key = resolved.withColumn(
        MONTH_KEY, F.expr(f"year({date_column}) * 100 + month({date_column})")
    )
    batch.append_with_identity(
        fact.table,
        batch.stamped(with_month_key),
        fact.key,
        TableLayout(partition=MONTH_KEY),
    )

    written = batch.written(fact.table)
    inherited_columns = [
        name
        for child in FACTS
        if child.parent is fact
        for name in child.inherited_columns(written.columns)
    ]
    layout = batch.bucketed_by(fact.id_column, batch.row_count(fact.table))
    batch.append(
        fact.id_table,
        written.selectExpr(*dict.fromkeys([fact.id_column, *inherited_columns])),
        layout=layout,
    )


def read_parent_rows(batch: Batch, fact: Fact, df: DataFrame) -> DataFrame:
    """Return a superset of the stored parent rows that ``df`` references, without shuffling those of earlier batches."""
    parent = fact.parent
    if parent.table not in batch.tables_before:
        return batch.read(parent.id_table)
    return materialise(
        batch.matching(parent.id_table, df.select(parent.id_column).distinct()),
        "parents",
    )


def member_keys(warehouse: Warehouse, fact: Fact) -> dict[Dimension, DataFrame]:
    """Return the business and surrogate keys of the current members of each of the fact's loaded dimensions."""
    return {
        dimension: current_members(warehouse, dimension).selectExpr(
            dimension.id_column, dimension.key
        )
        for dimension in fact.dimensions
        if warehouse.has(dimension.table)
    }


def large_dimensions(dimension_keys: Mapping[Dimension, DataFrame]) -> list[Dimension]:
    """Return the dimensions that are too large to broadcast."""
    return [
        dimension
        for dimension, keys in dimension_keys.items()
        if not fits_broadcast(keys)
    ]


def resolve_dimension_keys(
    df: DataFrame, dimension_keys: Mapping[Dimension, DataFrame], key_scan: KeyScan
) -> DataFrame:
    """Add each dimension's surrogate key. Failed lookups get key 0 and are listed in ``FAILED_LOOKUPS``.

    The business key is retained and identifies the same member as the surrogate key, so reports on it need no join.
    Rows stored with a ``PLACE`` column are not shuffled, regardless of dimension size.
    """
    input_columns = [name for name in df.columns if name not in (PLACE, BLOCK)]
    lookup_columns = {}
    large_dims = large_dimensions(dimension_keys) if PLACE in df.columns else []
    if large_dims:
        df = _lookup_keys_by_position(
            df,
            {
                dimension.id_column: dimension_keys[dimension]
                for dimension in large_dims
            },
        )
    for dimension, keys in dimension_keys.items():
        key = dimension.key
        id_column = dimension.id_column
        if dimension not in large_dims:
            df = lookup(df, keys, id_column, ROW_ID, key_scan=key_scan)
        lookup_columns[key] = F.expr(f"coalesce({key}, {UNKNOWN_KEY})")
        lookup_columns[id_column] = F.expr(
            f"if({key} IS NULL, '{dimension.unknown_id}', {id_column})"
        )
    lookup_columns[FAILED_LOOKUPS] = F.nullif(
        format_rule_errors(map(_foreign_key_rule, dimension_keys)), F.lit("")
    )
    return df.withColumns(lookup_columns).selectExpr(
        *dict.fromkeys([*input_columns, *lookup_columns])
    )


def join_parent(
    df: DataFrame, fact: Fact, parent_rows: DataFrame, key_scan: KeyScan
) -> DataFrame:
    """Add the columns that each row inherits from its parent. Orphan rows are dropped."""
    parents = parent_rows.selectExpr(*fact.inherited_columns(parent_rows.columns))
    joined = lookup(df, parents, fact.parent.id_column, ROW_ID, "inner", key_scan)
    return joined.selectExpr(*dict.fromkeys([*df.columns, *parents.columns]))


def dimension_lookup_warnings(resolved: DataFrame, fact: Fact) -> DataFrame:
    """Return an issue log entry for each row with a failed dimension lookup."""
    return lookup_issues(
        resolved.filter(F.isnotnull(FAILED_LOOKUPS)), fact.feed, F.col(FAILED_LOOKUPS)
    )


def orphan_warnings(
    df: DataFrame, fact: Fact, parent_rows: DataFrame, key_scan: KeyScan
) -> DataFrame:
    """Return an issue log entry for each row whose parent is missing from ``parent_rows``."""
    parent_id = fact.parent.id_column
    joined = lookup(
        df,
        parent_rows.selectExpr(parent_id, "true AS _found"),
        parent_id,
        ROW_ID,
        key_scan=key_scan,
    )
    return lookup_issues(
        joined.filter("_found IS NULL"), fact.feed, F.lit(ORDER_NOT_FOUND)
    )


def _split_new_and_existing(
    df: DataFrame, existing_ids: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into new and already loaded rows. Only possible matches are shuffled, however many ids exist."""
    if fits_one_task(existing_ids):
        new_rows, existing_rows = (
            df.join(existing_ids, id_column, how) for how in ("left_anti", "left_semi")
        )
        return new_rows.selectExpr(*df.columns), existing_rows
    definitely_new, possible_matches = split_by_possible_matches(
        df, existing_ids, id_column
    )
    existing_rows = possible_matches.join(existing_ids, id_column, "left_semi")
    if PLACE in df.columns:
        # A union would lose the bucket partitioning and force the downstream lookups to shuffle full rows.
        new_rows = df.join(
            with_block_ids(existing_rows.select(PLACE)).hint("shuffle_hash"),
            [BLOCK, PLACE],
            "left_anti",
        )
    else:
        new_rows = definitely_new.unionByName(
            possible_matches.join(existing_ids, id_column, "left_anti")
        )
    return new_rows.selectExpr(*df.columns), existing_rows


def _lookup_keys_by_position(
    bucketed: DataFrame, keys_by_id_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up surrogate keys using only row positions and business keys, then join them back to the bucketed rows."""
    resolved_keys = bucketed.select(PLACE, *keys_by_id_column)
    for id_column, keys in keys_by_id_column.items():
        resolved_keys = lookup(
            resolved_keys, keys, id_column, PLACE, key_scan=lambda column: bucketed
        ).drop(id_column)
    return bucketed.join(
        with_block_ids(resolved_keys).hint("shuffle_hash"), [BLOCK, PLACE], "left"
    )


def _existing_row_warnings(
    existing_rows: DataFrame, fact: Fact, dimension_keys: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return lookup warnings for already loaded rows. Large dimensions are prefiltered to reduce the shuffle."""
    df, candidate_keys = existing_rows.select(
        ROW_ID, fact.id_column, *(dim.id_column for dim in dimension_keys)
    ), dict(dimension_keys)
    if large_dims := large_dimensions(dimension_keys):
        df = materialise(df, "sent-again")
    for dimension in large_dims:
        flagged = mark_possible_matches(
            dimension_keys[dimension], df, dimension.id_column, "_named"
        )
        candidate_keys[dimension] = flagged.filter("_named").drop("_named")
    return dimension_lookup_warnings(
        resolve_dimension_keys(df, candidate_keys, lambda column: df), fact
    )


def _foreign_key_rule(dimension: Dimension) -> Rule:
    comparison_op = "IS DISTINCT FROM" if dimension.reference_required else "!="
    unmatched_condition = f"{dimension.key} IS NULL AND {dimension.id_column} {comparison_op} '{dimension.unknown_id}'"
    return Rule(
        f"{dimension.id_column} not found", unmatched_condition, (dimension.id_column,)
    )
