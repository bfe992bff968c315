"""Validate constraints on a batch's new dimension and fact rows before they become visible to readers.

Every constraint compares values in new rows with values that may already be stored. All constraints are therefore
evaluated in a single job, with one large shuffle that groups equal values and scales with the batch, not the
warehouse. Fact IDs are excluded from that shuffle because their ID tables are already bucketed by ID.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import CALENDAR_ATTRIBUTES
from tillhouse.model.schema import CALENDAR_TABLE, DIMENSIONS, FACTS, Dimension, Fact
from tillhouse.operators.first_wins import count_duplicates
from tillhouse.operators.frames import union_all
from tillhouse.operators.versions import IS_CURRENT, START, VERSION_COLUMNS
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import temporary_scratch
from tillhouse.warehouse.facts import read_parent_rows
from tillhouse.warehouse.store import Batch, StoredTable, WarehouseError

UNIQUE = "unique"
NOT_NULL = "not_null"
REFERENCE = "reference"
KEY_RANGE = "key_range"
_STAR_TABLES = (CALENDAR_TABLE, *(target.table for target in (*DIMENSIONS, *FACTS)))


class Constraint(NamedTuple):
    table: str
    column: str
    check_type: str


class ConstraintError(WarehouseError):
    """Raised when rows violate constraints. ``violations`` maps each constraint to its violation count."""

    def __init__(self, violations: Mapping[Constraint, int]):
        self.violations = dict(violations)
        super().__init__(
            "; ".join(
                f"{table}.{column} fails {check_type} {count} times"
                for (table, column, check_type), count in sorted(violations.items())
            )
        )


class CheckedBatch(Batch):
    """A batch that is rejected in full and recorded as FAILED if any of its rows violates a constraint."""

    _passed: list[StoredTable | None] | None = None

    def check(self) -> None:
        """Validate the batch, unless the star schema tables are unchanged since the last successful check.

        May be called early, concurrently with other work.
        """
        star_tables = [self.tables.get(table) for table in _STAR_TABLES]
        if star_tables == self._passed:
            return
        with temporary_scratch():
            if violation_counts := violations(self):
                raise ConstraintError(violation_counts)
        self._passed = star_tables


def violations(batch: Batch) -> dict[Constraint, int]:
    """Count the batch's new rows that violate each constraint.

    Only the first null or out-of-range value in each row is counted. Foreign keys are checked only against tables
    that exist in the warehouse, so a data mart may omit some.
    """
    changed_targets = [
        target
        for target in (*DIMENSIONS, *FACTS)
        if batch.new_folders.get(target.table)
    ]
    entry_dfs = (
        _calendar_entries(batch, changed_targets) if batch.has(CALENDAR_TABLE) else []
    )

    def build_entries(target: Dimension | Fact) -> list[DataFrame]:
        return (_fact_entries if isinstance(target, Fact) else _dimension_entries)(
            batch, target
        )

    entry_dfs += [
        df
        for dfs in map_concurrently(batch.spark, changed_targets, build_entries)
        for df in dfs
    ]
    if not entry_dfs:
        return {}
    value_counts_df = (
        union_all(entry_dfs)
        .groupBy("rule", "number", "text")
        .agg(
            F.expr("count_if(is_new) AS offered"),
            F.expr("bool_or(NOT is_new) AS is_held"),
        )
    )
    count_sql = f"CASE WHEN endswith(rule, ' {UNIQUE}') THEN offered - int(NOT is_held) WHEN NOT is_held THEN offered END"
    duplicate_dfs = map_concurrently(
        batch.spark,
        [fact for fact in changed_targets if isinstance(fact, Fact)],
        partial(_duplicate_violations, batch),
    )
    results_df = union_all(
        [value_counts_df.selectExpr("rule", f"{count_sql} AS broken"), *duplicate_dfs]
    )
    violation_counts_df = results_df.filter("broken > 0").groupBy("rule").sum("broken")
    return {
        Constraint(*rule.split()): count
        for rule, count in violation_counts_df.collect()
    }


def _duplicate_violations(batch: Batch, fact: Fact) -> DataFrame:
    counts_by_column = {fact.key: count_duplicates(batch.written(fact.table), fact.key)}
    if _ids_are_bucketed(batch, fact):
        counts_by_column[fact.id_column] = batch.repeats_added(fact.id_table)
    return union_all(
        counts_df.selectExpr(
            f"'{fact.table} {column} {UNIQUE}' AS rule", "repeats AS broken"
        )
        for column, counts_df in counts_by_column.items()
    )


def _ids_are_bucketed(batch: Batch, fact: Fact) -> bool:
    """Return whether all new facts were written by ``append_facts``, which copies their IDs to the ID table."""
    return fact.id_table in batch.new_folders and batch.rows_added(
        fact.id_table
    ) == batch.rows_added(fact.table)


def _constraint_entry_sql(
    table: str,
    column: str,
    check_type: str,
    number: str = "NULL",
    text: str = "NULL",
    where: str = "true",
) -> str:
    """Build the SQL for a row's constraint entry. Rows with no value get a null rule and are filtered out later."""
    rule_sql = f"if({where} AND ({number} IS NOT NULL OR {text} IS NOT NULL), '{table} {column} {check_type}', NULL)"
    return f"struct({rule_sql} AS rule, bigint({number}) AS number, string({text}) AS text)"


def _first_violation_sql(
    table: str, required_columns: list[str], conditions: Mapping[tuple[str, str], str]
) -> str:
    """Build the SQL entry for a row's first row-level violation. It matches no stored value, so it always counts."""
    conditions = {
        (column, NOT_NULL): f"{column} IS NULL" for column in required_columns
    } | conditions
    cases = " ".join(
        f"WHEN {condition} THEN '{table} {column} {check_type}'"
        for (column, check_type), condition in conditions.items()
    )
    return f"struct(CASE {cases} END AS rule, bigint(NULL) AS number, string(NULL) AS text)"


def _explode_entries(
    rows: DataFrame, entry_exprs: list[str], is_new: bool = False
) -> DataFrame:
    return rows.selectExpr(
        f"inline(array({', '.join(entry_exprs)}))", f"{is_new} AS is_new"
    ).filter("rule IS NOT NULL")


def _read_existing_rows(batch: Batch, table: str) -> DataFrame:
    return batch.read_folders(
        table, batch.tables[table].folders.keys() - batch.new_folders[table]
    )


def _date_key_columns(batch: Batch, table: str) -> list[str]:
    columns = batch.tables[table].columns if batch.has(CALENDAR_TABLE) else []
    return [
        column
        for column in columns
        if column.endswith("date_key") and column not in VERSION_COLUMNS
    ]


def _calendar_entries(
    batch: Batch, changed_targets: list[Dimension | Fact]
) -> list[DataFrame]:
    entry_dfs = []
    if batch.new_folders.get(CALENDAR_TABLE):
        unique_expr = _constraint_entry_sql(
            CALENDAR_TABLE, "date_key", UNIQUE, "date_key"
        )
        not_null_expr = _first_violation_sql(
            CALENDAR_TABLE, list(CALENDAR_ATTRIBUTES), {}
        )
        entry_dfs.append(
            _explode_entries(
                batch.written(CALENDAR_TABLE), [unique_expr, not_null_expr], is_new=True
            )
        )
        entry_dfs.append(
            _explode_entries(_read_existing_rows(batch, CALENDAR_TABLE), [unique_expr])
        )
    foreign_keys = [
        (target.table, column)
        for target in changed_targets
        for column in _date_key_columns(batch, target.table)
    ]
    if date_exprs := [
        _constraint_entry_sql(table, column, REFERENCE, "date_key")
        for table, column in foreign_keys
    ]:
        entry_dfs.append(_explode_entries(batch.read(CALENDAR_TABLE), date_exprs))
    return entry_dfs


def _dimension_entries(batch: Batch, dimension: Dimension) -> list[DataFrame]:
    table = dimension.table
    key = dimension.key
    id_column = dimension.id_column
    new_df = batch.written(dimension.table)
    unique_exprs = [_constraint_entry_sql(table, key, UNIQUE, key)]
    required_columns = [key, id_column]
    if dimension.tracked:
        unique_exprs.append(
            _constraint_entry_sql(
                table, f"{id_column}+{START}", UNIQUE, START, id_column
            )
        )
        required_columns += [START, IS_CURRENT]
    current_filter = f"{IS_CURRENT} = 1" if dimension.tracked else "true"
    unique_exprs.append(
        _constraint_entry_sql(
            table, id_column, UNIQUE, text=id_column, where=current_filter
        )
    )
    date_exprs = [
        _constraint_entry_sql(table, column, REFERENCE, column)
        for column in _date_key_columns(batch, table)
    ]
    violation_expr = _first_violation_sql(
        table, required_columns, {(key, KEY_RANGE): f"{key} < 0"}
    )
    entry_dfs = [
        _explode_entries(
            new_df, [*unique_exprs, *date_exprs, violation_expr], is_new=True
        )
    ]
    if table in batch.tables_before:
        existing_df = _read_existing_rows(batch, table)
        entry_dfs.append(
            _explode_entries(
                existing_df.join(new_df.select(key), key, "left_semi"), unique_exprs[:1]
            )
        )
        entry_dfs.append(
            _explode_entries(
                existing_df.join(new_df.select(id_column), id_column, "left_semi"),
                unique_exprs[1:],
            )
        )
    return entry_dfs


def _fact_entries(batch: Batch, fact: Fact) -> list[DataFrame]:
    table = fact.table
    id_column = fact.id_column
    new_df = batch.written(fact.table)
    previous_table = batch.tables_before.get(table)
    entry_dfs = []
    entry_exprs = [
        _constraint_entry_sql(table, column, REFERENCE, column)
        for column in _date_key_columns(batch, table)
    ]
    required_columns = [fact.key, id_column, *fact.required]
    # Surrogate keys increase monotonically, so a key above the previous maximum cannot collide with an existing one.
    violation_conditions = {
        (
            fact.key,
            KEY_RANGE,
        ): f"{fact.key} <= {previous_table.last_key if previous_table else 0}"
    }
    if not _ids_are_bucketed(batch, fact):
        entry_exprs.append(
            _constraint_entry_sql(table, id_column, UNIQUE, text=id_column)
        )
        if previous_table:
            entry_dfs.append(
                _explode_entries(
                    batch.matching(fact.id_table, new_df, before=True), entry_exprs[-1:]
                )
            )

    for dimension in (
        dimension for dimension in fact.dimensions if batch.has(dimension.table)
    ):
        key = dimension.key
        last_key = batch.last_key(dimension.table)
        required_columns.append(key)
        if batch.row_count(dimension.table) == last_key + 1:
            # Keys are unique, so this row count means they are contiguous and a range check is sufficient.
            violation_conditions[key, REFERENCE] = f"{key} NOT BETWEEN 0 AND {last_key}"
        else:
            entry_exprs.append(_constraint_entry_sql(table, key, REFERENCE, key))
            entry_dfs.append(
                _explode_entries(batch.read(dimension.table), entry_exprs[-1:])
            )
    if fact.parent:
        required_columns += [fact.parent.key, fact.parent.id_column]
        entry_exprs.append(
            _constraint_entry_sql(
                table,
                fact.parent.key,
                REFERENCE,
                fact.parent.key,
                fact.parent.id_column,
            )
        )
        entry_dfs.append(
            _explode_entries(read_parent_rows(batch, fact, new_df), entry_exprs[-1:])
        )
    return [
        *entry_dfs,
        _explode_entries(
            new_df,
            [
                *entry_exprs,
                _first_violation_sql(table, required_columns, violation_conditions),
            ],
            is_new=True,
        ),
    ]
