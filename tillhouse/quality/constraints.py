"""Unique, not-null and foreign key checks. Unlike a database, file storage does not enforce these constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.model.schema import (
    CALENDAR_TABLE,
    DELIVERIES,
    DIMENSIONS,
    FACTS,
    INVENTORY,
    ORDERS,
    PROCUREMENT,
    SALES,
    Fact,
)
from tillhouse.operators.first_wins import count_duplicates
from tillhouse.operators.frames import join_summaries, union_all
from tillhouse.operators.versions import IS_CURRENT, START, VERSION_COLUMNS
from tillhouse.plans.partial import get_or_build_mart
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import materialise
from tillhouse.warehouse.dimensions import current_members
from tillhouse.warehouse.gate import Constraint, ConstraintError
from tillhouse.warehouse.star import open_star_schema

# Columns that must be non-null in each fact table, in addition to its id.
NOT_NULL_COLUMNS = {
    SALES: ("transaction_date",),
    ORDERS: ("order_date",),
    INVENTORY: ("snapshot_date",),
    DELIVERIES: ("online_order_id", "promised_delivery_date", "actual_delivery_date"),
    PROCUREMENT: ("purchase_order_date",),
}

_CHECK_COLUMNS = ("check_type", "column_name")


def constraint_checks(spark: SparkSession, location: str) -> DataFrame:
    """Count constraint violations on the facts' business keys and dates, in both staged and loaded data.

    Raises ``ConstraintError`` if a loaded table has any violations.
    """
    warehouse = get_or_build_mart(spark, location, DIMENSIONS, facts=FACTS)
    star = open_star_schema(spark, location)

    def check_fact(fact: Fact) -> DataFrame:
        reference_dfs = {
            dimension.id_column: current_members(warehouse, dimension).select(
                dimension.id_column
            )
            for dimension in fact.dimensions
            if warehouse.has(dimension.table)
        }
        if fact.parent:
            reference_dfs[fact.parent.id_column] = warehouse.read(
                fact.parent.table
            ).select(fact.parent.id_column)
        staged_df = star.cleaned(
            fact.feed,
            *dict.fromkeys([fact.id_column, *NOT_NULL_COLUMNS[fact], *reference_dfs]),
        )
        count_dfs = [
            _check_constraints(
                df, fact.id_column, NOT_NULL_COLUMNS[fact], reference_dfs
            ).toDF(*_CHECK_COLUMNS, f"{state}_violations")
            for state, df in (
                ("staged", staged_df),
                ("loaded", warehouse.read(fact.table)),
            )
        ]
        return materialise(
            join_summaries(count_dfs, _CHECK_COLUMNS).selectExpr(
                f"'{fact.feed.raw.name}' AS source_table", "*"
            )
        )

    return _raise_on_violations(union_all(map_concurrently(spark, FACTS, check_fact)))


def key_checks(spark: SparkSession, location: str) -> DataFrame:
    """Check the constraints on the keys generated by the load, in every dimension and fact table.

    Surrogate keys must be non-null and unique. Each dimension member must have exactly one current version and no two
    versions with the same start date. Every dimension, order and date foreign key must reference an existing row.

    Returns one row per check; raises ``ConstraintError`` if any check finds a violation.
    """
    warehouse = get_or_build_mart(
        spark, location, DIMENSIONS, facts=FACTS, calendar=True
    )
    dimensions = {
        dimension.table: dimension
        for dimension in DIMENSIONS
        if warehouse.has(dimension.table)
    }
    tables_by_key = {"date_key": CALENDAR_TABLE} | {
        target.key: target.table for target in (*dimensions.values(), *FACTS)
    }

    def check_table(primary_key: str) -> DataFrame:
        table = tables_by_key[primary_key]
        df = warehouse.read(table)
        keys_by_column = {
            name: "date_key" if name.endswith("date_key") else name
            for name in df.columns
        }
        reference_dfs = {
            name: warehouse.read(tables_by_key[key]).select(key)
            for name, key in keys_by_column.items()
            if key in tables_by_key and name not in (primary_key, *VERSION_COLUMNS)
        }
        result_dfs = [_check_constraints(df, primary_key, (), reference_dfs)]
        if table in dimensions:
            result_dfs.append(
                _check_constraints(
                    current_members(warehouse, dimensions[table]),
                    dimensions[table].id_column,
                )
            )
        if START in df.columns:
            result_dfs.append(_version_violations(df, dimensions[table].id_column))
        return materialise(
            union_all(result_dfs).selectExpr(
                f"'{table}' AS table_name",
                *_CHECK_COLUMNS,
                f"{warehouse.row_count(table)}L AS table_rows",
                "violations",
            )
        )

    return _raise_on_violations(
        union_all(map_concurrently(spark, tables_by_key, check_table))
    )


def _version_violations(versions_df: DataFrame, id_column: str) -> DataFrame:
    starts_df = versions_df.groupBy(id_column, START).agg(
        F.count("*").alias("versions"), F.max(IS_CURRENT).alias(IS_CURRENT)
    )
    members_df = starts_df.groupBy(id_column).agg(
        F.expr("sum(versions - 1) AS repeats"), F.max(IS_CURRENT).alias(IS_CURRENT)
    )
    return _count_violations(
        members_df,
        {
            ("unique", f"{id_column}+{START}"): "zeroifnull(sum(repeats))",
            ("has_current", id_column): f"count_if({IS_CURRENT} IS DISTINCT FROM 1)",
        },
    )


def _raise_on_violations(report_df: DataFrame) -> DataFrame:
    """Return the report (one row per check), or raise ``ConstraintError`` if its last column counts any violations."""
    failed_checks = report_df.filter(F.col(report_df.columns[-1]) > 0).collect()
    if failed_checks:
        raise ConstraintError(
            {
                Constraint(table, column, check): count
                for table, check, column, *_, count in failed_checks
            }
        )
    return report_df


def _check_constraints(
    df: DataFrame,
    unique_column: str,
    not_null_columns: tuple[str, ...] = (),
    reference_dfs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count duplicates in ``unique_column``, nulls in it and in ``not_null_columns``, and orphaned foreign keys.

    ``reference_dfs`` maps each foreign key column to its allowed values.
    """
    checks = {
        ("not_null", name): f"count_if({name} IS NULL)"
        for name in (unique_column, *not_null_columns)
    }
    result_dfs = [
        _uniqueness_violations(df, unique_column),
        _count_violations(df, checks),
    ]
    if reference_dfs:
        checks = {
            ("reference", name): f"zeroifnull(sum(if(name = '{name}', uses, 0)))"
            for name in reference_dfs
        }
        result_dfs.append(
            _count_violations(_find_orphan_keys(df, reference_dfs), checks)
        )
    return union_all(result_dfs)


def _uniqueness_violations(df: DataFrame, column: str) -> DataFrame:
    if isinstance(df.schema[column].dataType, IntegralType):
        return _count_violations(
            count_duplicates(df, column), {("unique", column): "repeats"}
        )
    return _count_violations(
        df, {("unique", column): f"count({column}) - count(DISTINCT {column})"}
    )


def _count_violations(
    df: DataFrame, checks: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Evaluate each check's SQL aggregate over ``df`` and return one row per check and column."""
    struct_sql = ", ".join(
        f"struct('{check}', '{column}', {count_sql})"
        for (check, column), count_sql in checks.items()
    )
    summary_df = df.selectExpr(f"array({struct_sql}) AS results")
    return summary_df.selectExpr(
        "inline(results) AS (check_type, column_name, violations)"
    )


def _find_orphan_keys(
    df: DataFrame, reference_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each column ``name`` and ``value`` not in ``reference_dfs``, with ``uses`` counted before the shuffle."""
    map_args = ", ".join(f"'{name}', {name}" for name in reference_dfs)
    foreign_keys_df = df.selectExpr(
        f"explode(map({map_args})) AS (name, value)", "1 AS uses"
    ).filter("value IS NOT NULL")
    parent_key_dfs = [
        keys_df.toDF("value").selectExpr(f"'{name}' AS name", "*", "1 AS held")
        for name, keys_df in reference_dfs.items()
    ]
    grouped_keys = union_all([foreign_keys_df, *parent_key_dfs]).groupBy(
        "name", "value"
    )
    return grouped_keys.agg(
        F.sum("uses").alias("uses"), F.max("held").alias("held")
    ).filter("held IS NULL")
