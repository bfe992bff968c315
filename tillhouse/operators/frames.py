"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def join_summaries(
    summaries: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Combine summaries that each have one row per key, like a null-safe full outer join but in one shuffle."""
    unioned = union_all(summaries)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def top_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits at most ``n`` rows."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a local relation from a few constant rows, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pyarrow.table(columns), struct_type)


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` so that later filters reuse their computed values.

    Spark pushes a filter below a projection by inlining the projected expression into every condition that
    references it, which would parse a date or number many times. It does not do so across a generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")
