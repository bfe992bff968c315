"""Ordered window operations that scale to groups of any size.

A plain window would process a whole group in one task. Instead, rows are range-partitioned by (group, order)
into partitions of similar size, so that a large group spans many partitions. Each partition is processed
independently, and state from earlier partitions is passed on by broadcasting only one summary row per partition.

The ``group_by`` and ``order_by`` columns must be non-null and together must uniquely identify each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.numbering import compute_block_offsets
from tillhouse.sources.folders import materialise

PARTITION_ID = "_slice"
# Leaves headroom for sums and differences within Spark's 38-digit precision, beyond which it reduces the scale.
BALANCE_TYPE = "decimal(34,10)"


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    df = _range_partition(df, group_by, order_by)
    offsets = compute_block_offsets(df, PARTITION_ID, within=group_by).filter(
        "_before > 0"
    )
    row_number = F.row_number().over(_partition_window(group_by, order_by))
    numbered = df.withColumn(output_col, row_number).join(
        F.broadcast(offsets), [PARTITION_ID, *group_by], "left"
    )
    return numbered.withColumn(
        output_col, F.zeroifnull("_before") + F.col(output_col)
    ).drop(PARTITION_ID, "_before")


def with_previous_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a struct of the previous row's ``order_by`` and ``columns``; null for a group's first row."""
    df = _range_partition(df, group_by, order_by)
    values = F.struct(*order_by, *columns)
    last_rows = df.groupBy(PARTITION_ID).agg(
        F.max(F.struct(*group_by, values.alias("_values"))).alias("last")
    )
    boundary_rows = last_rows.select(
        F.lead(PARTITION_ID).over(Window.orderBy(PARTITION_ID)).alias(PARTITION_ID),
        "last.*",
    )
    previous = F.lag(values).over(_partition_window(group_by, order_by))
    lagged = df.withColumn(output_col, previous).join(
        F.broadcast(boundary_rows), [PARTITION_ID, *group_by], "left"
    )
    return lagged.withColumn(output_col, F.coalesce(output_col, "_values")).drop(
        PARTITION_ID, "_values"
    )


def with_floored_balance(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    opening_col: str,
    change_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with a running balance per group, floored at 0.

    The balance starts at the first row's ``opening_col`` and adds each row's ``change_col``.
    Unrolling ``balance = max(0, balance + change)`` gives ``total - min(-opening, lowest)``, where ``total`` is the
    running sum of the changes and ``lowest`` is its running minimum. Both can be carried across partitions.
    """
    window = _partition_window(group_by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def with_running_totals(input_df: DataFrame) -> DataFrame:
        totals = input_df.withColumns(
            {
                "_total": F.sum(change_col).over(window).cast(BALANCE_TYPE),
                "_opening": F.first(opening_col).over(window),
            }
        )
        return totals.withColumn("_lowest", F.min("_total").over(window))

    df = _range_partition(df, group_by, order_by)
    last_groups = (
        df.groupBy(PARTITION_ID)
        .agg(F.max(F.struct(*group_by)).alias("last"))
        .select(PARTITION_ID, "last.*")
    )
    summaries = (
        with_running_totals(
            df.join(F.broadcast(last_groups), [PARTITION_ID, *group_by], "left_semi")
        )
        .groupBy(PARTITION_ID, *group_by)
        .agg(
            F.sum(change_col).cast(BALANCE_TYPE).alias("_total"),
            F.min("_lowest").alias("_lowest"),
            F.min("_opening").alias("_opening"),
        )
    )
    balances = with_running_totals(df).join(
        F.broadcast(_carry_forward_balances(summaries, group_by)),
        [PARTITION_ID, *group_by],
        "left",
    )
    balance = F.expr("_total - least(-coalesce(_carried, _opening), _lowest)")
    return balances.withColumn(output_col, balance).drop(
        PARTITION_ID, "_total", "_opening", "_lowest", "_carried"
    )


def _carry_forward_balances(summaries: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Given a summary of each partition's last group, compute that group's opening balance in the next partition."""
    window = Window.partitionBy(*group_by).orderBy(PARTITION_ID)
    totals = summaries.withColumn(
        "_overall", F.sum("_total").over(window).cast(BALANCE_TYPE)
    )
    running_min = F.min(F.expr("_overall - _total + _lowest").cast(BALANCE_TYPE)).over(
        window
    )
    balance = F.col("_overall") - F.least(
        -F.first("_opening").over(window), running_min
    )
    return totals.withColumn("_carried", balance.cast(BALANCE_TYPE)).select(
        F.lead(PARTITION_ID).over(Window.orderBy(PARTITION_ID)).alias(PARTITION_ID),
        *group_by,
        "_carried",
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Spark picks range boundaries by sampling. Materialise so that later passes and retries see the same partitions.
    partitioned = df.repartitionByRange(*group_by, *order_by)
    return materialise(
        partitioned.withColumn(PARTITION_ID, F.spark_partition_id()), "slices"
    )


def _partition_window(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(
        F.xxhash64(PARTITION_ID, *group_by), PARTITION_ID, *group_by
    ).orderBy(*order_by)
