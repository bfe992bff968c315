"""Gapless numbering without a global sort: count the rows of each block, then number within blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizes import is_tiny
from tillhouse.session import shuffle_partitions

BUCKET = "_bucket"
BUCKETS_PER_TASK = 4


def repartition_by_bucket(df: DataFrame, id_column: str) -> DataFrame:
    """Partition rows by ``BUCKET``, the leading bits of their id's hash. Windows by bucket need no further shuffle."""
    num_bits = (BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    df = df.withColumn(
        BUCKET, F.expr(f"shiftright(xxhash64({id_column}), {64 - num_bits})")
    )
    return df.coalesce(1) if is_tiny(df) else df.repartition(BUCKET)


def compute_block_offsets(
    df: DataFrame, block_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each block's offset as ``_before``: the row count of preceding blocks in the same ``within`` group."""
    counts = df.groupBy(*within, block_col).count()
    window = Window.partitionBy(*within).orderBy(block_col)
    return counts.select(
        *within,
        block_col,
        (F.sum("count").over(window) - F.col("count")).alias("_before"),
    )


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    id_column: str,
    last_key: int,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive surrogate keys after ``last_key`` to the rows whose ``key`` is null.

    ``df`` must be bucketed by ``repartition_by_bucket``. Keys are ordered by id hash, id and ``tiebreakers``,
    so they are deterministic across task retries and cluster sizes. Only one row per bucket is broadcast.
    """
    offsets = compute_block_offsets(df.filter(F.isnull(key)), BUCKET)
    nulls_first_window = Window.partitionBy(BUCKET).orderBy(
        key, F.xxhash64(id_column), id_column, *tiebreakers
    )
    new_key = F.col("_before") + F.row_number().over(nulls_first_window) + last_key
    with_offsets = df.join(F.broadcast(offsets), BUCKET, "left")
    return with_offsets.withColumn(key, F.coalesce(key, new_key)).drop(
        BUCKET, "_before"
    )
