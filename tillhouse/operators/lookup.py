"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizes import fits_broadcast
from tillhouse.session import shuffle_partitions

# Key frequencies are estimated by sampling one in this many rows.
SAMPLING_STEP = 500
# Target number of rows per salt value of a skewed key.
ROWS_PER_SALT = 10_000
# Caps the broadcast list of skewed keys. Less frequent keys are still joined, without salting.
MAX_SALTED_KEYS = 10_000

# Given the name of a key column, returns a DataFrame with that column and the row id.
KeyScan = Callable[[str], DataFrame]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: str,
    how: str = "left",
    key_scan: KeyScan | None = None,
    on_demand: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per ``key``. ``how`` is left or inner.

    The lookup table is broadcast if it passes the size check. Otherwise both sides are shuffled: rows with a
    skewed key are salted by ``row_id``, and the matching lookup row is replicated for each salt value.
    The choice of skewed keys affects only load balancing, never the result. So if ``df`` is expensive to
    compute, ``key_scan`` may return a cheaper DataFrame with ``row_id`` and roughly the same keys.

    With ``on_demand``, Spark can eliminate the left join to a large ``lookup_df`` when a query uses none of its
    columns. This requires provably unique keys, which adds an aggregate over ``lookup_df`` to queries that do use it.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)

    skewed_keys = F.broadcast(
        find_skewed_keys(key_scan(key) if key_scan else df, key, row_id)
    )
    # Null keys never match, so their rows can go to any partition.
    row_salt = (
        f"if({key} IS NULL, hash({row_id}), pmod(hash({row_id}), coalesce(_salts, 1)))"
    )
    lookup_salts = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    salted = (
        df.join(skewed_keys, key, "left")
        .withColumn("_salt", F.expr(row_salt))
        .drop("_salts")
    )
    replicated = (
        lookup_df.join(skewed_keys, key, "left")
        .withColumn("_salt", F.expr(lookup_salts))
        .drop("_salts")
    )
    if on_demand:
        replicated = replicated.dropDuplicates(["_salt", key])
    return salted.join(replicated, ["_salt", key], how).drop("_salt")


def find_skewed_keys(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return up to ``MAX_SALTED_KEYS`` keys that appear skewed in a sample, each with its salt count in ``_salts``."""
    # Hash-based sampling is deterministic, so both sides of the join and any retried task get the same result.
    sample = df.filter(
        f"pmod(xxhash64({row_id}), {SAMPLING_STEP}) = 0 AND {key} IS NOT NULL"
    )
    max_salts = 4 * shuffle_partitions(df.sparkSession)
    num_salts = F.expr(
        f"int(least(ceil(count(*) * {SAMPLING_STEP} / {ROWS_PER_SALT}), {max_salts}))"
    )
    skewed_keys = (
        sample.groupBy(key)
        .agg(num_salts.alias("_salts"), F.count("*").alias("_sampled"))
        .filter("_salts > 1")
    )
    return (
        skewed_keys.orderBy(F.desc("_sampled"), key)
        .limit(MAX_SALTED_KEYS)
        .drop("_sampled")
    )


def exclude_existing_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``existing_df``. The key must be unique on both sides.

    A small batch is first matched against the existing keys with a broadcast semi join, so that the
    ever-growing existing table needs only a single-column scan and no shuffle.
    """
    existing_keys = existing_df.select(key)
    batch_keys = df.select(key)
    if fits_broadcast(batch_keys) and not fits_broadcast(existing_keys):
        existing_keys = F.broadcast(
            existing_keys.join(F.broadcast(batch_keys), key, "left_semi")
        )
    return df.join(existing_keys, key, "left_anti")
