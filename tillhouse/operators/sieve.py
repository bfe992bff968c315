"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match in a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is capped at 2^18 64-bit words, so the false positive rate grows with the number of keys.
_WORD_BITS = 18


def mark_possible_matches(
    df: DataFrame, keys_df: DataFrame, key: str, flag: str
) -> DataFrame:
    """Set ``flag`` on every row whose ``key`` is in ``keys_df``, without shuffling or dropping rows of ``df``.

    False positives are possible. The key must have the same type on both sides. Null keys are never flagged.
    """
    key_hash = f"xxhash64({key})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _WORD_BITS})"
    mask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    joined = df.join(F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left")
    return joined.selectExpr(
        *df.columns, f"{key} IS NOT NULL AND (_bits & {mask}) <=> {mask} AS {flag}"
    )


def split_by_possible_matches(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely not in ``keys_df`` and the rest. Neither part is shuffled."""
    marked = mark_possible_matches(df, keys_df, key, "_possible")
    return marked.filter("NOT _possible").drop("_possible"), marked.filter(
        "_possible"
    ).drop("_possible")


def split_by_possible_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` are definitely unique and possible duplicates.

    Null keys are treated as equal. Only the keys are shuffled, after partial aggregation.
    """
    key_hash = F.xxhash64(*keys).alias("_hash")
    duplicate_hashes = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .select(key_hash)
    )
    unique, candidates = split_by_possible_matches(
        df.select("*", key_hash), duplicate_hashes, "_hash"
    )
    return unique.drop("_hash"), candidates.drop("_hash")
