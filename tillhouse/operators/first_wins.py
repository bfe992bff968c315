"""Deduplication that keeps or flags the first row per key. Null keys are treated as equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import find_skewed_keys
from tillhouse.operators.sizes import fits_one_task, max_packed_broadcast_bytes

# The bitmap has one bit per row: 64 consecutive row ids form a word, and 64 words form a block.
_WORD_BYTES, _BLOCK_BYTES = 9, 96


def keep_first_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark applies a row number limit both before and after the shuffle, so each input task shuffles one
    row per key regardless of the number of duplicates. The hash precedes the keys so that the sort
    compares a single number instead of business ids, which tend to share a long prefix.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return (
        rows.withColumn("_copy", F.row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def mark_first_rows(
    rows: DataFrame, keys: Sequence[str], row_id: str, flag: str, contends: str = "true"
) -> DataFrame:
    """Keep all ``rows`` and set ``flag`` on the first row per key that satisfies the ``contends`` predicate.

    Rows are shuffled once, by key. Skewed keys, including the null key, are handled separately: an aggregate finds
    their first rows, and salting spreads their rows across tasks. The choice of skewed keys never affects the result.
    """
    eligible_id = f"if({contends}, {row_id}, NULL)"
    if fits_one_task(rows):
        return _mark_min_per_key(rows, keys, eligible_id, flag)

    keyed = rows.withColumn("_key", F.struct(*keys))
    skewed = keyed.join(
        F.broadcast(find_skewed_keys(keyed, "_key", row_id)), "_key", "left_semi"
    )
    first_ids = skewed.groupBy("_key").agg(
        F.expr(f"min({eligible_id}) AS _winner"), F.expr("true AS _frequent")
    )
    salted = keyed.join(F.broadcast(first_ids), "_key", "left").selectExpr(
        "*", f"if(_frequent, {row_id}, NULL) AS _salt"
    )
    marked = _mark_min_per_key(
        salted,
        [*keys, "_salt"],
        f"if(_frequent, if({row_id} = _winner, 0, NULL), {eligible_id})",
        flag,
    )
    return marked.selectExpr(*rows.columns, flag)


def _mark_min_per_key(
    rows: DataFrame, keys: Sequence[str], order_expr: str, flag: str
) -> DataFrame:
    keys_sql = ", ".join(keys)
    row_number = f"row_number() OVER (PARTITION BY xxhash64({keys_sql}), {keys_sql} ORDER BY {order_expr} NULLS LAST)"
    return rows.selectExpr(
        "*", f"{order_expr} IS NOT NULL AND {row_number} = 1 AS {flag}"
    )


def mark_lone_rows(
    rows: DataFrame, keys: Sequence[str], row_id: str, flag: str, contends: str = "true"
) -> DataFrame:
    """Like ``mark_first_rows``, for rows whose ``keys`` are known to be unique."""
    return rows.selectExpr("*", f"if({contends}, {row_id}, NULL) IS NOT NULL AS {flag}")


def should_avoid_shuffle(rows: DataFrame) -> bool:
    """Return whether ``rows`` are expensive to shuffle and the session allows a broadcast instead."""
    return not fits_one_task(rows) and max_packed_broadcast_bytes(rows) > 0


def can_mark_in_place(rows: DataFrame, row_id: str) -> bool:
    """Return whether ``rows`` are expensive to shuffle, ``row_id`` is unique, and its bitmap can be broadcast."""
    if not should_avoid_shuffle(rows):
        return False
    is_unique, bitmap_bytes = (
        _words(rows, row_id)
        .selectExpr(
            "every(bit_count(bits) <=> ids)",
            f"count(*) * {_WORD_BYTES} + approx_count_distinct(word >> 6) * {_BLOCK_BYTES}",
        )
        .first()
    )
    return bool(is_unique) and bitmap_bytes <= max_packed_broadcast_bytes(rows)


def count_duplicates(rows: DataFrame, column: str) -> DataFrame:
    """Return one row whose ``repeats`` is an integer column's non-null count minus its distinct count.

    Consecutive values, such as keys generated by one task, are packed 64 to a row before the shuffle.
    """
    return _words(rows, column).selectExpr(
        "zeroifnull(sum(ids - bit_count(bits))) AS repeats"
    )


def _words(rows: DataFrame, row_id: str) -> DataFrame:
    bits = F.expr(f"bit_or(1L << int({row_id} & 63)) AS bits")
    return rows.groupBy(F.expr(f"{row_id} >> 6 AS word")).agg(
        bits, F.count("*").alias("ids")
    )


def mark_first_in_place(
    rows: DataFrame, keys: Sequence[str], row_id: str, flag: str, contends: str = "true"
) -> DataFrame:
    """Like ``mark_first_rows``, but broadcast a bitmap so that only keys and row ids are shuffled.

    Requires ``can_mark_in_place``. Partial aggregation reduces duplicates before the shuffle, so skewed keys
    need no special handling.
    """
    first_ids = rows.filter(contends).groupBy(*keys).agg(F.min(row_id).alias(row_id))
    bitmap_blocks = (
        _words(first_ids, row_id)
        .groupBy(F.expr("word >> 6 AS _block"))
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(tinyint(word & 63), bits))) AS _words"
            )
        )
    )
    joined = rows.join(
        F.broadcast(bitmap_blocks), F.expr(f"({row_id} >> 12) = _block"), "left"
    )
    bit = f"getbit(_words[tinyint(({row_id} >> 6) & 63)], int({row_id} & 63))"
    return joined.selectExpr(*rows.columns, f"{bit} <=> 1 AS {flag}")


def mark_listed_rows(
    rows: DataFrame, first_ids: DataFrame, row_id: str, flag: str
) -> DataFrame:
    """Keep all ``rows`` and set ``flag`` on those whose ``row_id`` is in ``first_ids``.

    The join key ``row_id`` is unique, so duplicate business keys cannot skew the join. Both sides
    have about as many rows as the full table, hence the sort-merge join.
    """
    flagged = first_ids.selectExpr(row_id, f"true AS {flag}").hint("merge")
    return rows.join(flagged, row_id, "left").withColumn(flag, F.isnotnull(flag))
