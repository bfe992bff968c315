"""Sequence packing: fit document chunks into as few fixed-length training sequences as possible."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.packing_plan import SequenceLayout, plan_sequences
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.numbering import compute_block_offsets
from tillhouse.session import shuffle_partitions
from tillhouse.sources.folders import materialise

_SLOT_DDL = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def pack_pieces(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that no sequence's total ``length`` exceeds ``capacity``.

    A single packing plan is built for the whole corpus from the histogram of chunk lengths, which has at most
    ``capacity`` entries. Chunks are then ranked within each length, using hash buckets to avoid skew on common
    lengths, and joined to the plan's slots by rank. Offsets are contiguous from 0.

    All other columns are passed through; an existing ``sequence_id`` or ``offset`` is overwritten. Duplicate rows are
    packed separately, and empty input gives empty output. Raises ``ValueError`` if any length is null, below 1 or
    above ``capacity``.
    """
    spark = chunks.sparkSession
    rows = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    rows = materialise(
        rows.withColumn(
            "slice", F.pmod(F.xxhash64("row"), F.lit(shuffle_partitions(spark)))
        ),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    slots = literal_rows(
        spark, _build_slot_rows(plan_sequences(length_counts, capacity)), _SLOT_DDL
    )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("row")
    )
    ranked = rows.join(
        compute_block_offsets(rows, "slice", ["length"]), ["length", "slice"]
    )
    ranked = ranked.withColumn("rank", F.col("_before") + rank_in_bucket - 1)
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence: the concatenated token ``ids``, and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_rows(layouts: list[SequenceLayout]) -> list[tuple]:
    """Build one row per run in each layout, with its chunk length, rank range, and starting sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, count in layout.runs:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * layout.sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * layout.sequences
            offset += count * length
        sequence_id += layout.sequences
    return slots
