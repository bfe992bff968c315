"""Shared helpers for corpus operators: bucket sizing, grouping and document selection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.session import shuffle_partitions

# About a million words, which a task can sort and count in well under 200 MB.
TEXT_BYTES_PER_BUCKET = 6 << 20


def estimate_bucket_count(documents: DataFrame) -> int:
    """Estimate the number of buckets for per-word entries, so that bucket size does not grow with the corpus."""
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
        shuffle_partitions(documents.sparkSession),
    )


def group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group rows without AQE partition coalescing, as compressed payloads take more work than their size suggests."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def select_documents_by_id(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` per non-null ``doc_id`` in ``doc_ids``.

    If several rows share an id, keep one whose text sorts first.
    """
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    matched = rows.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    return (
        matched.groupBy("doc_id")
        .agg(F.min_by("row", F.struct("row.text")).alias("row"))
        .select("row.*")
    )
