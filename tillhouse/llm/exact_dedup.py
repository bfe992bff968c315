"""Sort-based exact deduplication of document text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import select_documents_by_id
from tillhouse.llm.words import normalise_whitespace
from tillhouse.sources.folders import materialise

# Range partitioning uses only this much of each text, so its sample stays small regardless of text length.
RANGE_KEY_BYTES = 32

_RUN_DDL = "doc_id long, text_sha256 string, run long, first_id long, run_size long, edge_content binary"
_RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_sha256": pa.string(),
        "run": pa.int64(),
        "first_id": pa.int64(),
        "run_size": pa.int64(),
        "edge_content": pa.binary(),
    }
)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for each row.

    Texts are duplicates if they differ only in the type and length of their ASCII whitespace runs; ``keep_id`` is
    the smallest id in the duplicate group. The normalised bytes are range-partitioned, Spark's external sort makes
    duplicates adjacent, and each text is compared in full with its neighbour. Ties on the prefix are broken by
    digest and then by id, so a common prefix or a very large duplicate group is spread across many tasks. Runs at
    batch boundaries are then merged, again on their full bytes. Equality never relies on a hash.

    Null text is treated as empty. Repeated rows are counted and returned separately, all with the same result.
    A row with a null id counts towards its group but is never kept. Other columns are ignored, and empty input
    produces empty output.
    """
    normalised = documents.select(
        F.col("doc_id").cast("long"),
        normalise_whitespace("text").cast("binary").alias("content"),
    )
    keyed = normalised.withColumns(
        {
            "head": F.substring("content", 1, RANGE_KEY_BYTES),
            "digest": F.sha2("content", 256),
        }
    )
    sorted_docs = (
        keyed.repartitionByRange("head", "digest", "doc_id")
        .sortWithinPartitions("head", "digest", "content", F.asc_nulls_last("doc_id"))
        .select(
            "doc_id",
            "digest",
            "content",
            F.monotonically_increasing_id().alias("place"),
        )
    )
    run_members = materialise(sorted_docs.mapInArrow(_mark_runs, _RUN_DDL), "runs")

    content_window = Window.partitionBy("edge_content")
    merged_runs = run_members.filter("edge_content IS NOT NULL").select(
        "run",
        F.min("first_id").over(content_window).alias("least_id"),
        F.sum("run_size").over(content_window).alias("total"),
    )
    keep_id = F.coalesce("least_id", "first_id")
    return (
        run_members.drop("edge_content")
        .join(merged_runs, "run", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("total", "run_size").alias("group_size"),
            F.coalesce(F.col("doc_id") == keep_id, F.lit(False)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by ``exact_duplicates``, with all columns. Repeated rows are deduplicated."""
    return select_documents_by_id(documents, exact_duplicates(documents).filter("kept"))


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label runs of adjacent duplicates in each batch.

    The first and last runs may cross a batch boundary, so their content is emitted for merging later.
    """
    for batch in filter(len, batches):
        content = batch["content"]
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        row_indices = np.arange(len(batch))
        boundary_indices = pa.array(
            row_indices,
            mask=(row_indices != run_starts[0]) & (row_indices != run_starts[-1]),
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch["digest"],
                batch["place"].take(run_starts[run_ids]),
                batch["doc_id"].take(run_starts[run_ids]),
                np.bincount(run_ids)[run_ids],
                content.take(boundary_indices),
            ],
            schema=_RUN_SCHEMA,
        )
