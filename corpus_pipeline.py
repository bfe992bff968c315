"""Pipeline that turns raw documents into a manifest of packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the source table directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.mixing import sample_mixed_documents
from tillhouse.llm.queries import (
    assign_cyclic_weights,
    build_packing_manifest,
    read_table,
    train_toxicity_model,
)
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.sources.folders import materialise_result


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Rows without text are kept."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the lowest ID. Null text is treated as empty, and rows with a null ID are dropped."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. A text with no words is a singleton cluster."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Documents with no words are dropped."""
    return sample_mixed_documents(docs, assign_cyclic_weights(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token chunks into sequences. An upsampled document is packed once per copy."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet in shared scratch space.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
