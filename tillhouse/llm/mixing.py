"""Weighted mixing of data sources, with a cap on the number of epochs per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.words import word_count
from tillhouse.session import shuffle_partitions
from tillhouse.sources.folders import materialise


def plan_source_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``budget`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns; ``source_targets`` allocates the word budget. Every
    document is included once per full epoch of its source's target. For the fractional epoch, documents are sampled in
    a seeded order until the target is met to within half a document. The running total is computed over
    pre-aggregated hash buckets, so no task has to hold an entire source.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target``, ``taken`` (words contributed to the mix),
    ``copies`` and ``source`` for each row. Null is treated as a regular source. Null and empty texts have size 0 and
    are never sampled. Duplicate rows and rows with a null id count as separate documents. Other columns are ignored.
    """
    planned = _assign_copy_counts(
        documents.select("doc_id", "source", "text"),
        ["doc_id"],
        weights,
        budget,
        max_epochs,
        seed,
    )
    return planned.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "key.source",
    )


def sample_mixed_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mix described by ``plan_source_mix``: each full row once per copy, keeping its original id."""
    planned = _assign_copy_counts(documents, ["*"], weights, budget, max_epochs, seed)
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def source_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to a materialised table of ``source_size`` and ``weight`` by capped water-filling.

    The word budget is allocated in proportion to the weights. Allocations above ``max_epochs`` times the source size
    are capped and the excess is redistributed by weight, until none exceeds its cap. If all sources are capped, the
    mix falls short of the budget. Sources with a missing or non-positive weight get a target of 0.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = max(
            words_per_weight,
            (budget * total_size - max_epochs * capped_size) / float(uncapped_weight),
        )
        prev_capped_count = capped_count


def _assign_copy_counts(
    documents: DataFrame,
    passthrough_cols: list[str],
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct("source").alias("key")
    sample_hash = F.xxhash64(
        F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    )
    bucket_bits = shuffle_partitions(documents.sparkSession).bit_length() + 2
    sized_docs = documents.select(
        F.struct(*passthrough_cols).alias("row"),
        join_key,
        word_count("text").alias("size"),
        sample_hash.alias("draw"),
        F.shiftright(sample_hash, 64 - bucket_bits).alias("slice"),
    )
    sized_docs = materialise(sized_docs, "sizes")

    weight_by_key = weights.groupBy(join_key).agg(F.max("weight").alias("weight"))
    sources = (
        sized_docs.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weight_by_key, "key", "left")
    )
    targets = source_targets(materialise(sources, "sources"), budget, max_epochs)
    buckets = (
        sized_docs.groupBy("key", "slice")
        .agg(F.sum("size").alias("words"))
        .join(targets, "key")
    )
    cumulative_words = F.sum("words").over(Window.partitionBy("key").orderBy("slice"))
    buckets = buckets.withColumn("ahead", cumulative_words - F.col("words"))

    bucket_window = (
        Window.partitionBy("key", "slice")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("ahead") + F.sum("size").over(bucket_window) - F.col("size") / 2
    full_epochs = F.floor(F.try_divide("target", "source_size"))
    has_extra_copy = midpoint < F.col("target") - full_epochs * F.col("source_size")
    copies = F.when(
        F.col("size") > 0, full_epochs + has_extra_copy.cast("int")
    ).otherwise(0)
    return sized_docs.join(buckets, ["key", "slice"]).withColumn(
        "copies", copies.cast("int")
    )
