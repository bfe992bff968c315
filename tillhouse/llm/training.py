"""Shared utilities for the small models: size-bounded stratified sampling, executor-side training and an optimiser."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.folders import materialise

Weights = dict[str, np.ndarray]

# Per-row overhead added to the text size, so that a byte limit also bounds the row count.
ROW_BYTES = 100
MAX_LABELS = 1_000


def labelled_sample(
    documents: DataFrame,
    sample_bytes: int,
    seed: int = 0,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return a stratified sample of at most ``sample_bytes`` from rows with ``doc_id``, ``text`` and ``label``.

    The ``label`` may instead come from ``labels``, which has one row per ``doc_id``. Each label gets an equal byte
    budget, filled in a seeded order that is independent of partitioning. Rows with a null text or label are dropped,
    as are duplicates and any text that exceeds the budget on its own. Texts are never truncated.

    Rows are selected using only their sizes, so only the sampled texts are shuffled.
    """
    documents = documents.filter("text IS NOT NULL").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    sizes = documents.withColumn("bytes", F.octet_length("text") + ROW_BYTES).drop(
        "text"
    )
    sizes = (sizes if labels is None else sizes.join(labels, "doc_id")).filter(
        "label IS NOT NULL"
    )
    sizes = materialise(sizes.select("label", "draw", "bytes").distinct(), "examples")
    totals = (
        sizes.groupBy("label")
        .agg(F.sum("bytes").alias("total"))
        .limit(MAX_LABELS + 1)
        .toArrow()
    )
    if len(totals) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")

    budget = sample_bytes / max(len(totals), 1)
    # Downsample each label to about twice its budget before a single task applies the exact limit.
    candidates = sizes.join(
        F.broadcast(documents.sparkSession.createDataFrame(totals)), "label"
    )
    candidates = candidates.filter(
        ((F.col("draw") / 2.0**64 + 0.5) * F.col("total") <= 2 * budget)
        & (F.col("bytes") <= budget)
    )
    running_total = F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    sampled = (
        candidates.withColumn("so_far", running_total)
        .filter(F.col("so_far") <= budget)
        .select("label", "draw")
    )
    return (
        documents.select("draw", "text").join(F.broadcast(sampled), "draw").distinct()
    )


def fit_model_fields(
    sample: DataFrame, train_fn: Callable[[pa.Array, np.ndarray], object]
) -> dict:
    """Run ``train_fn`` on the texts and labels of a ``labelled_sample`` and return the fitted model's fields.

    Training needs many times the sample's size in memory, so it runs on an executor. Only the model is collected.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches).sort_by(
                [("label", "ascending"), ("draw", "ascending")]
            )
            model = train_fn(table["text"].combine_chunks(), table["label"].to_numpy())
            yield pa.record_batch(
                {"model": [zstandard.compress(pickle.dumps(vars(model)))]}
            )

    for (model,) in (
        sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    ):
        return pickle.loads(zstandard.decompress(model))
    return vars(train_fn(pa.array([], pa.string()), np.zeros(0)))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(values: np.ndarray, axis: int = -1) -> np.ndarray:
    weights = np.exp(values - values.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with the default decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *weight.shape), weight.dtype)
            for name, weight in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
