"""Toxicity scoring with a recurrent network applied to overlapping sliding windows of words.

Each word is represented by two embeddings: a word embedding, if it was frequent enough in the training texts, and the
mean of its character n-gram embeddings, which rare words share with related words. A text's score is the maximum over
its windows, so a single insult is not diluted by a long, otherwise clean text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import recurrent
from tillhouse.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    splitmix64,
    sorted_distinct,
)
from tillhouse.llm.training import (
    Adam,
    Weights,
    fit_model_fields,
    labelled_sample,
    sigmoid,
)
from tillhouse.llm.words import Words, plain_words, text_blocks

WINDOW, STRIDE = 32, 24
THRESHOLD = 0.7
SAMPLE_BYTES = 16 << 20

# Lengths in UTF-8 bytes, including the boundary markers before and after the word.
_NGRAM_LENGTHS = (4, 6, 8)
_NGRAM_HASH_BITS = 19
_VECTOR_SIZE, _HIDDEN_SIZE = 8, 12
_MIN_DOC_FREQUENCY = 3
_ROUNDS = 3
_STEPS_PER_ROUND = 50
_WINDOWS_PER_KIND = 48
_NETWORK_RATE, _VECTOR_RATE = 0.01, 0.1
_WINDOWS_PER_PASS, _WORDS_PER_PASS = 512, 8192


@dataclass(frozen=True)
class _EncodedTexts:
    """Tokenised texts, with each word encoded as a term id. A term is a distinct word."""

    words: Words
    terms: np.ndarray
    term_hashes: np.ndarray
    term_example: np.ndarray
    window_text: np.ndarray
    window_begin: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        words = plain_words(texts)
        term_ids, hashes = pd.factorize(words.hashes())
        term_example = np.empty(len(hashes), np.int64)
        term_example[term_ids] = np.arange(len(term_ids))
        last_start = np.maximum(words.counts - WINDOW, 0)
        window_counts = np.where(words.counts > 0, -(-last_start // STRIDE) + 1, 0)
        text_ids = counts_to_run_ids(window_counts)
        starts = words.first[text_ids] + np.minimum(
            concat_ranges(0, window_counts) * STRIDE, last_start[text_ids]
        )
        return cls(words, term_ids, hashes, term_example, text_ids, starts)

    def windows(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' term ids, shaped (step, window), and a mask of the steps that fall within their text."""
        positions = self.window_begin[window_ids] + np.arange(WINDOW)[:, None]
        return (
            self.terms.take(positions, mode="clip"),
            positions < self.words.first[self.window_text[window_ids] + 1],
        )

    def grams(self, term_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms' n-gram hash buckets, shaped (n-gram length, byte position), and each term's byte length."""
        word_ids = self.term_example[term_ids]
        lengths = self.words.ends[word_ids] - self.words.starts[word_ids]
        offsets = counts_to_offsets(lengths + 8)
        padded = np.zeros(offsets[-1] + 8, np.uint8)
        padded[concat_ranges(offsets[:-1] + 1, lengths)] = self.words.data[
            concat_ranges(self.words.starts[word_ids], lengths)
        ]
        chunks = np.ndarray(offsets[-1], "<u8", padded, strides=(1,))[
            concat_ranges(offsets[:-1], lengths)
        ]
        buckets = [
            splitmix64((chunks << 8 * (8 - length)) + length) >> 64 - _NGRAM_HASH_BITS
            for length in _NGRAM_LENGTHS
        ]
        return np.stack(buckets).view(np.int64), lengths


def _batch_slices(count: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights with word and n-gram embeddings. Out-of-vocabulary words share the last word embedding."""

    vocabulary: pd.Index
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: Weights

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null texts and texts without words score 0."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([[], *map(self.scores, text_blocks(texts))]))

        return F.arrow_udf(score_texts, "double")(text)

    def scores(self, texts: pa.Array) -> np.ndarray:
        encoded = _EncodedTexts.of(texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, encoded.window_text, self.window_logits(encoded))
        return sigmoid(max_logits)

    def window_logits(self, encoded: _EncodedTexts) -> np.ndarray:
        vectors = np.empty((len(encoded.term_hashes), 2 * _VECTOR_SIZE), np.float32)
        for term_ids in _batch_slices(len(vectors), _WORDS_PER_PASS):
            vocab_ids = self.vocabulary.get_indexer(encoded.term_hashes[term_ids])
            vectors[term_ids] = self.vectors(vocab_ids, *encoded.grams(term_ids))
        logits = np.empty(len(encoded.window_text))
        for batch in _batch_slices(len(logits), _WINDOWS_PER_PASS):
            term_ids, mask = encoded.windows(batch)
            logits[batch] = recurrent.forward(
                self.network, _embed_terms(vectors, term_ids, mask), mask
            ).logits
        return logits

    def vectors(
        self, vocab_ids: np.ndarray, buckets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        gram_sums = np.add.reduceat(
            self.gram_vectors.take(buckets, axis=0).sum(axis=0),
            counts_to_offsets(lengths)[:-1],
        )
        return np.hstack(
            [
                self.word_vectors[vocab_ids],
                gram_sums / lengths[:, None].astype(np.float32),
            ]
        )


def _embed_terms(
    vectors: np.ndarray, term_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    inputs = vectors.take(term_ids, axis=0)
    inputs[~mask] = 0
    return inputs


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
    dropout: float = 0.0,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 1 or 0 in ``labels``.

    At most ``sample_bytes`` of untruncated texts are sampled for training, half from each class, which also bounds the
    model size. Null labels and null ids are ignored, and an id with both labels is treated as toxic. Unless the sample
    contains both classes, training is skipped and every text with words scores 0.5.

    ``dropout`` (e.g. 0.3) is the fraction of words and n-grams treated as unknown in the first training round.
    It helps the model flag unseen variants of a toxic word, at the cost of more false positives.
    """
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    sample = labelled_sample(
        documents.select("doc_id", "text"), sample_bytes, seed, doc_labels
    )
    return ToxicityModel(
        **fit_model_fields(
            sample, lambda texts, labels: train(texts, labels, seed, dropout)
        )
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if >= ``threshold``) per row, keeping duplicate and null ids."""
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, including those without text. All columns are preserved."""
    return documents.where(model.score("text") < threshold)


def train(
    texts: pa.Array, labels: np.ndarray, seed: int = 0, dropout: float = 0.0
) -> ToxicityModel:
    """Fit the network to document-level labels using multiple-instance learning.

    Every window of a clean text is clean, but only some windows of a toxic text are toxic. Each round therefore trains
    on the currently highest-scoring window of each text, plus random clean windows.
    """
    rng = np.random.default_rng(seed)
    deduped_indices = _drop_near_duplicates(texts, labels)
    encoded = _EncodedTexts.of(texts.take(deduped_indices))
    is_toxic = labels[deduped_indices] == 1
    model, term_scores = _initial_model(encoded, is_toxic, rng)
    if is_toxic.all() or not is_toxic.any():
        model.network["output"][:] = 0
        return model

    optimiser = Adam(model.network, _NETWORK_RATE)
    clean_windows = np.flatnonzero(~is_toxic[encoded.window_text])
    first_windows = np.searchsorted(encoded.window_text, np.arange(len(is_toxic)))
    targets = np.repeat(np.float32([1, 0, 0]), _WINDOWS_PER_KIND)
    for round_index in range(_ROUNDS):
        window_scores = (
            model.window_logits(encoded)
            if round_index
            else _max_window_scores(encoded, term_scores)
        )
        top_windows = np.lexsort([-window_scores, encoded.window_text])[first_windows]
        for _ in range(_STEPS_PER_ROUND):
            batch = [
                rng.choice(pool, _WINDOWS_PER_KIND)
                for pool in (
                    top_windows[is_toxic],
                    top_windows[~is_toxic],
                    clean_windows,
                )
            ]
            _train_step(
                model,
                optimiser,
                encoded,
                np.concatenate(batch),
                targets,
                0 if round_index else dropout,
                rng,
            )
    return model


def _drop_near_duplicates(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the indices of the texts that have words, deduplicated per label by the MinHash of their word trigrams.

    Most texts sharing a MinHash are near duplicates. Keeping them would make their rare words look highly predictive.
    """
    signatures = [np.zeros(0, np.uint64)]
    for words in map(plain_words, text_blocks(texts)):
        text_ids = counts_to_run_ids(words.counts)
        hashes = words.hashes()
        last_word = words.first[text_ids + 1] - 1
        trigram_hashes = hashes
        for offset in (1, 2):
            trigram_hashes = (
                splitmix64(trigram_hashes)
                + hashes[np.minimum(np.arange(len(text_ids)) + offset, last_word)]
            )
        signatures.append(np.zeros(len(words.counts), np.uint64))
        np.maximum.at(signatures[-1], text_ids, ~trigram_hashes)
    examples = pd.DataFrame({"family": np.concatenate(signatures), "label": labels})
    return np.flatnonzero((examples["family"] > 0) & ~examples.duplicated())


def _initial_model(
    encoded: _EncodedTexts, is_toxic: np.ndarray, rng: np.random.Generator
) -> tuple[ToxicityModel, np.ndarray]:
    """Return a model with embeddings initialised from word and n-gram log-count ratios, and each term's ratio.

    With this warm start the network needs few training steps, too few to overfit to rare words.
    """
    num_terms = len(encoded.term_hashes)
    text_term_pairs = sorted_distinct(
        counts_to_run_ids(encoded.words.counts) << 32 | encoded.terms
    )
    pair_labels = is_toxic[text_term_pairs >> 32]
    term_ids = text_term_pairs & 0xFFFFFFFF
    word_counts = np.stack(
        [
            np.bincount(term_ids[pair_labels == label], minlength=num_terms)
            for label in (0, 1)
        ]
    )
    gram_counts = np.zeros((2, 1 << _NGRAM_HASH_BITS), np.int64)
    for batch in _batch_slices(num_terms, _WORDS_PER_PASS):
        buckets, lengths = encoded.grams(batch)
        for label in (0, 1):
            position_counts = np.repeat(word_counts[label, batch], lengths)
            np.add.at(
                gram_counts[label],
                buckets.ravel(),
                np.tile(position_counts, len(buckets)),
            )

    in_vocab = word_counts.sum(axis=0) >= _MIN_DOC_FREQUENCY
    term_scores = _smoothed_log_ratios(word_counts)
    word_vectors = np.zeros((in_vocab.sum() + 1, _VECTOR_SIZE), np.float32)
    gram_vectors = np.zeros((1 << _NGRAM_HASH_BITS, _VECTOR_SIZE), np.float32)
    word_vectors[:-1, 0], gram_vectors[:, 0] = term_scores[
        in_vocab
    ], _smoothed_log_ratios(gram_counts)
    network = recurrent.init_weights(2 * _VECTOR_SIZE, _HIDDEN_SIZE, rng)
    return (
        ToxicityModel(
            pd.Index(encoded.term_hashes[in_vocab]), word_vectors, gram_vectors, network
        ),
        term_scores,
    )


def _smoothed_log_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute toxic-to-clean log frequency ratios from (class, feature) counts, shrinking insignificant ones."""
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_lift = np.log(
        (counts + class_priors) / ((counts.sum(axis=0) + 1) * class_priors)
    )
    # Correct for multiple comparisons: penalise the log-likelihood ratio by the log of the candidate feature count.
    confidence = sigmoid(
        (counts * log_lift).sum(axis=0)
        - np.log1p((counts.sum(axis=0) >= _MIN_DOC_FREQUENCY).sum())
    )
    return confidence * np.clip(log_lift[1] - log_lift[0], -4, 4) / 2


def _max_window_scores(encoded: _EncodedTexts, term_scores: np.ndarray) -> np.ndarray:
    batches = map(
        encoded.windows, _batch_slices(len(encoded.window_text), _WORDS_PER_PASS)
    )
    return np.concatenate(
        [
            np.where(mask, term_scores[term_ids], -np.inf).max(axis=0)
            for term_ids, mask in batches
        ]
    )


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    encoded: _EncodedTexts,
    window_ids: np.ndarray,
    targets: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
) -> None:
    """Take one gradient step on the windows' cross-entropy loss. Embeddings use plain SGD, so rare ones barely change."""
    term_ids, mask = encoded.windows(window_ids)
    unique_terms, inverse = np.unique(term_ids, return_inverse=True)
    inverse = inverse.reshape(term_ids.shape)
    vocab_ids = model.vocabulary.get_indexer(encoded.term_hashes[unique_terms])
    buckets, lengths = encoded.grams(unique_terms)
    if dropout:
        vocab_ids[rng.random(len(unique_terms)) < dropout] = -1
        dropout_mask = rng.random(buckets.shape) < dropout
        buckets = np.where(
            dropout_mask,
            rng.integers(1 << _NGRAM_HASH_BITS, size=buckets.shape),
            buckets,
        )
    vectors = model.vectors(vocab_ids, buckets, lengths)
    outputs = recurrent.forward(
        model.network, _embed_terms(vectors, inverse, mask), mask, training=True
    )
    gradients, d_inputs = recurrent.backward(
        model.network, outputs, (sigmoid(outputs.logits) - targets) / len(targets)
    )

    optimiser.step(gradients)
    updates = np.zeros_like(vectors)
    np.add.at(updates, inverse[mask], -_VECTOR_RATE * d_inputs[mask])
    np.add.at(model.word_vectors, vocab_ids, updates[:, :_VECTOR_SIZE])
    gram_updates = np.repeat(
        updates[:, _VECTOR_SIZE:] / lengths[:, None].astype(np.float32), lengths, axis=0
    )
    for buckets_for_length in buckets:
        np.add.at(model.gram_vectors, buckets_for_length, gram_updates)
