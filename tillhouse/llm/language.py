"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct n-grams of 1 to ``MAX_NGRAM_LENGTH`` bytes
shared by two lowercased texts, divided by the geometric mean of their distinct n-gram counts. It is approximated with
a small set of landmark texts (the Nystroem method), and a one-vs-rest regression is fitted for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_start_mask, sorted_distinct
from tillhouse.llm.training import fit_model_fields, labelled_sample, softmax
from tillhouse.llm.words import text_blocks, to_utf8

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
SAMPLE_BYTES = 12 << 20
NUM_LANDMARKS = 512

# This byte never occurs in valid UTF-8, so it is a safe separator between texts.
_SEPARATOR_BYTE = 0xFF
_BYTES_PER_BATCH = 128 << 10
_TEXTS_PER_BATCH = 128
# Training data is augmented with excerpts of up to these lengths so the model also handles short texts.
_EXCERPT_CHARS = (24, 80, 400)
# Scales the regression outputs (fitted to 0/1 targets) before softmax normalises them to sum to 1.
_INVERSE_TEMPERATURE = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """The landmark n-gram vocabulary, with a weight for each (n-gram, language) pair.

    A text's outputs are its kernel values against the landmarks multiplied by the regression coefficients. Both steps
    are matrix products, so ``weights`` stores the precomputed product of the landmark vectors and the coefficients.
    """

    languages: list[str]
    grams: pd.Index
    weights: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, predicted from the full text."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                self.predictions(texts), ["lang_pred", "score"]
            )

        return F.arrow_udf(predict_batch, "lang_pred string, score double")(text)

    def predictions(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letters.any():
            outputs = np.concatenate(
                [batch @ self.weights for batch in vectorize_ngrams(texts, self.grams)]
            )
            probs = softmax(
                _INVERSE_TEMPERATURE * outputs[has_letters].astype(np.float64)
            )
            class_ids[has_letters], scores[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return pa.array([*self.languages, UNDETERMINED]).take(class_ids), scores


def fit_language_model(
    documents: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    num_landmarks: int = NUM_LANDMARKS,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling up to ``sample_bytes`` of full texts, split evenly by language.

    Rows with no language label or no letters are ignored.
    """
    examples = documents.selectExpr("doc_id", "text", "lang AS label").where(
        F.col("text").rlike(r"\p{L}")
    )
    sample = labelled_sample(examples, sample_bytes, seed)
    return LanguageModel(
        **fit_model_fields(
            sample,
            lambda texts, labels: train(texts, labels, num_landmarks, ridge, seed),
        )
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row, including duplicates and null ids.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Other columns are ignored.
    """
    return documents.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id", "found.*"
    )


def train(
    texts: pa.Array, labels: np.ndarray, num_landmarks: int, ridge: float, seed: int = 0
) -> LanguageModel:
    if not len(texts):
        return LanguageModel([], pd.Index([]), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    languages, class_ids = np.unique(labels, return_inverse=True)
    excerpts = [_sample_excerpts(texts, length, rng) for length in _EXCERPT_CHARS]

    # Select landmarks from the longest excerpts, round-robin across languages.
    rank_in_class = pd.Series(class_ids).groupby(class_ids).cumcount().to_numpy()
    landmarks = excerpts[-1].take(
        np.argsort(rank_in_class, kind="stable")[:num_landmarks]
    )
    vocabulary = pd.Index(sorted_distinct(extract_ngrams(landmarks)[1]))
    landmark_vectors = np.concatenate(list(vectorize_ngrams(landmarks, vocabulary)))
    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmark_vectors @ landmark_vectors.T).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    covariance = ridge * np.eye(whitening.shape[1])
    cross_covariance = np.zeros((whitening.shape[1], len(languages)))
    for examples in (texts, *excerpts):
        offset = 0
        for batch in vectorize_ngrams(examples, vocabulary):
            features = batch @ landmark_vectors.T @ whitening
            covariance += features.T @ features
            cross_covariance += features.T @ (
                class_ids[offset : offset + len(batch), None]
                == np.arange(len(languages))
            )
            offset += len(batch)
    coefficients = whitening @ np.linalg.solve(covariance, cross_covariance)
    return LanguageModel(
        languages.tolist(),
        vocabulary,
        landmark_vectors.T @ coefficients.astype(np.float32),
    )


def _sample_excerpts(
    texts: pa.Array, length: int, rng: np.random.Generator
) -> pa.Array:
    starts = rng.integers(np.maximum(pc.utf8_length(texts).to_numpy() - length, 0) + 1)
    return pa.array(
        text.as_py()[start : start + length] for text, start in zip(texts, starts)
    )


def vectorize_ngrams(texts: pa.Array, vocabulary: pd.Index) -> Iterator[np.ndarray]:
    """Yield batches of normalised n-gram presence vectors, one per text. Their dot products are kernel values."""
    for block in text_blocks(texts, _BYTES_PER_BATCH):
        for start in range(0, len(block), _TEXTS_PER_BATCH):
            batch = block[start : start + _TEXTS_PER_BATCH]
            text_indices, ngrams = extract_ngrams(batch)
            # Out-of-vocabulary n-grams map to an extra last column and only contribute to the text's norm.
            vectors = np.zeros((len(batch), len(vocabulary) + 1), np.float32)
            scale = (
                np.maximum(np.bincount(text_indices, minlength=len(batch)), 1).astype(
                    np.float32
                )
                ** -0.5
            )
            vectors[text_indices, vocabulary.get_indexer(ngrams)] = scale[text_indices]
            yield vectors[:, :-1]


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as parallel arrays: text indices, and integers encoding bytes and length."""
    data, offsets = to_utf8(pc.utf8_lower(texts))
    padded = np.insert(
        data, np.repeat(offsets[1:], MAX_NGRAM_LENGTH - 1), _SEPARATOR_BYTE
    )
    keys = np.repeat(np.arange(len(texts)), np.diff(offsets) + MAX_NGRAM_LENGTH - 1)
    for shift in range(MAX_NGRAM_LENGTH):
        keys <<= 8
        keys |= np.roll(padded, -shift)
    # Sorting the longest n-grams also sorts their prefixes, so one sort covers every length.
    keys = np.sort(keys[padded != _SEPARATOR_BYTE])
    text_indices, ngrams = [], []
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        keys = keys[run_start_mask(keys)]
        valid_keys = keys[keys & 0xFF != _SEPARATOR_BYTE]
        text_indices.append(valid_keys >> 8 * length)
        ngrams.append(
            (valid_keys & (1 << 8 * length) - 1) * MAX_NGRAM_LENGTH + length - 1
        )
        keys >>= 8
    return np.concatenate(text_indices), np.concatenate(ngrams)
