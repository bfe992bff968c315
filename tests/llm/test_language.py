import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.language import (
    MAX_NGRAM_LENGTH,
    fit_language_model,
    identify_languages,
    vectorize_ngrams,
    extract_ngrams,
)
from tillhouse.llm.queries import language_id
from tillhouse.operators.frames import literal_rows

SCHEMA = "doc_id long, text string, lang string"
ENGLISH = "the weather is nothing without them"
GREEK = "ο καιρός δεν είναι τίποτα χωρίς αυτούς"


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir, corpus):
    predictions = language_id(spark, corpus_dir).toPandas().merge(pd.DataFrame(corpus))
    assert len(predictions) == len(corpus) and predictions.score.between(0, 1).all()
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    has_letters = predictions.text.map(lambda text: any(map(str.isalpha, text)))
    assert ((predictions.lang_pred != "und") == has_letters).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out & has_letters
    ].mean() > 0.97


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    texts = ["banana", "Bandana", "a", "\x00\x00a", "añ", "😀 😁", ""]
    encoded = [text.lower().encode() for text in texts]
    ngram_sets = [
        {
            text[i : i + n]
            for n in range(1, MAX_NGRAM_LENGTH + 1)
            for i in range(len(text) - n + 1)
        }
        for text in encoded
    ]
    vectors = np.concatenate(
        list(
            vectorize_ngrams(
                pa.array(texts), pd.Index(extract_ngrams(pa.array(texts))[1]).unique()
            )
        )
    )
    expected = [
        [len(a & b) / max(len(a) * len(b), 1) ** 0.5 for b in ngram_sets]
        for a in ngram_sets
    ]
    assert vectors @ vectors.T == pytest.approx(np.array(expected), abs=1e-6)


def test_handles_edge_cases_and_detects_language_at_end_of_long_text(spark):
    training_rows = [(1, ENGLISH, "en"), (1, ENGLISH, "en"), (None, GREEK, "el")]
    training_rows += [(3, None, "xx"), (4, "12", "xx"), (5, "a", None)]
    model = fit_language_model(
        with_conflicting_columns(literal_rows(spark, training_rows, SCHEMA))
    )
    assert model.languages == ["el", "en"]
    texts = [*EDGE_CASE_TEXTS, "0 " * 200_000 + GREEK, ENGLISH.upper()]
    predictions = collect_sorted_rows(
        identify_languages(
            with_conflicting_columns(create_documents_df(spark, texts)), model
        )
    )
    assert [row[1:] == ("und", 0) for row in predictions] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert [language for _, language, _ in predictions[-2:]] == ["el", "en"]


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(literal_rows(spark, [], SCHEMA))
    assert (
        collect_sorted_rows(
            identify_languages(create_documents_df(spark, [(None, ENGLISH)] * 2), model)
        )
        == [(None, "und", 0)] * 2
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
