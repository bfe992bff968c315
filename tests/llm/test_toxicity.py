import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import recurrent
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tillhouse.llm.training import ROW_BYTES, labelled_sample
from tillhouse.operators.frames import literal_rows

# These insults are made up for the test.
INSULTS = ["grobnard", "grobnarder", "grobnardish", "zwickle"]


@pytest.fixture(scope="module")
def examples(spark):
    rng, texts = random.Random(6), []
    for doc_id in range(400):
        words = generate_random_words(rng, rng.randint(3, 150), 300) + rng.sample(
            INSULTS, doc_id % 4 == 0
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (400, 1), (999, 1)]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS)
    )
    return documents_df, literal_rows(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


@pytest.mark.parametrize(
    "dropout, unseen_forms", [(0, []), (0.3, [(500, "grobnarders")])]
)
def test_detects_single_insult_at_any_position_in_long_text(
    examples, dropout, unseen_forms
):
    model = fit_toxicity(*examples, dropout=dropout)
    clean_words = generate_random_words(random.Random(7), 20_000, 300)
    insertions = [
        (index, "Zwickle!") for index in (0, 23, 24, 31, 32, 9_999, 20_000)
    ] + unseen_forms
    texts = [" ".join(clean_words)] + [
        " ".join([*clean_words[:index], insult, *clean_words[index:]])
        for index, insult in insertions
    ]
    scores = model.scores(pa.array(texts))
    assert scores[0] < 0.3 and scores[1:].min() > 0.7


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "w1 w2"),
        (99, "w1 zwickle w2"),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    scored_rows = collect_sorted_rows(score_toxicity(documents_df, model))
    assert len(scored_rows) == len(rows) and scored_rows[1:3] == [
        (0, 0.0, 0),
        (1, 0.0, 0),
    ]
    assert [doc_id for doc_id, _, predicted in scored_rows if predicted] == [99]
    assert collect_sorted_rows(drop_toxic(documents_df, model)) == collect_sorted_rows(
        documents_df.where("doc_id IS DISTINCT FROM 99")
    )


def test_model_fit_on_empty_training_set_flags_no_documents(spark):
    untrained_model = fit_toxicity(
        create_documents_df(spark, []),
        literal_rows(spark, [], "doc_id long, toxic int"),
    )
    assert collect_sorted_rows(
        score_toxicity(create_documents_df(spark, [None, "any words"]), untrained_model)
    ) == [(0, 0.0, 0), (1, 0.5, 0)]
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )


def test_labelled_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    examples = spark.range(5000).selectExpr(
        "id AS doc_id", "lpad(id, 100, '0') AS text", "int(id < 20) AS label"
    )
    sample_df = labelled_sample(examples, 200 * (100 + ROW_BYTES))
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [
        (0, 100),
        (1, 20),
    ]
    assert collect_sorted_rows(
        labelled_sample(examples.repartition(3), 200 * (100 + ROW_BYTES))
    ) == collect_sorted_rows(sample_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([0.7, -1.3])
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, mask, True), d_logits
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    recurrent.forward(weights, inputs, mask).logits @ d_logits
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
