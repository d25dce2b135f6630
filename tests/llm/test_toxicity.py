"""Tests for the noisy-OR sentence toxicity model. The insults are synthetic test data."""

import math
import os
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tabforge.frames import create_local_df
from tabforge.llm.queries import score_toxicity
from tabforge.llm.toxicity import ToxicityModel, ToxicitySettings, _Bags
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blockhead", "numskull", "dunderpate"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    sentences = [
        f"you {rng.choice(INSULTS) if i % 5 == 0 else 'friend'}" for i in range(300)
    ]
    texts = [
        f"{generate_text(i, 40)}. {sentence}. {generate_text(i + 500, 40)}"
        for i, sentence in enumerate(sentences)
    ]
    labels_df = create_local_df(
        spark, [(i, int(i % 5 == 0)) for i in range(300)], LABELS_SCHEMA
    )
    return ToxicityModel.train(
        create_documents_df(spark, texts), labels_df, ToxicitySettings(100_000)
    )


def test_model_trained_on_document_labels_locates_toxic_sentence_in_long_text(
    spark, model
):
    long_text = generate_text(7, 200_000)
    texts = [
        f"{long_text}. é you friend",
        f"{long_text}. 😀 Hello! é you NUMSKULL? Bye",
        "such blockheads",
    ]
    clean, toxic, inflected = sorted(
        model.score(create_documents_df(spark, texts)).collect()
    )
    assert clean.score < 0.1 and clean.sentences == []
    assert toxic.score > 0.9 and inflected.score > 0.5
    assert [texts[1][s.start : s.end] for s in toxic.sentences] == ["é you NUMSKULL"]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    text = "numsk one. Two.\nblock three! dunder four"
    row = model.score(create_documents_df(spark, [text]), min_sentence_score=0).first()
    assert [s.score > 0 for s in row.sentences] == [True, False, True, True]
    p_non_toxic = math.exp(-model.leak) * math.prod(1 - s.score for s in row.sentences)
    assert row.score == pytest.approx(1 - p_non_toxic)


def test_noisy_or_gradient_matches_finite_differences():
    sentences_by_doc = {0: [[0], [0, 1]], 1: [[1]], 2: []}
    arrays = [True, False, True], [0, 0, 1], [0, 1, 1, 2], [0, 0, 1, 1]
    bags = _Bags(*map(np.array, arrays))

    def loss(params):
        *weights, bias, log_leak = params
        leak = math.exp(log_leak)
        total = 0.9 * leak - 0.1 * math.log(1 - math.exp(-leak))
        for doc_index, bag in sentences_by_doc.items():
            odds = [
                math.exp(bias + sum(weights[feature] for feature in features))
                for features in bag
            ]
            p_non_toxic = math.exp(-leak) * math.prod(
                (1 + math.exp(bias)) / (1 + x) for x in odds
            )
            total -= math.log(
                1 - p_non_toxic if bags.is_toxic[doc_index] else p_non_toxic
            )
        return total

    point = np.array([1.5, 0.7, -2.0, -1.0])
    numerical_gradient = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    assert bags.gradient(point[:2], *point[2:]) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_save_and_load_preserves_scores(spark, model, folder):
    model.save(folder)
    docs_df = create_documents_df(spark, ["you numskull", "you friend"])
    assert (
        ToxicityModel.load(folder).score(docs_df).collect()
        == model.score(docs_df).collect()
    )


def test_edge_case_rows_get_low_scores(model, odd, empty):
    rows = model.score(odd).collect()
    assert sort_rows((r.doc_id, 0 < r.score < 0.5) for r in rows) == sort_rows(
        (row[0], True) for row in EDGE_CASE_ROWS
    )
    assert model.score(empty).isEmpty()


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [
        ([], False),
        ([(901, 0), (908, 0), (908, 0), (None, 1), (905, None)], False),
        ([(902, 1), (908, 0), (908, 1)], True),
    ],
)
def test_single_class_labels_produce_constant_score(spark, odd, labels, is_toxic):
    trained_model = ToxicityModel.train(
        odd, create_local_df(spark, labels, LABELS_SCHEMA)
    )
    (score,) = {row.score for row in trained_model.score(odd).collect()}
    assert 0 < score < 1 and (score >= 0.5) == is_toxic


def test_job_meets_f1_threshold_on_held_out_documents(spark):
    # The smaller datasets have only a few toxic documents in the holdout set.
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    labels = (
        pd.read_parquet(data_dir / "labels.parquet").set_index("doc_id").toxic.to_dict()
    )
    rows = score_toxicity(spark, str(data_dir)).collect()
    assert len(rows) == len(
        pd.read_parquet(data_dir / "documents.parquet", columns=["doc_id"])
    )
    outcomes = [(labels.get(row.doc_id), row.predicted) for row in rows if row.held_out]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.8
