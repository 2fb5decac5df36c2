"""Test that a toxicity model trained on positive-unlabelled (PU) data generalizes to unseen texts."""

import random

import numpy as np
import pytest

from shelfcensus.llm.kernels import words
from shelfcensus.llm.kernels.pu_learning import (
    fit_non_negative_pu,
    compute_margins,
    sigmoid,
)
from shelfcensus.llm.toxicity import (
    TrainingLimits,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_rows

# Synthetic words used as placeholders for insults.
INSULTS = ["grrawk", "Phlegg", "QUXXOR", "drozzle", "whelch"]


def make_document_text(doc_id):
    """Generate deterministic text for a document ID. Every fifth document is toxic."""
    rng = random.Random(doc_id)
    tokens = generate_text(doc_id, rng.randrange(3, 200)).split() + rng.sample(
        INSULTS, 2
    ) * (doc_id % 5 == 0)
    return ", ".join(rng.sample(tokens, len(tokens)))


def make_corpus_df(spark, ids):
    return documents(spark, [(doc_id, make_document_text(doc_id)) for doc_id in ids])


def make_confirmed_ids_df(spark, ids):
    return table(spark, "doc_id long", [(doc_id,) for doc_id in ids])


def count_misclassified(spark, model):
    scored_rows = score_toxicity(
        make_corpus_df(spark, range(5000, 5500)), model
    ).collect()
    return sum((row.score >= 0.3) != (row.doc_id % 5 == 0) for row in scored_rows)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = documents(
        spark, [(None, text) for text in EDGE_CASE_TEXTS] + [(0, make_document_text(0))]
    )
    toxic_ids_df = make_confirmed_ids_df(spark, [*range(0, 2000, 20), 0, None, -1])
    return train_toxicity_model(
        add_colliding_columns(
            make_corpus_df(spark, range(2000)).union(edge_cases_df), "draw"
        ),
        toxic_ids_df,
        prior=0.2,
    )


def test_generalizes_with_quarter_of_positives_labelled(spark, model):
    assert count_misclassified(spark, model) <= 5


def test_bounded_sample_model_is_accurate_and_independent_of_partitioning(spark):
    corpus_df = make_corpus_df(spark, range(2000))
    limits = TrainingLimits(positives=80, unlabelled=600, features=500, cues=20)
    toxic_ids_df = make_confirmed_ids_df(spark, range(0, 2000, 10))
    baseline_model, repartitioned_model = (
        train_toxicity_model(df, toxic_ids_df, 0.2, limits)
        for df in (corpus_df, corpus_df.repartition(5))
    )
    assert (
        len(baseline_model.cues) <= 20
        and baseline_model.weights.tolist() == repartitioned_model.weights.tolist()
    )
    assert count_misclassified(spark, baseline_model) <= 10


def test_edge_case_texts_score_low_and_long_text_is_not_truncated(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, "calm " * 500_000 + "grrawks phlegging")
    ] * 2
    scored_df = score_toxicity(
        add_colliding_columns(documents(spark, rows), "score"), model
    )
    assert_colliding_columns_preserved(scored_df)
    assert_rows(
        scored_df.selectExpr("doc_id", "score > 0", "score >= 0.3"),
        [(doc_id, True, doc_id == 1) for doc_id, _ in rows],
    )


@pytest.mark.parametrize(("ids", "toxic_ids"), [([], [1]), ([1, 2], []), ([5], [5])])
def test_scores_equal_prior_without_training_signal(spark, ids, toxic_ids):
    model = train_toxicity_model(
        make_corpus_df(spark, ids), make_confirmed_ids_df(spark, toxic_ids), prior=0.1
    )
    scores = [
        row.score for row in score_toxicity(make_corpus_df(spark, ids), model).collect()
    ]
    assert scores == pytest.approx([0.1] * len(ids), abs=0.01)


def test_prior_corrects_for_unlabelled_positives():
    positive = words.from_lists([[0]] * 50)
    unlabelled = words.from_lists([[0]] * 400 + [[]] * 600)
    for prior in (0.1, 0.3):
        weights = fit_non_negative_pu(positive, unlabelled, prior, np.zeros(1))
        assert sigmoid(weights.sum()) == pytest.approx(prior / 0.4, abs=0.05)


def test_risk_stays_non_negative_when_model_could_overfit_positives():
    positive = words.from_lists([[n] for n in range(30)])
    unlabelled = words.from_lists([[]] * 300)
    weights = fit_non_negative_pu(positive, unlabelled, 0.2, np.zeros(30))
    unlabelled_loss, positive_loss = (
        np.logaddexp(0, compute_margins(features, weights)).mean()
        for features in (unlabelled, positive)
    )
    assert unlabelled_loss - 0.2 * positive_loss > -0.01
