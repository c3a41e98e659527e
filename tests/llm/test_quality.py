"""Test quality scoring with positive-unlabelled (PU) learning. The low-quality texts are synthetic."""

import numpy as np
import pytest

from tallyhour.llm.quality import (
    estimate_best_bin_prior,
    drop_low_quality,
    fit_quality_model,
    minimise_nnpu_risk,
)
from tallyhour.llm.queries import quality_scores, read_table
from tallyhour.llm.text_shape import extract_shape_features
from tallyhour.schemas import BIGINT
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import evaluate_column_function, collect_row_counts


def junk(seed):
    words = generate_text(seed).split()
    repetitive_text = " ".join(word for word in words[:9] for _ in range(9))
    return ["!! ".join(words).upper(), " | ".join(words), repetitive_text][seed % 3]


def make_trusted_ids_df(spark, ids):
    return table(spark, [(doc_id,) for doc_id in ids], doc_id=BIGINT)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where 70% of documents are high quality and half of those are labelled as trusted."""
    docs = documents(
        spark, [(n, generate_text(n) if n < 700 else junk(n)) for n in range(1000)]
    )
    return fit_quality_model(
        docs, make_trusted_ids_df(spark, range(0, 700, 2)), max_examples=800
    )


def test_features_are_computed_independently_for_each_text():
    texts = [
        b"",
        b"go go go stop",
        b"\xff",
        generate_text(1).encode(),
        b"a b c d e a b c d e",
        b"e",
    ]
    batch_features = extract_shape_features(texts)
    assert np.array_equal(
        batch_features, np.vstack([extract_shape_features([text]) for text in texts])
    )
    assert batch_features[1, -3:].tolist() == [0.5, 0.25, 0] and batch_features[
        4, -3:
    ].tolist() == [0, 0.4, 0.1]


def test_prior_is_unlabelled_to_positive_ratio_in_top_score_bins():
    assert estimate_best_bin_prior(
        np.array([0, 0, 500, 500]), np.array([3000, 1000, 3000, 3000])
    ) == pytest.approx(0.6)


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    rng = np.random.default_rng(1)
    positives, unlabelled = rng.normal(size=(2, 40, 200))
    model = minimise_nnpu_risk(positives, unlabelled, 0.5)
    negative_class_losses = [
        np.logaddexp(0, features @ model.weights + model.bias).mean()
        for features in (positives, unlabelled)
    ]
    assert negative_class_losses[1] - 0.5 * negative_class_losses[0] > -0.05


def test_estimates_prior_and_rejects_unseen_low_quality_text(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.08)
    assert (
        min(
            evaluate_column_function(
                spark, model.score, [generate_text(n) for n in range(2000, 2100)]
            )
        )
        > 0.5
    )
    assert (
        max(
            evaluate_column_function(
                spark,
                model.score,
                [*map(junk, range(2000, 2100)), generate_text(1, 2000) + junk(0) * 300],
            )
        )
        < 0.3
    )


def test_slightly_overestimated_prior_still_rejects_low_quality_text(spark):
    docs = documents(
        spark, [(n, generate_text(n) if n < 850 else junk(n)) for n in range(1000)]
    )
    model = fit_quality_model(
        docs,
        make_trusted_ids_df(spark, range(0, 850, 2)),
        prior=0.88,
        max_examples=1000,
    )
    assert (
        max(evaluate_column_function(spark, model.score, map(junk, range(2000, 2100))))
        < 0.3
    )


def test_uses_full_corpus_as_unlabelled_data_regardless_of_seed(spark):
    texts = [generate_text(n) if n < 700 else junk(n) for n in range(1000)]
    docs = documents(spark, list(enumerate(texts)))
    features = extract_shape_features([text.encode() for text in texts])
    expected = minimise_nnpu_risk(
        features[:100], features, 0.7 - 3 * (0.7 * 0.3 / 100) ** 0.5
    ).scores(features)
    for seed in (0, 1):
        model = fit_quality_model(
            docs,
            make_trusted_ids_df(spark, range(100)),
            prior=0.7,
            max_examples=100,
            seed=seed,
        )
        assert np.abs(model.scores(features) - expected).max() < 1e-3


def test_fits_on_edge_case_rows_and_scores_by_text_only(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, junk(1))]), "trusted"
    )
    assert np.isfinite(
        fit_quality_model(
            docs, make_trusted_ids_df(spark, [905, 905, 900, None, 12345])
        ).weights
    ).all()

    null_score, empty_score = evaluate_column_function(spark, model.score, [None, ""])
    assert 0 <= null_score == empty_score <= 1
    assert collect_row_counts(drop_low_quality(docs, model, 0.0)) == collect_row_counts(
        docs
    )
    retained_counts = collect_row_counts(drop_low_quality(docs, model, 0.3), "doc_id")
    assert (
        retained_counts[905,],
        retained_counts[None,],
        retained_counts[903,],
        retained_counts[1,],
    ) == (3, 1, 1, 0)


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1))]])
def test_scores_are_neutral_without_positive_examples(spark, rows):
    model = fit_quality_model(documents(spark, rows), make_trusted_ids_df(spark, [2]))
    assert evaluate_column_function(
        spark, model.score, [generate_text(1), junk(1)]
    ) == [0.5, 0.5]


def test_query_is_accurate_on_held_out_documents(spark, large_extract):
    labels = read_table(spark, large_extract, "labels")
    held_out = (
        quality_scores(spark, large_extract).filter("held_out").join(labels, "doc_id")
    )
    confusion_matrix = collect_row_counts(held_out, "quality", "predicted")
    assert (
        confusion_matrix[1, 0] < 0.01 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] < 0.05 * confusion_matrix[0, 0]
    )
