"""Tests for the CNN toxicity classifier and its thresholds. The "insults" are harmless, made-up words."""

import numpy as np
import pytest
from pyspark.sql.types import DoubleType

from tallyhour.llm import characters, convnet
from tallyhour.llm.convnet import (
    ConvNet,
    get_embedding_indices,
    train_convnet,
    hash_word_forms,
)
from tallyhour.llm.queries import read_table, toxicity_scores
from tallyhour.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_documents,
)
from tallyhour.schemas import BIGINT, STRING
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORDS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import evaluate_column_function, collect_row_counts

INSULTS = ["grumbix", "snarfle", "blörk"]


def extract_word_forms(texts):
    return hash_word_forms([text.encode() for text in texts])


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=BIGINT, toxic=BIGINT)


def example(number):
    return f"{generate_text(number, 40)} {INSULTS[number % 3] if number % 4 == 0 else ''} {generate_text(number + 9999, 40)}"


def test_gradients_match_finite_differences():
    batch = extract_word_forms([generate_text(1, 9), generate_text(2, 2), ""])
    labels = np.array([1, 0, 1])
    rng = np.random.default_rng(1)
    trained = train_convnet(
        batch.pieces(), labels, min_steps=1, filters=2, dimensions=3
    )
    shapes = [
        parameter.shape for parameter in (trained.embeddings, *trained.dense_parameters)
    ]
    embeddings, *filters, biases, weights, bias = (
        rng.normal(size=shape) / 3 for shape in shapes
    )
    net = ConvNet(embeddings, filters, biases, weights, bias)

    def numerical_gradient(parameter, index):
        losses = []
        for step in (1e-6, -1e-6):
            parameter[index] += step
            losses.append(-np.log(np.abs(1 - labels - net.scores(batch))).mean())
            parameter[index] -= step
        return (losses[0] - losses[1]) / 2e-6

    dense_gradients, word_hashes, word_gradients = net.gradients(batch, labels)
    for parameter, gradient in zip(net.dense_parameters, dense_gradients):
        expected = [
            numerical_gradient(parameter, index)
            for index in np.ndindex(parameter.shape)
        ]
        assert np.allclose(expected, gradient.ravel(), atol=1e-6)
    rows = get_embedding_indices(word_hashes)
    for row in rows[:, 0]:
        assert numerical_gradient(embeddings, (row, 0)) == pytest.approx(
            (rows == row).sum(axis=0) @ word_gradients[:, 0], abs=1e-6
        )


def test_words_with_common_prefix_share_stem_hashes():
    first, second, short_lower, short_upper = extract_word_forms(
        ["Grumbix, grumbes", "", "ab cdefgh AB"]
    ).values[[0, 1, 2, 4]]
    assert (first == second).tolist() == [False, True, True, False, False, False]
    assert (short_lower == short_upper).all()


def test_detects_insult_with_unseen_suffix():
    texts = [
        f"{generate_text(n, 20)} {'snarfle' if n % 2 else 'pudding'}{WORDS[n]} {generate_text(n + 999, 20)}"
        for n in range(200)
    ]
    labels = np.arange(200) % 2
    net = train_convnet(extract_word_forms(texts[:100]).pieces(), labels[:100])
    assert ((net.scores(extract_word_forms(texts[100:])) >= 0.5) == labels[100:]).all()


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    texts = [
        f"{generate_text(n, 6)} {'bad egg' if n % 2 else 'egg bad'} {generate_text(n + 999, 6)}"
        for n in range(600)
    ]
    labels = np.arange(600) % 2
    net = train_convnet(
        extract_word_forms(texts[:500]).pieces(), labels[:500], min_steps=800
    )
    assert (
        (net.scores(extract_word_forms(texts[500:])) >= 0.5) == labels[500:]
    ).mean() >= 0.95


def test_scores_are_independent_of_batching_and_chunking(monkeypatch):
    texts = ["", example(0), generate_text(1, 500), "a", "", example(1)]
    net = train_convnet(
        extract_word_forms(texts).pieces(), np.arange(6) % 2, min_steps=5
    )
    unbatched_scores = [net.scores(extract_word_forms([text]))[0] for text in texts]

    monkeypatch.setattr(convnet, "_WORDS_AT_ONCE", 7)
    monkeypatch.setattr(characters, "_USUAL_LENGTH", 8)
    assert net.scores(extract_word_forms(texts)) == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_detects_single_insult_at_any_position_and_scores_edge_cases(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(n, example(n)) for n in range(400)] + EDGE_CASE_ROWS),
        "toxic",
        "place",
    )
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (900, 0),
        (901, None),
        (903, 0),
        (0, 0),
        (None, 1),
        (5000, 1),
    ]
    model = fit_toxicity_model(
        docs_df, make_labels_df(spark, labels), max_bytes=200_000
    )

    unseen_ids = range(1000, 1100)
    scores = evaluate_column_function(spark, model.score, map(example, unseen_ids))
    assert [score >= 0.5 for score in scores] == [
        number % 4 == 0 for number in unseen_ids
    ]
    null_score, empty_score, trailing_score, standalone_score = (
        evaluate_column_function(
            spark,
            model.score,
            [None, "", generate_text(1, 120_000) + " BLÖRK!", "snarfle"],
        )
    )
    assert null_score == empty_score < 0.5 < min(trailing_score, standalone_score)
    assert collect_row_counts(
        score_documents(docs_df, model).filter("score BETWEEN 0 AND 1"), "doc_id"
    ) == collect_row_counts(docs_df, "doc_id")


@pytest.mark.parametrize(
    ("rows", "marks"), [([], []), ([(1, "a"), (2, "b")], [(1, 0), (2, 0)])]
)
def test_flags_nothing_when_training_data_lacks_a_class(spark, rows, marks):
    docs_df = documents(spark, rows)
    marks = make_labels_df(spark, marks)
    model = fit_toxicity_model(docs_df, marks)
    first, second = evaluate_column_function(
        spark, model.score, ["a", generate_text(1)]
    )
    assert first == second < 0.5
    scored_df = score_documents(docs_df, model)
    assert flag_toxic(scored_df, calibrate_thresholds(scored_df, marks)).filter(
        "NOT flagged"
    ).count() == len(rows)


def test_selects_optimal_threshold_closest_to_default_per_language(spark):
    scores = {
        "shy": (0.125, 0.25),
        "loud": (0.75, 0.875),
        "clear": (0.125, 0.875),
        None: (0.125, 0.25),
    }
    rows = [
        (lang, class_scores[toxic], toxic)
        for lang, class_scores in scores.items()
        for toxic in (0, 0, 1, 1)
    ] + [("rare", 0.25, 1)]
    scored_df = table(
        spark,
        [(n, *row[:2]) for n, row in enumerate(rows)],
        doc_id=BIGINT,
        lang=STRING,
        score=DoubleType(),
    )
    labels_df = make_labels_df(spark, [(n, row[2]) for n, row in enumerate(rows)])
    thresholds = calibrate_thresholds(scored_df, labels_df, min_examples=2)

    flagged_df = flag_toxic(scored_df, thresholds)
    assert collect_by_id(flagged_df, "threshold", "lang") == {
        "shy": 0.25,
        "loud": 0.751,
        "clear": 0.5,
        None: 0.5,
        "rare": 0.5,
    }
    assert collect_row_counts(flagged_df.filter("flagged"), "lang") == {
        ("shy",): 2,
        ("loud",): 2,
        ("clear",): 2,
    }


def test_query_is_accurate_on_held_out_documents(spark, large_extract):
    labels_df = read_table(spark, large_extract, "labels")
    held_out_df = (
        toxicity_scores(spark, large_extract)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = collect_row_counts(held_out_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 0] < 0.15 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] < 0.02 * confusion_matrix[0, 0]
    )
