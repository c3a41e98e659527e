"""A text quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

Trusted texts are the positives, and the corpus itself is unlabelled. The class prior is estimated
first, from how much of the corpus resembles the positives (best-bin estimation, Garg et al., 2021).
The negative-class risk can then be estimated as the loss on the corpus minus the prior-weighted
loss on the positives. A linear model on `text_shape` features minimises the resulting non-negative
PU risk (Kiryo et al., 2017). The risk is convex, so Newton's method converges in a few passes over
the features of the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.llm.arrays import sigmoid
from tallyhour.llm.frames import array_literal, sample_by_hash
from tallyhour.llm.tasks import map_texts
from tallyhour.llm.text_shape import NUM_SHAPE_FEATURES, extract_shape_features
from tallyhour.operators.joins import join_dimension

_WEIGHT_DECAY = 1e-3

# Training stops when the next step's expected decrease in risk falls below this value.
_TOLERANCE = 1e-7

# Features are proportions. Floor their standard deviation to avoid amplifying near-constant features.
_MIN_SPREAD = 0.05

_SCORE_BINS = 1000
_PRIOR_LIMITS = 0.01, 0.99
_STANDARD_ERRORS = 3


class _Loss(NamedTuple):
    """A loss value with its gradient and Hessian with respect to the parameters (weights followed by bias)."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    def times(self, factor: float) -> _Loss:
        return _Loss(*(factor * component for component in self))

    def plus(self, other: _Loss) -> _Loss:
        return _Loss(*(left + right for left, right in zip(self, other)))


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of text quality. `prior` is the fraction of high-quality text in the training corpus."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.weights).sum(axis=1) + self.bias)

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1 that depends only on the full text. Null text is scored as empty text."""
        return map_texts(
            lambda texts: self.scores(extract_shape_features(texts)), text, "double"
        )


def fit_quality_model(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    prior: float | None = None,
    max_examples: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on `docs_df`, using the documents whose id is in `trusted_df` as positives.

    Training uses every document as unlabelled data and at most `max_examples` positives. If
    `prior` is not given, it is estimated over all documents.

    Duplicate documents count each time, while duplicate or unknown trusted ids are ignored. With no
    positives (e.g. an empty table), the model scores every text as the prior, or 0.5 if none is given.
    """
    features = map_texts(
        lambda texts: list(extract_shape_features(texts).astype(np.float32)),
        text_col,
        "array<float>",
    )
    trusted_ids_df = trusted_df.select(
        F.col(id_col).alias("id"), F.lit(True).alias("trusted")
    ).distinct()
    features_df = materialize(
        docs_df.select(F.col(id_col).alias("id"), features.alias("features")),
        "text-shapes",
    )
    training_df = materialize(
        join_dimension(features_df, trusted_ids_df, ["id"], "left"), "text-shapes"
    )

    positives = _collect_features(
        sample_by_hash(training_df.filter("trusted"), "id", max_examples, seed)
    )
    if not len(positives):
        prior = float(np.clip(0.5 if prior is None else prior, *_PRIOR_LIMITS))
        return QualityModel(
            np.zeros(NUM_SHAPE_FEATURES), math.log(prior / (1 - prior)), prior
        )
    if prior is None:
        prior = _estimate_prior(training_df, fit_pu_ranker(positives, training_df))
    # If the prior is overestimated, the model compensates by accepting an entire category of low-quality
    # text. A slight underestimate is harmless.
    conservative_prior = max(
        prior - _STANDARD_ERRORS * math.sqrt(prior * (1 - prior) / max_examples),
        prior / 2,
    )
    return replace(
        minimise_nnpu_risk(positives, training_df, conservative_prior), prior=prior
    )


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Keep rows whose text scores at least `min_score`, preserving all columns and duplicates."""
    return docs_df.filter(model.score(text_col) >= min_score)


def minimise_nnpu_risk(
    positives: np.ndarray, unlabelled: np.ndarray | DataFrame, prior: float
) -> QualityModel:
    """Fit a model to positive and unlabelled features using the non-negative risk estimator with logistic loss."""

    def compute_risks(
        parameters: np.ndarray, unlabelled_loss: _Loss
    ) -> tuple[_Loss, _Loss]:
        negative_risk = unlabelled_loss.plus(
            _compute_negative_class_loss(positives, parameters).times(-prior)
        )
        return (
            _compute_positive_class_loss(positives, parameters).times(prior),
            negative_risk,
        )

    return QualityModel(
        *_optimise_parameters(unlabelled, positives.shape[1], compute_risks), prior
    )


def fit_pu_ranker(
    positives: np.ndarray, unlabelled: np.ndarray | DataFrame
) -> QualityModel:
    """Fit a standard positive-versus-unlabelled logistic regression that ranks texts by apparent quality."""

    def compute_risks(
        parameters: np.ndarray, unlabelled_loss: _Loss
    ) -> tuple[_Loss, _Loss]:
        return _compute_positive_class_loss(positives, parameters).times(
            0.5
        ), unlabelled_loss.times(0.5)

    return QualityModel(
        *_optimise_parameters(unlabelled, positives.shape[1], compute_risks), 0.5
    )


def estimate_best_bin_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled data from histograms in ascending score order.

    Above a threshold that no negative reaches, the unlabelled tail fraction equals the positive tail
    fraction times the prior. The chosen threshold minimises an upper confidence bound on their ratio.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    margin = sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], *_PRIOR_LIMITS)
    )


def _collect_features(sample_df: DataFrame) -> np.ndarray:
    values = (
        sample_df.select("features").toArrow()["features"].combine_chunks().flatten()
    )
    return values.to_numpy().reshape(-1, NUM_SHAPE_FEATURES)


def _estimate_prior(training_df: DataFrame, ranker: QualityModel) -> float:
    terms = F.zip_with(
        "features",
        array_literal(ranker.weights.tolist(), "double"),
        lambda value, weight: value * weight,
    )
    logit = F.aggregate(terms, F.lit(ranker.bias), lambda acc, term: acc + term)
    histogram_df = training_df.groupBy(F.floor(_SCORE_BINS / (1 + F.exp(-logit)))).agg(
        F.count("trusted"), F.count("*")
    )
    _, positive_counts, unlabelled_counts = np.array(sorted(histogram_df.collect())).T
    return estimate_best_bin_prior(positive_counts, unlabelled_counts)


def _compute_loss_sums(features: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Return the row count and the summed negative-class loss, gradient and Hessian as one flat array."""
    design_matrix = np.hstack([features, np.ones((len(features), 1))])
    logits = design_matrix @ parameters
    scores = sigmoid(logits)
    weighted_matrix = design_matrix * np.sqrt(scores * sigmoid(-logits))[:, None]
    return np.concatenate(
        [
            [len(design_matrix), np.logaddexp(0, logits).sum()],
            scores @ design_matrix,
            (weighted_matrix.T @ weighted_matrix).ravel(),
        ]
    )


def _compute_negative_class_loss(
    examples: np.ndarray | DataFrame, parameters: np.ndarray
) -> _Loss:
    """Return the mean negative-class logistic loss of a feature matrix or a DataFrame with a `features` column."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = _compute_loss_sums(np.empty((0, NUM_SHAPE_FEATURES)), parameters)
        for batch in batches:
            total += _compute_loss_sums(
                batch["features"].flatten().to_numpy().reshape(-1, NUM_SHAPE_FEATURES),
                parameters,
            )
        yield pa.record_batch({"sums": [total]})

    if isinstance(examples, DataFrame):
        # Collects one row per partition.
        partial_sums = (
            examples.select("features")
            .mapInArrow(aggregate_partition, "sums array<double>")
            .toArrow()
        )
        sums = sum(partial_sums["sums"].to_numpy())
    else:
        sums = _compute_loss_sums(examples, parameters)
    (value,), gradient, hessian = np.split(sums[1:] / sums[0], [1, 1 + len(parameters)])
    return _Loss(value, gradient, hessian.reshape(len(parameters), -1))


def _compute_positive_class_loss(features: np.ndarray, parameters: np.ndarray) -> _Loss:
    loss = _compute_negative_class_loss(features, -parameters)
    return loss._replace(gradient=-loss.gradient)


def _optimise_parameters(
    unlabelled: np.ndarray | DataFrame, num_features: int, compute_risks: Callable
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise `positive_risk + max(negative_risk, 0)`.

    `compute_risks` returns both terms, given the parameters and the negative-class loss on `unlabelled`.
    """
    parameters = np.zeros(num_features + 1)
    unlabelled_loss = _compute_negative_class_loss(unlabelled, parameters)
    # Every score is initially 0.5, so the feature moments can be recovered from the derivatives.
    variances = (
        4 * (unlabelled_loss.curvature.diagonal() - unlabelled_loss.gradient**2)[:-1]
    )
    weight_decay = np.diag(
        np.append(_WEIGHT_DECAY * np.maximum(variances, _MIN_SPREAD**2), 0)
    )

    def evaluate_objective(
        theta: np.ndarray, loss: _Loss
    ) -> tuple[float, _Loss, _Loss]:
        positive_term, negative_term = compute_risks(theta, loss)
        positive_term = positive_term.plus(
            _Loss(theta @ weight_decay @ theta / 2, weight_decay @ theta, weight_decay)
        )
        return (
            positive_term.value + max(negative_term.value, 0),
            positive_term,
            negative_term,
        )

    (risk, positive_risk, negative_risk), negative_weight = (
        evaluate_objective(parameters, unlabelled_loss),
        1.0,
    )
    while True:
        step, negative_weight = _compute_newton_step(
            positive_risk, negative_risk, negative_weight
        )
        expected_decrease = risk - (
            positive_risk.value
            + positive_risk.gradient @ step
            + max(negative_risk.value + negative_risk.gradient @ step, 0)
        )
        while expected_decrease > _TOLERANCE:
            trial = evaluate_objective(
                parameters + step,
                _compute_negative_class_loss(unlabelled, parameters + step),
            )
            if trial[0] <= risk - expected_decrease / 100:
                break
            step = step / 2
            expected_decrease = expected_decrease / 2
        else:
            return parameters[:-1], float(parameters[-1])
        parameters, (risk, positive_risk, negative_risk) = parameters + step, trial


def _compute_newton_step(
    positive_risk: _Loss, negative_risk: _Loss, negative_weight: float
) -> tuple[np.ndarray, float]:
    """Return a Newton step and its negative-class risk weight, chosen to zero that risk and clipped to [0, 1]."""
    hessian = positive_risk.curvature + negative_weight * negative_risk.curvature
    positive_step, negative_step = -np.linalg.lstsq(
        hessian, np.stack([positive_risk.gradient, negative_risk.gradient], axis=1)
    )[0].T
    residual_risk = negative_risk.value + negative_risk.gradient @ positive_step
    max_decrease = -negative_risk.gradient @ negative_step
    negative_weight = (
        0.0
        if residual_risk <= 0
        else 1.0 if residual_risk >= max_decrease else residual_risk / max_decrease
    )
    return positive_step + negative_weight * negative_step, negative_weight
