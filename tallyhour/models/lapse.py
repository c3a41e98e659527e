"""Predict the risk that an active identifier lapses, using logistic regression on its recent activity."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallyhour.execution import cached, create_local_df
from tallyhour.functions.times import occurred_within
from tallyhour.partitions import HourRange
from tallyhour.reports.activity import filter_attributed_events
from tallyhour.schemas import IDENTIFIER, STRING, columns

# Each feature is log-transformed as ln(1 + x).
FEATURES = ("event_count", "active_days", "idle_days")

_DOUBLE = DoubleType()
MODEL_SCHEMA = columns(
    features=ArrayType(STRING), weights=ArrayType(_DOUBLE), intercept=_DOUBLE
)

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LapseModel:
    """Fitted coefficients. The intercept is infinite for a single-class training set and None for an empty one."""

    weights: list[float]
    intercept: float | None

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> LapseModel:
        """Load a model from the single-row DataFrame produced by `as_frame`."""
        return cls(*model_df.select("weights", "intercept").first())

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, [{"features": list(FEATURES), **asdict(self)}], MODEL_SCHEMA
        )

    def score(self, events: DataFrame, window: HourRange) -> DataFrame:
        """Return the features and `lapse_risk` over `window` for each identifier active in it."""
        terms = (weight * F.log1p(name) for weight, name in zip(self.weights, FEATURES))
        log_odds = sum(terms, F.lit(self.intercept).cast(_DOUBLE))
        return _build_activity_features(events, window).select(
            IDENTIFIER, *FEATURES, _sigmoid(log_odds).alias("lapse_risk")
        )


def fit_lapse_model(
    events: DataFrame,
    window: HourRange,
    inactivity_days: int = 7,
    l2_penalty: float = 0.005,
) -> LapseModel:
    """Fit a model that predicts which identifiers active in `window` have no events in the next `inactivity_days`.

    Minimizes the mean log loss plus `l2_penalty` times the sum of squared weights. The intercept is
    not regularized. Identifiers with identical features are aggregated into one weighted example.
    """
    label_counts = F.count("*").alias("identifiers"), F.count_if("lapsed").alias(
        "lapsed"
    )
    with cached(
        _build_activity_features(events, window, inactivity_days)
        .groupBy(*FEATURES)
        .agg(*label_counts)
    ) as examples:
        total_count, lapsed_count = examples.agg(
            F.sum("identifiers"), F.sum("lapsed")
        ).first()
        zero_weights = [0.0] * len(FEATURES)
        if not total_count:
            return LapseModel(zero_weights, None)
        if lapsed_count in (0, total_count):
            return LapseModel(zero_weights, np.inf if lapsed_count else -np.inf)
        initial_coefs = np.array(
            [np.log(lapsed_count / (total_count - lapsed_count)), *zero_weights]
        )
        intercept, *weights = _fit_newton(
            examples, total_count, l2_penalty, initial_coefs
        ).tolist()
    return LapseModel(weights, intercept)


def _build_activity_features(
    events: DataFrame, window: HourRange, horizon_days: int = 0
) -> DataFrame:
    """Build features for each identifier active in `window`, with a `lapsed` label for the next `horizon_days`."""
    last_day = window.last.day_number
    in_window = F.col("day") <= last_day
    observed_events = events.filter(
        occurred_within(HourRange(window.first, window.last + 24 * horizon_days))
    )
    features = (
        F.sum(F.when(in_window, F.col("count"))).alias("event_count"),
        F.count_if(in_window).alias("active_days"),
        (last_day - F.max(F.when(in_window, F.col("day"))))
        .cast("int")
        .alias("idle_days"),
    )
    daily_counts = (
        filter_attributed_events(observed_events).groupBy(IDENTIFIER, "day").count()
    )
    return (
        daily_counts.groupBy(IDENTIFIER)
        .agg(*features, F.bool_and(in_window).alias("lapsed"))
        .filter("active_days > 0")
    )


def _fit_newton(
    examples: DataFrame, total_count: int, l2_penalty: float, initial_coefs: np.ndarray
) -> np.ndarray:
    """Run Newton's method with step halving. Each iteration is one aggregation of 21 sums, regardless of data size."""
    inputs = [F.lit(1.0), *map(F.log1p, FEATURES)]
    num_coefs = len(inputs)
    log_odds = sum(
        F.col("coefficients")[index] * value for index, value in enumerate(inputs)
    )
    z = F.col("z")
    count = F.col("identifiers")
    lapsed_count = F.col("lapsed")
    risk = _sigmoid(z)
    residual = count * risk - lapsed_count
    curvature = count * risk * (1 - risk)
    sums = [
        F.sum(
            count * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))))
            - lapsed_count * z
        ),
        *[F.sum(residual * value) for value in inputs],
        *[F.sum(curvature * a * b) for a in inputs for b in inputs],
    ]
    ridge = np.diag([0.0] + [2 * l2_penalty] * len(FEATURES))

    best_coefs = initial_coefs
    best_loss = np.inf
    step = np.zeros(num_coefs)
    for _ in range(_MAX_ITERATIONS):
        candidate = best_coefs + step
        scored = examples.withColumn(
            "coefficients", F.explode(F.lit([candidate.tolist()]))
        ).withColumn("z", log_odds)
        means = np.array(scored.agg(*sums).first()) / total_count
        loss = means[0] + candidate @ ridge @ candidate / 2
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        gradient = means[1 : num_coefs + 1] + ridge @ candidate
        hessian = means[num_coefs + 1 :].reshape(num_coefs, num_coefs) + ridge
        best_coefs = candidate
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return best_coefs + step
    raise ArithmeticError(f"the fit did not converge in {_MAX_ITERATIONS} steps")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
