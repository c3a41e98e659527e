"""Tests comparing the fitted models with NumPy reference implementations."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallyhour.models.lapse import LapseModel, fit_lapse_model
from tallyhour.models.segments import segment_identifiers
from tallyhour.partitions import FIRST_HOUR, ORIGINS
from tallyhour.queries import estimates
from tallyhour.schemas import IDENTIFIER
from tests.support import make_event, make_events_df, collect_row_counts, run_sql


@pytest.fixture(params=["awkward_extract", "large_extract"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def count_events_by(data_dir, keys, condition):
    """Count the events matching `condition`, grouped by `keys`."""
    table = run_sql(
        data_dir,
        f"SELECT {keys}, count(*) FROM activity_events WHERE {condition} GROUP BY ALL",
    )
    return Counter(
        {tuple(key): count for *key, count in zip(*table.to_pydict().values())}
    )


def test_forecast_matches_least_squares_fit(spark, data_dir):
    counts = count_events_by(
        data_dir, "event_origin, strftime(occurred_at, '%Y-%m-%d %H:00:00')", "true"
    )
    elapsed_hours = np.arange(720)
    design_matrix = np.column_stack(
        [
            np.eye(24)[elapsed_hours % 24],
            np.eye(7)[elapsed_hours // 24 % 7],
            elapsed_hours,
        ]
    )
    hours = [(FIRST_HOUR + n).text for n in range(720)]

    forecasts = {
        row[:2]: row[2:]
        for row in estimates.hourly_volume_forecast(spark, data_dir).collect()
    }

    assert len(forecasts) == 48 * len(ORIGINS)
    for origin in ORIGINS:
        observed = np.array([counts[origin, hour] for hour in hours])
        fitted = (
            design_matrix
            @ np.linalg.lstsq(design_matrix[:672], observed[:672], rcond=None)[0]
        )
        for n in range(672, 720):
            assert forecasts[origin, hours[n]] == pytest.approx(
                (max(fitted[n], 0), observed[n]), abs=1e-7
            )


def test_segments_are_converged_k_means_clusters(spark, data_dir):
    counts = count_events_by(
        data_dir, "a_unique_identifier, event_type", "a_unique_identifier IS NOT NULL"
    )
    type_counts = Counter()
    identifier_counts = Counter()
    for (identifier, event_type), count in counts.items():
        type_counts[event_type] += count
        identifier_counts[identifier] += count
    top_types = sorted(
        type_counts.keys() - {None}, key=lambda name: (-type_counts[name], name)
    )[:10]

    members = estimates.activity_segments(spark, data_dir).collect()

    assert sorted(row[:2] for row in members) == sorted(identifier_counts.items())
    features = np.array(
        [
            [counts[row[IDENTIFIER], name] / row.event_count for name in top_types]
            for row in members
        ]
    )
    segments = np.array([row.segment for row in members])
    assert set(segments) == {0, 1, 2, 3}
    assert len(set(zip(map(tuple, features), segments))) == len(
        set(map(tuple, features))
    )
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(members)), segments]
    assert [row.distance for row in members] == pytest.approx(
        assigned_distances, abs=1e-7
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98


@pytest.mark.parametrize(
    ("types", "segments"), [([], 0), ([None, None], 1), (["a", "a", "b", None], 3)]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, types, segments):
    fitted = segment_identifiers(
        make_events_df(
            spark, [make_event(who=n, event_type=name) for n, name in enumerate(types)]
        )
    )
    assert (
        fitted.model.count()
        == len(collect_row_counts(fitted.members, "segment"))
        == segments
    )
    assert [row.distance for row in fitted.members.collect()] == [0] * len(types)


def test_lapse_risk_matches_l2_regularized_logistic_regression(spark, data_dir):
    daily_counts = defaultdict(dict)
    not_null_filter = "a_unique_identifier IS NOT NULL AND occurred_at IS NOT NULL"
    for (identifier, day), count in count_events_by(
        data_dir, "a_unique_identifier, occurred_at::DATE", not_null_filter
    ).items():
        daily_counts[identifier][(day - date(2023, 12, 31)).days] = count

    def build_features(first_day, last_day):
        window_counts = {
            identifier: {
                day: n for day, n in counts.items() if first_day <= day <= last_day
            }
            for identifier, counts in daily_counts.items()
        }
        return {
            identifier: (sum(counts.values()), len(counts), last_day - max(counts))
            for identifier, counts in window_counts.items()
            if counts
        }

    training_features = build_features(1, 21)
    still_active = build_features(22, 28)
    scoring_features = build_features(10, 30)
    inputs = np.log1p(list(training_features.values()))
    labels = np.array(
        [identifier not in still_active for identifier in training_features]
    )
    feature_means = inputs.mean(axis=0)
    weights = np.zeros(3)
    intercept = 0.0
    for _ in range(20_000):
        errors = (
            1 / (1 + np.exp(-(inputs - feature_means) @ weights - intercept)) - labels
        )
        weights -= 0.5 * (
            errors @ (inputs - feature_means) / len(labels) + 0.01 * weights
        )
        intercept -= errors.mean()

    rows = estimates.lapse_risk_model(spark, data_dir).collect()

    assert (
        len(rows) == len(scoring_features)
        and {row[0]: row[1:4] for row in rows} == scoring_features
    )
    log_odds = (
        np.log1p([row[1:4] for row in rows]) - feature_means
    ) @ weights + intercept
    assert [row.lapse_risk for row in rows] == pytest.approx(
        1 / (1 + np.exp(-log_odds)), abs=1e-8
    )


@pytest.mark.parametrize(("days", "risk"), [([15], 1.0), ([15, 25], 0.0), ([25], None)])
def test_lapse_model_handles_single_class_or_empty_training_data(
    spark, deployment, days, risk
):
    events_df = make_events_df(spark, [make_event(f"2024-01-{day}") for day in days])
    model = fit_lapse_model(events_df, estimates.LAPSE_TRAINING_WINDOW)
    assert collect_row_counts(
        model.score(events_df, estimates.LAPSE_SCORING_WINDOW), "lapse_risk"
    ) == {(risk,): 1}
    assert model.weights == [0, 0, 0]
    assert (
        LapseModel.from_frame(deployment.publish("model", model.as_frame(spark)))
        == model
    )
