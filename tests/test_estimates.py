"""Tests that sketch-based estimates match exact results within their error bounds."""

import math

import pytest

from tallyhour.queries import estimates
from tallyhour.reports import audience
from tests.support import run_sql

NON_NULL_EVENTS_SQL = "(FROM activity_events WHERE a_unique_identifier IS NOT NULL AND occurred_at IS NOT NULL)"


@pytest.fixture(params=["awkward_extract", "large_extract", "empty_extract"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, statement):
    """Run a SQL query and return each row's last column, keyed by the remaining columns."""
    rows = [list(row.values()) for row in run_sql(data_dir, statement).to_pylist()]
    return {tuple(key): value for *key, value in rows}


def is_close(estimate, exact, scale):
    return abs(estimate - exact) <= max(0.05 * scale, 2)


def test_active_identifiers(spark, data_dir):
    periods_sql = " UNION ALL ".join(
        f"""SELECT event_origin, '{grain}', date_trunc('{grain}', occurred_at)::DATE::VARCHAR, list(a_unique_identifier)
        FROM {NON_NULL_EVENTS_SQL} GROUP BY ALL"""
        for grain in ("day", "week", "month")
    )
    expected = query_exact_values(data_dir, periods_sql)
    for *period, event_count, estimate in estimates.approx_active_identifiers(
        spark, data_dir
    ).collect():
        identifiers = expected.pop(tuple(period))
        assert event_count == len(identifiers)
        assert estimate >= 1 and is_close(
            estimate, len(set(identifiers)), len(set(identifiers))
        )
    assert not expected


def test_delay_percentiles(spark, data_dir):
    expected = query_exact_values(
        data_dir,
        """SELECT received_at::DATE::VARCHAR, event_origin,
            list_sort(list(epoch_us(received_at) - epoch_us(occurred_at)))
        FROM activity_events WHERE occurred_at IS NOT NULL GROUP BY ALL""",
    )
    for day, origin, count, *percentiles in estimates.approx_delay_percentiles(
        spark, data_dir
    ).collect():
        delays = [micros // 1_000_000 for micros in expected.pop((day, origin))]
        assert count == len(delays) and percentiles == sorted(percentiles)
        for quantile, delay in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert delay in delays[max(min_rank - 1, 0) : max_rank]
    assert not expected


def test_heavy_hitters(spark, data_dir):
    counts = query_exact_values(
        data_dir,
        """SELECT event_origin, a_unique_identifier, [count(*), sum(count(*)) OVER (PARTITION BY event_origin)::BIGINT]
        FROM activity_events WHERE a_unique_identifier IS NOT NULL GROUP BY 1, 2""",
    )
    for (
        origin,
        identifier,
        estimate,
        origin_events,
    ) in estimates.approx_heavy_identifiers(spark, data_dir).collect():
        count, total = counts.pop((origin, identifier))
        assert origin_events == total
        assert count >= 0.001 * total >= abs(estimate - count)
    assert all(count < 0.002 * total for count, total in counts.values())


def test_origin_overlap(spark, data_dir):
    active_ids = query_exact_values(
        data_dir,
        f"""SELECT date_trunc('week', occurred_at)::DATE::VARCHAR, event_origin, list(DISTINCT a_unique_identifier)
        FROM {NON_NULL_EVENTS_SQL} GROUP BY ALL""",
    )
    pairs = {
        (week, a, b)
        for week, a in active_ids
        for other_week, b in active_ids
        if week == other_week and a < b
    }
    for (
        week,
        a,
        b,
        approx_union,
        approx_intersection,
    ) in estimates.approx_origin_overlap(spark, data_dir).collect():
        pairs.remove((week, a, b))
        ids_a = set(active_ids[week, a])
        ids_b = set(active_ids[week, b])
        union_size = len(ids_a | ids_b)
        assert (
            0 <= approx_intersection <= approx_union
            and is_close(approx_union, union_size, union_size)
            and is_close(approx_intersection, len(ids_a & ids_b), union_size)
        )
    assert not pairs


def test_error_bounds_hold_when_cardinality_far_exceeds_sketch_size(spark):
    """Use skewed data: per origin, one identifier has a third of the events, one has 0.2%, and 398,800 have one each."""
    events_df = spark.range(0, 600_000, 1, 4).selectExpr(
        "id", "explode(array('a', 'b')) AS event_origin"
    )
    events_df = events_df.selectExpr(
        "event_origin",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1500 IN (1, 2, 4) THEN -2 "
        "ELSE id + if(event_origin = 'b', 300000, 0) END AS a_unique_identifier",
        "timestamp_seconds(id % 86400) AS occurred_at",
    )

    heavy_hitters = audience.find_heavy_hitters(events_df).collect()
    assert sorted(row[:2] for row in heavy_hitters) == [
        ("a", -2),
        ("a", -1),
        ("b", -2),
        ("b", -1),
    ]
    assert all(
        abs(row.approx_events - {-1: 200_000, -2: 1200}[row.a_unique_identifier]) <= 600
        for row in heavy_hitters
    )

    periods = audience.estimate_active_by_period(
        audience.build_hourly_sketches(events_df)
    ).collect()
    assert len(periods) == 6 and all(
        is_close(row.approx_identifiers, 398_802, 398_802) for row in periods
    )

    (overlap,) = audience.estimate_origin_overlap(events_df).collect()
    assert is_close(overlap.approx_either, 598_202, 598_202) and is_close(
        overlap.approx_both, 199_402, 598_202
    )
