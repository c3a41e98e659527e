"""Tests that the code paths for large or skewed data return the same results as the default paths."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhour.execution import session_settings
from tallyhour.operators import joins
from tallyhour.operators.linking import find_linked_groups
from tallyhour.queries.registry import QUERIES, get_query_sql
from tests.support import (
    as_multiset,
    make_event,
    make_events_df,
    collect_row_counts,
    run_sql,
)


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing, and treat keys with more than five rows as skewed."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def facts(spark):
    skewed_key_expr = (
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN nullif(id % 200, 1) ELSE id END AS k"
    )
    return spark.range(900, numPartitions=60).selectExpr("id", skewed_key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, nothing_fits, facts, how):
    dimension_df = spark.range(0, 400, 2).selectExpr("id AS k", "-id AS value")
    assert collect_row_counts(
        joins.join_dimension(facts, dimension_df, ["k"], how)
    ) == collect_row_counts(facts.join(dimension_df, "k", how))


def test_salted_join_distributes_identical_rows_across_all_partitions(
    spark, nothing_fits, facts
):
    joined_df = joins.join_dimension(
        facts.select("k"), spark.range(900).toDF("k"), ["k"]
    )
    hot_key_partitions = [
        partition_id
        for key, partition_id in collect_row_counts(
            joined_df.select("k", F.spark_partition_id())
        )
        if key == 0
    ]
    assert len(hot_key_partitions) == 8


@pytest.mark.parametrize(
    "name",
    [
        "keep_latest_loads",
        "load_restatements",
        "load_events_raw",
        "redelivered_files",
        "stale_partitions",
    ],
)
def test_queries_match_sql_with_broadcast_disabled(
    spark, nothing_fits, awkward_extract, name
):
    assert collect_row_counts(QUERIES[name](spark, awkward_extract)) == as_multiset(
        run_sql(awkward_extract, get_query_sql(name))
    )


def test_linked_groups_match_union_find_components(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        (identifier, position + step)
        for position, identifier in enumerate(chain)
        for step in (0, 1)
    ]
    edges += [(identifier, 5000) for identifier in range(1000, 1300)]
    edges += [
        (rng.randrange(1250, 1800), rng.choice([None, rng.randrange(1250, 1600)]))
        for _ in range(900)
    ]

    parent = {identifier: identifier for identifier, _ in edges}
    first_identifier_by_device = {}

    def find_root(identifier):
        return (
            identifier
            if parent[identifier] == identifier
            else find_root(parent[identifier])
        )

    for identifier, device in edges:
        if device is not None:
            low, high = sorted(
                [
                    find_root(identifier),
                    find_root(
                        first_identifier_by_device.setdefault(device, identifier)
                    ),
                ]
            )
            parent[high] = low
    group_sizes = Counter(map(find_root, parent))
    event_counts = Counter(find_root(identifier) for identifier, _ in edges)

    groups_df = find_linked_groups(
        make_events_df(
            spark,
            [
                make_event(who=identifier, another_id=device)
                for identifier, device in edges
            ],
        )
    )
    assert collect_row_counts(groups_df) == {
        (
            identifier,
            find_root(identifier),
            group_sizes[find_root(identifier)],
            event_counts[find_root(identifier)],
        ): 1
        for identifier in parent
    }
