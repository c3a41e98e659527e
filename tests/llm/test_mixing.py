"""Test source targets against hand-computed values, and resampling to meet those targets."""

import re
from collections import Counter

import pytest

from tallyhour.execution import session_settings
from tallyhour.llm.mixing import (
    mix_sources,
    make_named_weights,
    make_cyclic_weights,
    compute_source_targets,
    with_best_seeds,
    word_count,
)
from tallyhour.llm.queries import read_table, source_mix
from tallyhour.schemas import BIGINT, STRING
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import evaluate_column_function, collect_row_counts


def make_sized_docs_df(spark, rows):
    return table(spark, rows, doc_id=BIGINT, source=STRING, size=BIGINT).repartition(3)


def test_word_count_splits_only_on_ascii_whitespace(spark):
    assert evaluate_column_function(
        spark, word_count, [None, "", " \t", "a", " a\x0bb\x0cc\r\n", "a b\x1cc"]
    ) == [0, 0, 0, 1, 3, 1]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_sized_docs_df(
        spark,
        [
            (1, "a", 10),
            (2, "b", 100),
            (3, None, 190),
            (4, "empty", None),
            (5, "unwanted", 100),
        ],
    )
    weights = make_named_weights({"a": 5, "b": 2, None: 2, "empty": 9})
    # The budget is 500. Capping `a` at 20 raises `b` to 240, which is capped at 200, leaving 280 for the null source.
    assert collect_row_counts(
        compute_source_targets(docs, weights, "size", 1.25, 2), "source", "target"
    ) == Counter([("a", 20), ("b", 200), (None, 280), ("empty", 0), ("unwanted", 0)])
    assert collect_row_counts(
        compute_source_targets(docs, weights, "size", 9, 2), "rate"
    ) == {(2,): 3, (0,): 2}


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￿", "\U0001f600", None]
    docs = make_sized_docs_df(spark, [(0, source, 1) for source in reversed(sources)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        targets = compute_source_targets(docs, make_cyclic_weights([5, 2, 1]), "size")
    assert collect_by_id(targets, "weight", "source") == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_replicates_by_integer_rate_and_samples_fractional_remainder(
    spark, without_broadcasts
):
    docs = make_sized_docs_df(
        spark, [(doc_id, "hot" if doc_id % 3 else None, 1) for doc_id in range(6000)]
    )
    weights = make_named_weights({"hot": 1000, None: 5000})
    targets = compute_source_targets(docs, weights, "size")
    mixed = collect_row_counts(mix_sources(docs, targets), "source", "copy", "doc_id")

    copy_counts = Counter(row[:2] for row in mixed.elements())
    assert copy_counts == pytest.approx(
        {("hot", 0): 1000, (None, 0): 2000, (None, 1): 2000, (None, 2): 1000}, abs=80
    )
    assert copy_counts[None, 1] == 2000
    assert (
        collect_row_counts(
            mix_sources(docs.repartition(5), targets), "source", "copy", "doc_id"
        )
        == mixed
    )
    reseeded = compute_source_targets(docs, weights, "size", seed=1)
    assert (
        collect_row_counts(mix_sources(docs, reseeded), "source", "copy", "doc_id")
        != mixed
    )


def test_best_seeds_meet_targets_for_small_sources_with_skewed_sizes(
    spark, without_broadcasts
):
    docs = make_sized_docs_df(
        spark,
        [
            (doc_id, [None, *"abcde"][doc_id % 6], (doc_id % 23) ** 2 or None)
            for doc_id in range(120)
        ],
    )
    baseline_targets = compute_source_targets(
        docs.union(make_sized_docs_df(spark, [(0, "gone", 100)])),
        make_cyclic_weights([1]),
        "size",
        0.5,
    )
    targets = with_best_seeds(docs, baseline_targets, "size")

    def max_relative_error(targets_df):
        sampled_sizes = (
            mix_sources(docs, targets_df)
            .groupBy("source", "target")
            .sum("size")
            .collect()
        )
        assert len(sampled_sizes) == 6
        return max(abs(size / target - 1) for _, target, size in sampled_sizes)

    assert (
        max_relative_error(targets) < 0.03
        and max_relative_error(baseline_targets) > 0.2
    )
    assert collect_by_id(targets, "seed", "source")["gone"] == 0
    assert collect_row_counts(
        with_best_seeds(docs.repartition(7), baseline_targets, "size")
    ) == collect_row_counts(targets)


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_ROWS[1:2]
        + EDGE_CASE_ROWS[3:]
        + [(1, "word", None, None), EDGE_CASE_ROWS[0]],
        [],
    ],
)
def test_upsampling_edge_case_rows_preserves_columns(spark, rows):
    docs = with_conflicting_columns(
        documents(spark, rows), "rate", "weight", "target", "seed", "attempt"
    )
    targets = compute_source_targets(
        docs, make_cyclic_weights([1]), word_count("text"), 2, 2
    )
    mixed = mix_sources(docs, with_best_seeds(docs, targets, word_count("text")))
    passthrough_df = docs.drop("copy", "target")
    assert collect_row_counts(mixed, *passthrough_df.columns) == collect_row_counts(
        passthrough_df.union(passthrough_df)
    )


def test_query_approximates_targets_without_python_udfs(spark, large_extract, capsys):
    docs = {
        row.doc_id: row
        for row in read_table(spark, large_extract, "documents").collect()
    }
    result = source_mix(spark, large_extract)
    rows = result.collect()
    sampled_sizes = Counter()
    targets = {}
    for row in rows:
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[row.doc_id].text))
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[docs[row.doc_id].source] += row.taken
        targets[docs[row.doc_id].source] = row.target

    assert len(rows) == len(docs) and sampled_sizes == pytest.approx(targets, rel=0.01)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    result.explain()
    assert "Python" not in capsys.readouterr().out
