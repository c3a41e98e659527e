"""Test greedy string tiling against a reference implementation, and detection of injected synthetic benchmark items."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhour.execution import materialize
from tallyhour.llm import decontamination
from tallyhour.llm.arrays import mix
from tallyhour.llm.decontamination import (
    benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from tallyhour.llm.queries import benchmark_contamination, read_table
from tallyhour.llm.tiling import find_greedy_tiles
from tallyhour.schemas import BIGINT, STRING
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_row_counts

BENCHMARK_WORDS = [f"w{i}" for i in range(20)]


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=BIGINT, text=STRING)


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_start, text_start):
        pairs = [*zip(pattern[pattern_start:], text[text_start:]), (None, None)]
        return next(
            length
            for length, (left, right) in enumerate(pairs)
            if left is None or left != right
        )

    while True:
        matches = [
            (*starts, match_length(*starts))
            for starts in product(range(len(pattern)), range(len(text)))
        ]
        pattern_start, text_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append((pattern_start, text_start, length))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiling_matches_reference(pattern, text, min_match):
    assert find_greedy_tiles(
        mix(np.array(pattern)), mix(np.array(text)), min_match
    ) == reference_greedy_tiling(pattern, text, min_match)


def test_prefilter_and_seed_join_preserve_all_matches_and_tiles(
    spark, without_broadcasts
):
    rng = random.Random(2)
    items = [rng.choices("abcd", k=rng.randint(0, 16)) for _ in range(12)]
    texts = [rng.choices("abcd", k=rng.randint(0, 60)) for _ in range(40)]
    docs = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    matches = benchmark_matches(
        docs,
        make_benchmark_df(spark, [(n, " ".join(item)) for n, item in enumerate(items)]),
        4,
        0.5,
    )

    expected = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = reference_greedy_tiling(item, text, 4)
        if tiles and 2 * sum(length for _, _, length in tiles) >= len(item):
            expected[doc_id, item_id] = tiles
    assert len(expected) > 20
    assert {
        (row.key.id, row.item_id): [tuple(tile) for tile in row.tiles]
        for row in matches.collect()
    } == expected


def test_detects_reordered_and_reformatted_items_meeting_coverage_threshold(spark):
    injected_texts = {
        1: " ".join(BENCHMARK_WORDS),
        2: ",\n".join(BENCHMARK_WORDS).upper(),
        3: f" {generate_text(1, 30)} ".join(
            " ".join(BENCHMARK_WORDS[start : start + 5]) for start in (15, 0, 10, 5)
        ),
        4: " ".join(BENCHMARK_WORDS[:10]),
        5: " ".join(BENCHMARK_WORDS[:9] * 3),
        6: " x ".join(
            " ".join(BENCHMARK_WORDS[start : start + 4]) for start in range(0, 20, 4)
        ),
    }
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id)} {text} {generate_text(-doc_id)}")
            for doc_id, text in injected_texts.items()
        ],
    )
    report = build_contamination_report(
        docs,
        benchmark_matches(
            docs, make_benchmark_df(spark, [(7, " ".join(BENCHMARK_WORDS))])
        ),
    )
    assert collect_by_id(report, "coverage") == {
        1: 1.0,
        2: 1.0,
        3: 1.0,
        4: 0.5,
        5: 0.0,
        6: 0.0,
    }


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    # These questions and documents are synthetic.
    items = [
        "小明有三个苹果，他吃了一个还剩几个",
        "りんごがABC箱にいくつありますか",
        "แมวมีกี่ขาและกี่หาง",
    ]
    texts = [
        f"请问{items[0]}呢",
        f"さて{items[1].lower()}と聞いた",
        f"ถามว่า{items[2]}นะ",
        "小明有三本书，他还剩几天",
    ]
    docs = documents(spark, list(enumerate(texts)))
    report = build_contamination_report(
        docs, benchmark_matches(docs, make_benchmark_df(spark, list(enumerate(items))))
    )
    assert collect_by_id(report, "item_id") == {0: 0, 1: 1, 2: 2, 3: None}
    assert collect_by_id(report, "coverage") == {0: 1.0, 1: 1.0, 2: 1.0, 3: 0.0}


def test_reports_items_shorter_than_min_match(spark):
    items = make_benchmark_df(
        spark,
        [
            (1, None),
            (2, " ".join(BENCHMARK_WORDS[:4])),
            (3, " ".join(BENCHMARK_WORDS[:5])),
            (4, "ab中文cd"),
            (5, "กี่ขา"),
        ],
    )
    with pytest.warns(UserWarning, match="4 benchmark item"):
        benchmark_matches(documents(spark, [(1, generate_text(1))]), items)
    assert collect_by_id(
        decontamination.unsearchable_items(items), "tokens", "item_id"
    ) == {1: 0, 2: 4, 4: 4, 5: 3}


def test_boilerplate_counts_towards_coverage_without_generating_candidates(
    spark, monkeypatch
):
    boilerplate = " ".join(BENCHMARK_WORDS[:9])
    row_counts = {}
    items = [(n, f"{boilerplate} {generate_text(n, 15)}") for n in range(30)] + [
        (30, f"{boilerplate} indeed")
    ]
    docs = documents(
        spark,
        [
            (1, f"{boilerplate} x {generate_text(0, 5)}"),
            *[(n, f"{boilerplate} x") for n in range(2, 40)],
        ],
    )

    def materialize_and_count(df, purpose):
        materialized_df = materialize(df, purpose)
        row_counts[purpose] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(decontamination, "materialize", materialize_and_count)
    actual = collect_row_counts(
        benchmark_matches(docs, make_benchmark_df(spark, items)), "key.id", "item_id"
    )

    assert actual == Counter([(1, 0), *[(n, 30) for n in range(1, 40)]])
    assert row_counts["candidates"] == 40


def test_report_and_filter_handle_edge_case_documents_and_items(spark):
    item = " ".join(BENCHMARK_WORDS)
    contaminated_rows = [
        (None, item),
        (905, item),
        (1, f"{generate_text(903, 120_000)} {item}"),
        (2, item),
        (2, item),
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows),
        "coverage",
        "item_id",
        "seeds",
    )
    items = make_benchmark_df(
        spark, [(1, None), (2, ""), (3, "too short"), (5, item), (4, item), (4, item)]
    )
    matches = benchmark_matches(docs, with_conflicting_columns(items, "item", "hashed"))

    expected_clean = [(row[0], False, 0, None) for row in EDGE_CASE_ROWS]
    assert collect_row_counts(
        build_contamination_report(docs, matches),
        "doc_id",
        "contaminated",
        "items",
        "item_id",
    ) == Counter(expected_clean + [(row[0], True, 2, 4) for row in contaminated_rows])
    expected = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "coverage", "item_id", "seeds"
    )
    assert collect_row_counts(drop_contaminated(docs, matches)) == collect_row_counts(
        expected
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, generate_text(1))]), ([(1, generate_text(1))], [])]
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, docs, items):
    assert benchmark_matches(
        documents(spark, docs), make_benchmark_df(spark, items)
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, small_extract):
    def load_normalized_texts(table_name, id_col):
        texts = collect_by_id(
            read_table(spark, small_extract, table_name), "text", id_col
        )
        return {
            key: " ".join(["", *re.findall(r"\w+", text.lower()), ""])
            for key, text in texts.items()
        }

    items = load_normalized_texts("benchmark", "item_id").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in load_normalized_texts("documents", "doc_id").items()
    }
    assert (
        any(expected.values())
        and collect_by_id(benchmark_contamination(spark, small_extract), "contaminated")
        == expected
    )
