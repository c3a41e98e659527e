"""Test the pipeline end to end on a synthetic corpus with injected test cases."""

import zlib
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from tallyhour.execution import materialize
from tallyhour.llm import queries
from tallyhour.schemas import BIGINT, STRING
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_row_counts

BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id), "xx", "abc"[doc_id % 3]) for doc_id in range(300)
]
LOW_QUALITY_DOCS = [
    (doc_id, "!! ".join(generate_text(doc_id).upper().split()), "xx", "a")
    for doc_id in range(300, 360)
]
DUPLICATE_DOCS = [
    (400 + doc_id, generate_text(doc_id).replace(". ", ".  ", 1), "xx", "a")
    for doc_id in range(10)
]
CONTAMINATED_DOCS = [
    (doc_id, f"{generate_text(doc_id)} {BENCHMARK_TEXT}", "xx", "b")
    for doc_id in range(500, 505)
]


def write_tables(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, doc_id=BIGINT, quality=BIGINT, toxic=BIGINT).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, [(1, BENCHMARK_TEXT)], item_id=BIGINT, text=STRING).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def ids(*groups):
    return Counter(row[:1] for rows in groups for row in rows)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS
    )
    input_df = with_conflicting_columns(
        documents(spark, rows), "target", "document", "a.b"
    )
    data_dir = write_tables(
        spark, tmp_path, input_df, [(doc_id, 1, 0) for doc_id in range(0, 300, 2)]
    )

    docs, results = input_df, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = results[name] = materialize(stage(spark, docs, data_dir), name)

    def collect_remaining_ids(stage_name):
        return collect_row_counts(results[stage_name].filter("doc_id < 900"), "doc_id")

    assert collect_remaining_ids("quality") == ids(
        CLEAN_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS
    )
    assert collect_remaining_ids("near_duplicates") == ids(
        CLEAN_DOCS, CONTAMINATED_DOCS
    )
    assert collect_remaining_ids("decontamination") == ids(CLEAN_DOCS)
    assert (
        ids(CLEAN_DOCS) < collect_remaining_ids("mixing") <= ids(CLEAN_DOCS, CLEAN_DOCS)
    )
    assert collect_row_counts(docs, "doc_id") == collect_row_counts(
        results["mixing"], "doc_id"
    )
    starts, lengths = zip(*sorted(collect_row_counts(docs, "start", "n_tokens")))
    assert starts == tuple(accumulate(lengths[:-1], initial=0))


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []), [])
    )
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )


@pytest.mark.parametrize(
    ("query", "folds", "held_out"),
    [
        (queries.quality_scores, 5, 0),
        (queries.toxicity_scores, 5, 0),
        (queries.document_languages, 3, 1),
    ],
)
def test_held_out_labels_do_not_leak_into_results(
    spark, tmp_path, query, folds, held_out
):
    results = []
    for flip in (False, True):
        labels = {
            n: int((n >= 300) != (flip and zlib.crc32(b"%d" % n) % folds == held_out))
            for n in range(360)
        }
        docs = documents(
            spark,
            [
                (n, text, "xy"[labels[n]] if folds == 3 else "x")
                for n, text, *_ in CLEAN_DOCS + LOW_QUALITY_DOCS
            ],
        )
        data_dir = write_tables(
            spark,
            tmp_path / str(flip),
            docs,
            [(n, label, label) for n, label in labels.items()],
        )
        results.append(collect_row_counts(query(spark, data_dir)))
    assert results[0] == results[1]
