"""Test range partitioning into size-balanced shards with contiguous slots."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise

import pytest

from tallyhour.llm.queries import document_shards, read_table
from tallyhour.llm.sharding import assign_shards, write_shards
from tallyhour.schemas import BIGINT
from tests.llm.support import collect_by_id, table, with_conflicting_columns
from tests.support import collect_row_counts


def make_records_df(spark, rows):
    return table(spark, rows, doc_id=BIGINT, key=BIGINT, size=BIGINT).repartition(3)


def shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return {
        shard: sum(row.size or 0 for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


def test_splits_hot_keys_and_colocates_small_groups(spark):
    rng = random.Random(1)
    keys = [
        7 if i % 3 == 0 else int(rng.paretovariate(0.2)) % 10**15 + 8
        for i in range(9000)
    ]
    input_df = make_records_df(
        spark, [(doc_id, key, rng.randint(1, 99)) for doc_id, key in enumerate(keys)]
    )
    sharded_df = assign_shards(input_df, 6, "key", "size")
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))

    sizes = shard_sizes(rows)
    assert len(rows) == 9000 and [row.key for row in rows] == sorted(keys)
    assert sorted(sizes) == list(range(6)) and max(sizes.values()) < 1.15 * min(
        sizes.values()
    )
    split_keys = {
        prev.key
        for prev, curr in pairwise(rows)
        if prev.key == curr.key and prev.shard != curr.shard
    }
    assert 7 in split_keys and all(keys.count(key) > 100 for key in split_keys)


def test_shard_assignment_is_independent_of_partitioning(spark):
    input_df = make_records_df(
        spark, [(doc_id, doc_id * 7919 % 1000, doc_id % 13) for doc_id in range(2000)]
    )
    first, second = (
        collect_row_counts(
            assign_shards(input_df.repartition(num_partitions), 5, "key", "size")
        )
        for num_partitions in (2, 7)
    )
    assert first == second


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark, tmp_path):
    rows = [
        (None, None, None),
        (1, -(2**63), 0),
        (2, 2**63 - 1, 10**12),
        (3, 2**63 - 1, -5),
        *[(4, 4, 4)] * 50,
    ]
    input_df = with_conflicting_columns(make_records_df(spark, rows), "shard", "slot")
    write_shards(assign_shards(input_df, 24, "key", "size"), str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))

    assert set(shard_sizes(output_df.collect())) <= set(range(24))
    passthrough_df = input_df.drop("shard", "slot")
    assert collect_row_counts(output_df, *passthrough_df.columns) == collect_row_counts(
        passthrough_df
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_records_df(spark, []), 3, "key", "size").isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_records_df(spark, []), 0, "key", "size")


def test_query_balances_shard_bytes_without_python_udfs(spark, large_extract, capsys):
    texts = collect_by_id(read_table(spark, large_extract, "documents"), "text")
    result = document_shards(spark, large_extract)
    rows = result.collect()

    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert (
        len(rows) == len(texts)
        and {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    )
    sizes = shard_sizes(rows).values()
    assert len(sizes) == 24 and max(sizes) < 1.1 * min(sizes)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    result.explain()
    assert "Python" not in capsys.readouterr().out
