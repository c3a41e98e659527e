"""Test lossless round trips through grammar compression and the token store against reference token IDs."""

import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhour.execution import session_settings
from tallyhour.llm import tokenizing
from tallyhour.llm.grammar import MIN_PAIR_COUNT, Grammar, compress
from tallyhour.llm.queries import TOKENIZER_NAME, read_table, token_digests
from tallyhour.llm.token_shards import write_token_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts


def reference_token_ids(tokenizer_file, texts):
    encodings = Tokenizer.from_file(str(tokenizer_file)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=4), st.integers(1, 20)
        )
    ),
    st.data(),
)
def test_serialized_grammar_decodes_any_span_exactly(phrases, data):
    ids = [token_id for phrase, repeats in phrases for token_id in phrase * repeats]
    grammar = Grammar.from_bytes(compress(np.uint32(ids)).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))

    assert grammar.decode_all().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


def test_compress_replaces_most_frequent_pair_and_nests_rules():
    grammar = compress(np.uint32([7, 8, 1, 7, 8, 2, 7, 8, 3, 7, 8]))
    assert (
        grammar.terminals[grammar.rules].tolist() == [[7, 8]]
        and len(grammar.sequence) == 7
    )

    passage = np.random.default_rng(1).integers(0, 50_000, 300, dtype=np.uint32)
    for ids in (np.tile(passage, 200), np.zeros(60_000, np.uint32)):
        grammar = compress(ids)
        assert len(grammar.to_bytes()) < 4000 and grammar.lengths.max() >= 300
    with pytest.raises(IndexError):
        grammar.decode(0, 60_001)


def max_occurrences(sequence):
    pair_counts, last_positions = Counter(), {}
    for position, pair in enumerate(pairwise(sequence.tolist())):
        if last_positions.get(pair) != position - 1:
            pair_counts[pair], last_positions[pair] = pair_counts[pair] + 1, position
    return max(pair_counts.values(), default=0)


def test_repeated_passage_in_mostly_random_input_compresses_to_one_symbol():
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 50_000, 200, dtype=np.uint32)
    ids = np.hstack(
        [
            rng.integers(0, 50_000, (5, 20_000), dtype=np.uint32),
            np.tile(passage, (5, 1)),
        ]
    ).ravel()
    grammar = compress(ids)
    assert grammar.lengths.max() == 200 and np.array_equal(grammar.decode_all(), ids)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=5), st.integers(1, 9)),
        max_size=40,
    )
)
def test_no_pair_reaches_min_pair_count_after_compression(phrases):
    ids = [token_id for phrase, repeats in phrases for token_id in phrase * repeats]
    grammar = compress(np.uint32(ids))
    assert (
        max_occurrences(grammar.sequence) < MIN_PAIR_COUNT
        and grammar.decode_all().tolist() == ids
    )


def test_grammar_supports_symbols_beyond_16_bit_range():
    ids = np.tile(np.random.default_rng(2).permutation(70_000).astype(np.uint32), 5)
    assert np.array_equal(
        Grammar.from_bytes(compress(ids).to_bytes()).decode_all(), ids
    )


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_edge_case_text(
    tokenizer_dir, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 500)
    rng = random.Random(3)
    encoder = tokenizing.encoder_for((tokenizer_dir / name).read_text(encoding="utf-8"))
    assert isinstance(encoder, tokenizing.WordEncoder) == (name == TOKENIZER_NAME)
    fragments = [
        *"aaeeSTJÉßÿİΣ中 \t\n\x0b\x1c\x85 .,!'<|>-_09̸́̌\x00",
        "'s",
        "'LL",
        "<|endoftext|>",
        "</w>",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments + [" "] * 6, k=rng.randint(0, 30)))
            for _ in range(1500)
        ]
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts)[1:]).pieces()]
        assert actual == reference_token_ids(tokenizer_dir / name, texts[1:])


def test_stores_edge_case_rows_in_order_and_reads_arbitrary_spans(
    spark, tokenizer_dir, tmp_path
):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id)) for doc_id in range(-20, 20)
    ]
    docs = with_conflicting_columns(documents(spark, rows), "start", "ids")
    path = str(tmp_path / "a b+[1]")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = write_token_shards(
            docs, str(tokenizer_dir / TOKENIZER_NAME), 49_407, path, shard_tokens=500
        )

    stored_rows = store.documents().orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = reference_token_ids(
        tokenizer_dir / TOKENIZER_NAME, [row[1] or "" for row in rows]
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert Counter(
        (row.doc_id, *token_ids) for row, token_ids in zip(stored_rows, ids)
    ) == Counter((row[0], *token_ids, 49_407) for row, token_ids in zip(rows, expected))
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )

    stream = sum(ids, [])
    for start, stop in [
        (0, 1),
        (333, 4444),
        (len(stream) - 9000, len(stream) + 5),
        (len(stream), len(stream) + 5),
    ]:
        assert [
            token_id
            for chunk in sorted(store.span(start, stop).collect())
            for token_id in chunk.ids
        ] == stream[start:stop]


def test_empty_input_writes_empty_store_and_overwrite_is_rejected(
    spark, tokenizer_dir, tmp_path
):
    args = (
        documents(spark, []),
        str(tokenizer_dir / TOKENIZER_NAME),
        1,
        str(tmp_path / "store"),
    )
    assert write_token_shards(*args).documents().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(*args)


def test_query_digests_match_reference_token_ids(spark, small_extract, tokenizer_dir):
    texts = dict(
        sorted(
            collect_by_id(read_table(spark, small_extract, "documents"), "text").items()
        )
    )
    ids = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids(
            tokenizer_dir / TOKENIZER_NAME, texts.values()
        )
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert collect_row_counts(token_digests(spark, small_extract)) == Counter(expected)
