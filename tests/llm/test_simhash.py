"""Test SimHash fingerprints and near-duplicate grouping against reference implementations."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tallyhour.llm.components import find_connected_components
from tallyhour.llm.queries import near_duplicate_groups, read_table
from tallyhour.llm.simhash import (
    split_into_segments,
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    near_duplicates,
)
from tallyhour.schemas import BIGINT
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import evaluate_column_function, collect_row_counts


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_connected_components(values, max_distance):
    """Map each distinct value to its connected component, linking values within Hamming distance `max_distance`."""
    components = {value: {value} for value in values}
    for left in components:
        for right in components:
            if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
                left
            ] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        "\x0b",
        "One",
        "one\ttwo  THREE",
        "a b c d e",
        "a a a a a a b",
        "É é x \x1f y z w",
        generate_text(1),
    ]
    assert evaluate_column_function(spark, fingerprint, texts) == [
        signed(reference_fingerprint(text)) for text in texts
    ]


def test_segment_radii_cover_all_pairs_within_max_distance():
    for max_distance in range(9):
        for num_segments in range(1, max_distance + 2):
            segments = split_into_segments(num_segments, max_distance)
            assert sum(segment.mask for segment in segments) == 2**64 - 1
            assert sum(segment.radius + 1 for segment in segments) == max_distance + 1


@pytest.mark.parametrize(
    ("max_distance", "segments", "block_rows"),
    [(4, 2, 50_000), (4, 3, 150), (4, 5, 60), (7, 4, 500)],
)
def test_components_match_brute_force_for_chains_and_skewed_buckets(
    spark, max_distance, segments, block_rows
):
    rng = random.Random(segments)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(20)]
    values += [flip_random_bits(values[0], rng.randint(1, 6)) for _ in range(200)]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], max_distance + (rng.random() < 0.1)))
    values = set(map(signed, values))

    fingerprints_df = table(spark, [(value,) for value in values], fingerprint=BIGINT)
    result = find_connected_components(
        find_hamming_edges(fingerprints_df, max_distance, segments, block_rows)
    )
    components = reference_connected_components(values, max_distance)
    assert collect_row_counts(result) == {
        (value, min(component)): 1
        for value, component in components.items()
        if value != min(component)
    }


def test_finds_components_with_edges_split_across_tasks(spark):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (2000, leaf) for leaf in range(1000, 1200)
    ]
    result = find_connected_components(
        table(spark, edges, high=BIGINT, low=BIGINT), edges_per_task=130
    )
    expected = [(node, -150) for node in range(-149, 150)] + [
        (node, 1000) for node in (*range(1001, 1200), 2000)
    ]
    assert collect_row_counts(result) == Counter(expected)


def test_groups_and_deduplicates_edge_case_rows(spark, without_broadcasts):
    duplicate_rows = [
        (1, generate_text(907).upper()),
        (2, generate_text(903, 120_000) + " the end"),
        (None, generate_text(5)),
        (None, generate_text(5)),
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + duplicate_rows), "component_id"
    )

    assert collect_row_counts(
        near_duplicates(docs), "doc_id", "component_id"
    ) == Counter(
        [
            (900, 900),
            (901, 900),
            (902, 900),
            (903, 2),
            (2, 2),
            (904, 904),
            (None, 1),
            (1, 1),
        ]
        + [(905, 905)] * 3
        + [(None, None)] * 2
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "key") == Counter(
        (doc_id, "extra") for doc_id in (900, 2, 904, 905, 905, 1, None)
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_extract):
    docs = read_table(spark, small_extract, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    components = reference_connected_components(fingerprints.values(), 4)
    assert collect_row_counts(near_duplicate_groups(spark, small_extract)) == {
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        ): 1
        for doc_id, value in fingerprints.items()
    }
