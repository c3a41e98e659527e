"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Each fingerprint (Charikar, 2002) is split into segments that serve as hash table keys. Two
fingerprints within the maximum distance are within a smaller radius in at least one segment, so
probing a small Hamming ball around each segment finds every such pair (Norouzi et al., 2012).
Candidate pairs are then verified by their full Hamming distance.

Fingerprints are deduplicated before the search, and each task emits a spanning forest of the edges
it finds, so large clusters of exact or near duplicates are never expanded into all pairs.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhour.execution import materialize
from tallyhour.llm.arrays import concat_ranges, batch_by_size
from tallyhour.llm.buckets import compare_in_buckets
from tallyhour.llm.components import EDGE_SCHEMA, UnionFind, find_connected_components
from tallyhour.llm.frames import array_literal, build_row_key, get_unique_column_name
from tallyhour.llm.tasks import map_texts
from tallyhour.operators.joins import join_dimension

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_ROWS = 50_000

# Shuffling one probe costs about as much as checking the distance of this many candidates.
_PROBE_COST = 50
_PAIRS_PER_BATCH = 1 << 20


class Segment(NamedTuple):
    """A `width`-bit slice of a fingerprint starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int

    @property
    def mask(self) -> int:
        return (1 << self.width) - 1 << self.shift

    @property
    def ball_size(self) -> int:
        return sum(
            math.comb(self.width, distance) for distance in range(self.radius + 1)
        )

    def flips(self) -> list[int]:
        bits = [1 << bit for bit in range(self.shift, self.shift + self.width)]
        return [
            sum(flipped_bits)
            for distance in range(self.radius + 1)
            for flipped_bits in combinations(bits, distance)
        ]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. A text shorter than a shingle
    counts as one shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(
        lambda texts: [
            _compute_simhash(text_bytes, shingle_words) for text_bytes in texts
        ],
        text,
        "long",
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Null and empty texts have
    fingerprint 0 and are matched normally. Duplicate rows are preserved, and `component_id` is null
    only if every id in the component is null. Other columns are ignored. Empty input gives no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    return members.select(F.col("key.id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per `near_duplicates` component, preserving all columns."""
    members = materialize(
        _assign_components(docs, shingle_words, max_distance, id_col, text_col),
        "members",
    )
    canonical_key = F.min(
        F.when(F.col("key.id").eqNullSafe(F.col("component_id")), F.col("key"))
    ).alias("first")
    clusters = (
        members.groupBy("root")
        .agg(canonical_key, F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    key_col = get_unique_column_name(docs, "key")
    is_canonical = (F.col("key") == F.col("first")).alias("stays")
    keep_flags = materialize(
        join_dimension(members, clusters, ["root"])
        .groupBy(F.col("key").alias(key_col), is_canonical)
        .count(),
        "fates",
    )

    # The anti join also removes canonical rows that occur more than once, so add one copy of each back.
    keyed_df = docs.withColumn(key_col, build_row_key(id_col, text_col))
    is_repeated = F.col("count") > 1
    unique_df = join_dimension(
        keyed_df,
        keep_flags.filter(~F.col("stays") | is_repeated).select(key_col),
        [key_col],
        "left_anti",
    )
    repeated_df = join_dimension(
        keyed_df,
        keep_flags.filter(F.col("stays") & is_repeated).select(key_col),
        [key_col],
        "left_semi",
    )
    return unique_df.union(repeated_df.dropDuplicates([key_col])).drop(key_col)


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_count: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `(high, low)` edges between distinct `fingerprint` values within `max_distance` bits.

    The edges give the same connected components as the full set of matching pairs. `segment_count`
    affects only performance and defaults to the cheapest option for the number of fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    num_fingerprints = fingerprints.count()
    layouts = [
        split_into_segments(num_segments, max_distance)
        for num_segments in range(1, max_distance + 2)
    ]
    segments = (
        layouts[segment_count - 1]
        if segment_count
        else min(layouts, key=partial(_estimate_search_cost, num_fingerprints))
    )

    entries = _assign_buckets(fingerprints, [(segment.mask, 0) for segment in segments])
    probes = _assign_buckets(
        fingerprints,
        [(segment.mask, flip) for segment in segments for flip in segment.flips()],
    )
    expected_rows = num_fingerprints * sum(
        segment.ball_size // 2 + 2 for segment in segments
    )

    def verify_block(entry_block: pa.Table, probe_block: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(entry_block, probe_block, max_distance)

    return compare_in_buckets(
        entries, probes, verify_block, EDGE_SCHEMA, expected_rows, block_rows
    )


def split_into_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split 64 bits into segments so that any pair within `max_distance` is within at least one segment's radius."""
    widths = [
        (64 + num_segments - 1 - index) // num_segments for index in range(num_segments)
    ]
    return [
        Segment(sum(widths[:index]), width, (max_distance - index) // num_segments)
        for index, width in enumerate(widths)
    ]


def _estimate_search_cost(fingerprints: int, segments: Sequence[Segment]) -> float:
    return sum(
        (segment.ball_size + 1) * (_PROBE_COST + fingerprints / 2**segment.width)
        for segment in segments
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its component's smallest fingerprint (`root`) and id."""
    columns = build_row_key(id_col, text_col).alias("key"), fingerprint(
        text_col, shingle_words
    ).alias("fingerprint")
    fingerprints_df = materialize(docs.select(*columns), "fingerprints")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key.id").alias("first_id")),
        "fingerprints",
    )
    roots = find_connected_components(
        find_hamming_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")

    components_df = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components_df = materialize(components_df, "groups")
    component_ids = components_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_dimension(
        fingerprints_df,
        join_dimension(components_df.drop("first_id"), component_ids, ["root"]),
        ["fingerprint"],
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[start:] for start in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _assign_buckets(
    fingerprints: DataFrame, variants: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return each fingerprint as `id`, with its `bucket` for each `(mask, flip)` variant.

    Flips are symmetric, so only one side of a pair needs to probe for the other. Only the value
    with the flip's lowest bit set is emitted.
    """
    variant_masks = [
        [_to_signed_int64(mask), _to_signed_int64(flip), _to_signed_int64(flip & -flip)]
        for mask, flip in variants
    ]
    exploded_df = fingerprints.select(
        F.col("fingerprint").alias("id"),
        F.explode(array_literal(variant_masks, "array<long>")),
    )
    value, (mask, flip, lowest_bit) = F.col("id"), (
        F.col("col")[index] for index in range(3)
    )
    bucket = F.xxhash64(mask, value.bitwiseXOR(flip).bitwiseAND(mask))
    return exploded_df.filter(value.bitwiseAND(lowest_bit) == lowest_bit).select(
        bucket.alias("bucket"), "id"
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _verify_candidate_pairs(
    entries: pa.Table, probes: pa.Table, max_distance: int
) -> pa.Table:
    entries = entries.sort_by("bucket")
    entry_ids = entries["id"].to_numpy()
    probe_ids = probes["id"].to_numpy()
    entry_buckets = entries["bucket"].to_numpy()
    probe_buckets = probes["bucket"].to_numpy()
    match_starts = np.searchsorted(entry_buckets, probe_buckets)
    match_counts = (
        np.searchsorted(entry_buckets, probe_buckets, side="right") - match_starts
    )

    forest = UnionFind(np.union1d(entry_ids, probe_ids))
    for batch in batch_by_size(match_counts, _PAIRS_PER_BATCH):
        left = np.repeat(probe_ids[batch], match_counts[batch])
        right = entry_ids[concat_ranges(match_starts[batch], match_counts[batch])]
        within_distance = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        forest.link(
            *np.searchsorted(
                forest.nodes, [left[within_distance], right[within_distance]]
            )
        )
    return forest.edges()
