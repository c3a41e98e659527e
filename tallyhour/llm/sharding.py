"""Range-partition records into shards of roughly equal size using sampled splitters.

A size-weighted sample provides quantile boundaries for many key ranges per shard. Exact range sizes
are then computed, oversized ranges are resampled and split, and consecutive ranges are grouped
into shards. Records are processed only with built-in DataFrame functions.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.llm.frames import (
    array_literal,
    hash_to_unit_interval,
    get_unique_column_name,
)
from tallyhour.sources.folders import FILE_FORMAT_OPTIONS

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 8

# Each range is row-numbered by a single task, so large tables need more ranges. Capped because splitters are embedded in the query plan.
_ROWS_PER_RANGE = 1_000_000
_MAX_RANGES = 100_000

# A range is oversized when it exceeds its target size by this factor.
_OVERSIZE_FACTOR = 3

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1

# A position in the sort order: (key, tie-breaker for equal keys).
Splitter = tuple[int, int]


@dataclass(frozen=True)
class ShardPlan:
    """The lower bound (splitter), shard and first slot of each range. A range ends at the next splitter."""

    splitters: Sequence[Splitter]
    shards: Sequence[int]
    first_slots: Sequence[int]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column | str,
    size: Column | str,
    id_col: str = "doc_id",
    max_group_fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within it, ordered by the integer `key`.

    Using a text hash as the key mixes the shards well and keeps duplicates adjacent. Records with
    equal keys share a shard unless their total size exceeds both `max_group_fraction` of a shard and
    the largest record, in which case they are split by the hash of `id_col`. Shard sizes deviate
    from the mean by at most the largest of those two limits and 5%.

    Null keys sort first, and sizes that are null or below 1 count as 1. Rows with the same key and id
    get consecutive slots in one shard. Existing `shard` and `slot` columns are replaced; others are
    kept. Empty input gives empty output, and too few records leave some shards empty. The result is deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    tie_breaker = F.xxhash64(id_col).alias("tie")
    position = F.struct(
        F.coalesce(key, F.lit(_LOWEST)).cast("long").alias("key"), tie_breaker
    )
    weight = F.greatest(size, F.lit(1)).cast("long")
    sizes_df = materialize(
        df.groupBy(position.alias("position")).agg(F.sum(weight).alias("size")),
        "shard-keys",
    )
    plan = plan_shards(sizes_df, num_shards, max_group_fraction, seed)

    position_col = get_unique_column_name(df, "position")
    range_col = get_unique_column_name(df, "part")
    ranged_df = df.withColumn(position_col, position).withColumn(
        range_col, _find_range_index(F.col(position_col), plan.splitters)
    )
    offset_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(position_col)) - 1
    )
    shard = array_literal(plan.shards, "int")[F.col(range_col)]
    first_slot = array_literal(plan.first_slots, "long")[F.col(range_col)]
    return ranged_df.withColumns(
        {"shard": shard, "slot": first_slot + offset_in_range}
    ).drop(position_col, range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.options(
        **FILE_FORMAT_OPTIONS
    ).partitionBy("shard").parquet(path)


def plan_shards(
    sizes_df: DataFrame, num_shards: int, max_group_fraction: float, seed: int
) -> ShardPlan:
    """Build a shard plan from distinct `position` values and their `size`. Only samples and aggregates are collected."""
    splitters = [(_LOWEST, _LOWEST)]
    range_stats = _collect_range_stats(sizes_df, splitters)
    if not range_stats:
        return ShardPlan(splitters, [0], [0])
    totals = range_stats[0]
    target_num_ranges = max(
        num_shards * RANGES_PER_SHARD, math.ceil(totals.rows / _ROWS_PER_RANGE)
    )
    target_size = totals.size / max(min(target_num_ranges, _MAX_RANGES), num_shards)
    max_group_size = max(max_group_fraction * totals.size / num_shards, totals.largest)

    for attempt in count():
        oversized = {
            index: stats
            for index, stats in range_stats.items()
            if _is_oversized(stats, target_size, max_group_size)
        }
        if not oversized:
            break
        samples = _sample_positions(
            sizes_df, splitters, oversized, target_size, seed + attempt
        )
        new_splitters = [
            splitter
            for index, sample in samples.items()
            for splitter in _compute_splitters(sample, oversized[index], target_size)
        ]
        splitters = sorted({*splitters, *new_splitters})
        range_stats = _collect_range_stats(sizes_df, splitters)

    shard_ids = []
    first_slots = []
    shard_row_counts = [0] * num_shards
    cumulative_size = 0
    for index in range(len(splitters)):
        num_rows, size = (
            (range_stats[index].rows, range_stats[index].size)
            if index in range_stats
            else (0, 0)
        )
        # Assign each range to the shard that contains its midpoint.
        shard_id = min(
            (2 * cumulative_size + size) * num_shards // (2 * totals.size),
            num_shards - 1,
        )
        shard_ids.append(shard_id)
        first_slots.append(shard_row_counts[shard_id])
        shard_row_counts[shard_id] += num_rows
        cumulative_size += size
    return ShardPlan(splitters, shard_ids, first_slots)


def _find_range_index(position: Column, splitters: Sequence[Splitter]) -> Column:
    """Binary search for the index of the last splitter at or before `position`."""
    splitter_array = array_literal(
        [{"key": key, "tie": tie} for key, tie in splitters],
        "struct<key: long, tie: long>",
    )
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splitter_array, index + step) <= position, index + step
        ).otherwise(index)

    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)


def _collect_range_stats(
    sizes_df: DataFrame, splitters: Sequence[Splitter]
) -> dict[int, Row]:
    stats_df = sizes_df.groupBy(
        _find_range_index(F.col("position"), splitters).alias("number")
    ).agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        (F.min("position.key") < F.max("position.key")).alias("keys_differ"),
        (F.min("position.tie") < F.max("position.tie")).alias("ties_differ"),
    )
    return {row.number: row for row in stats_df.collect()}


def _is_oversized(stats: Row, target_size: float, max_group_size: float) -> bool:
    is_splittable = (
        stats.keys_differ or stats.ties_differ and stats.size > max_group_size
    )
    return is_splittable and stats.size > _OVERSIZE_FACTOR * target_size


def _sample_positions(
    sizes_df: DataFrame,
    splitters: Sequence[Splitter],
    selected_ranges: Mapping[int, Row],
    target_size: float,
    seed: int,
) -> dict[int, list[tuple[Splitter, float]]]:
    """Draw a size-weighted sample of positions from the selected ranges, each paired with the size it represents."""
    stride = target_size / SAMPLES_PER_RANGE
    sample_df = (
        sizes_df.filter(
            hash_to_unit_interval(F.lit(seed), "position") * stride < F.col("size")
        )
        .withColumn("number", _find_range_index(F.col("position"), splitters))
        .filter(
            array_literal(
                [index in selected_ranges for index in range(len(splitters))], "boolean"
            )[F.col("number")]
        )
    )
    samples = defaultdict(list)
    for position, size, index in sample_df.collect():
        samples[index].append((tuple(position), max(size, stride)))
    return samples


def _compute_splitters(
    sample: list[tuple[Splitter, float]], stats: Row, target_size: float
) -> list[Splitter]:
    """Return splitters for subranges of about `target_size`, on key boundaries unless the range has a single key."""
    positions, weights = zip(*sorted(sample))
    cumulative_weights = list(accumulate(weights))
    num_subranges = round(stats.size / target_size)
    splitters = [
        positions[
            bisect_left(cumulative_weights, cumulative_weights[-1] * i / num_subranges)
        ]
        for i in range(1, num_subranges)
    ]
    if stats.keys_differ:
        splitters = [(key, _LOWEST) for key, _ in splitters]
    # A repeated splitter is a heavy hitter. Isolate it by also splitting immediately after it.
    heavy_hitters = {
        splitter
        for splitter, next_splitter in zip(splitters, splitters[1:])
        if splitter == next_splitter
    }
    if stats.keys_differ:
        return splitters + [(min(key + 1, _HIGHEST), tie) for key, tie in heavy_hitters]
    return splitters + [(key, min(tie + 1, _HIGHEST)) for key, tie in heavy_hitters]
