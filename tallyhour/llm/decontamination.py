"""Detect benchmark items in documents with greedy string tiling, even if their passages were reordered.

Tokens are words, ignoring case and punctuation, or single characters in scripts without spaces.
A seed is the hash of an n-gram of `min_match` tokens, and every tile consists of seeds present
in both the item and the document. Matching has three stages:

1. A Bloom filter of the benchmark's seeds reduces each document to the spans that could be
   part of a tile. Most documents have none, and their text is never shuffled.
2. A join on seeds gives an upper bound on a document's coverage of each item. Boilerplate shared
   by many items is assumed to match and excluded from the join, to avoid fan-out to all of them.
3. Candidate pairs that could reach the threshold are tiled and filtered on their actual coverage.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import materialize, with_columns_evaluated_once
from tallyhour.llm.arrays import mix, concat_ranges
from tallyhour.llm.characters import (
    decode_code_points,
    hash_tokens,
    compute_rolling_hashes,
)
from tallyhour.llm.frames import build_row_key, get_unique_column_name
from tallyhour.llm.tasks import map_texts
from tallyhour.llm.tiling import find_greedy_tiles
from tallyhour.operators.joins import join_dimension

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# The Bloom filter is capped at 32 MB. Larger benchmarks send more false positives to the join.
_FILTER_BITS_PER_SEED = 512
_MAX_FILTER_BITS = 1 << 28

# Seeds that occur in more than this many items are treated as boilerplate.
_RARE_SEED_ITEMS = 16

_TILES = "array<struct<item_start: int, doc_start: int, length: int>>"


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A Bloom filter that sets two bits per seed, one from each 32-bit half."""

    bits: np.ndarray

    def add(self, seeds: np.ndarray) -> None:
        for hashes in (seeds, seeds >> 32):
            np.bitwise_or.at(self.bits, *self._places(hashes))

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        candidate_indices = np.flatnonzero(self._is_set(seeds))
        return candidate_indices[self._is_set(seeds[candidate_indices] >> 32)]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, bit_masks = self._places(hashes)
        return self.bits.take(byte_indices) & bit_masks != 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> 3 & len(self.bits) - 1, np.uint8(1) << (
            hashes.astype(np.uint8) & 7
        )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) with at least `min_coverage`.

    Each row has the document's `key` (see `frames.build_row_key`), the `item_id`, the `coverage` of
    the item's tokens, and the `tiles`, whose starts are zero-based token offsets.

    Documents and items whose text is null or shorter than `min_match` tokens never match. Such
    items trigger a warning, and `unsearchable_items` lists them. Duplicate rows in either input count
    once, null ids are treated like any other id, and other columns are ignored.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_match must be positive and min_coverage in (0, 1]")
    items = _tokenize_benchmark(benchmark, min_match)
    if num_short := _find_short_items(items).count():
        message = f"{num_short} benchmark item(s) have fewer than {min_match} tokens and cannot be found"
        warnings.warn(f"{message}; unsearchable_items() lists them", stacklevel=2)
    ngrams = items.select(
        "item",
        F.size("tokens").alias("length"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    candidate_docs = _find_candidate_docs(
        docs, _build_seed_filter(ngrams), min_match, id_col, text_col
    )

    seeds = _select_informative_seeds(ngrams, min_match, min_coverage)
    candidates = (
        join_dimension(
            candidate_docs.select("key", F.explode("seeds").alias("seed")),
            seeds,
            ["seed"],
        )
        .groupBy("key", "item", "length", "granted")
        .agg((F.sum("windows") * min_match + F.col("granted")).alias("at_best"))
        .filter(F.col("at_best") / F.col("length") >= min_coverage)
    )
    candidates = materialize(candidates.select("key", "item", "length"), "candidates")
    pairs = join_dimension(
        candidates, items.select("item", F.col("tokens").alias("pattern")), ["item"]
    )
    pairs = pairs.join(candidate_docs.drop("seeds"), "key")

    def tile_batch(
        patterns: pa.Array, texts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        return _compute_tiles(patterns, texts, positions, min_match)

    tiled = with_columns_evaluated_once(
        pairs, tiles=F.arrow_udf(tile_batch, _TILES)("pattern", "tokens", "positions")
    )
    covered_tokens = F.aggregate(
        "tiles", F.lit(0), lambda acc, tile: acc + tile["length"]
    )
    coverage = (covered_tokens / F.col("length")).alias("coverage")
    scored_pairs = tiled.select(
        "key", F.col("item.id").alias("item_id"), coverage, "tiles"
    )
    return materialize(
        scored_pairs.filter(F.col("coverage") >= min_coverage), "benchmark-matches"
    )


def unsearchable_items(benchmark: DataFrame, min_match: int = MIN_MATCH) -> DataFrame:
    """Return the `item_id` and number of `tokens` for each distinct item shorter than `min_match` tokens."""
    return _find_short_items(_tokenize_benchmark(benchmark, min_match))


def build_contamination_report(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Summarize `benchmark_matches` per row of `docs`: its id, a `contaminated` flag and the number of `items`.

    `item_id`, `coverage` and `tiles` describe the item with the highest coverage, with ties broken
    by smallest id. Clean documents have coverage 0 and a null item.
    """
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("order"), "item_id", "coverage", "tiles")
    )
    match_summary = matches.groupBy("key").agg(
        F.count("*").alias("items"), best_match.alias("best")
    )
    return join_dimension(
        docs.select(build_row_key(id_col, text_col).alias("key")),
        match_summary,
        ["key"],
        "left",
    ).select(
        F.col("key.id").alias(id_col),
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the rows of `docs` found by `benchmark_matches`, preserving all columns and any remaining duplicates."""
    key_col = get_unique_column_name(docs, "key")
    contaminated_keys = matches.select(F.col("key").alias(key_col)).distinct()
    return join_dimension(
        docs.withColumn(key_col, build_row_key(id_col, text_col)),
        contaminated_keys,
        [key_col],
        "left_anti",
    ).drop(key_col)


def _hash_seeds(tokens: np.ndarray, min_match: int) -> np.ndarray:
    return mix(compute_rolling_hashes(tokens, min_match)).view(np.int64)


def _tokenize_benchmark(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize(texts: list[bytes]) -> list[tuple]:
        return [
            (tokens.view(np.int64), _hash_seeds(tokens, min_match))
            for tokens in hash_tokens(decode_code_points(texts)).pieces()
        ]

    distinct_items = benchmark.select(
        build_row_key("item_id", "text").alias("item"), "text"
    ).distinct()
    hashed = map_texts(tokenize, "text", "tokens array<long>, seeds array<long>")
    return materialize(
        with_columns_evaluated_once(distinct_items, hashed=hashed).select(
            "item", "hashed.*"
        ),
        "benchmark-items",
    )


def _find_short_items(items: DataFrame) -> DataFrame:
    return items.filter(F.size("seeds") == 0).select(
        F.col("item.id").alias("item_id"), F.size("tokens").alias("tokens")
    )


def _select_informative_seeds(
    ngrams: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's join seeds, their counts (`windows`) and the number of tokens assumed to match (`granted`).

    If an item's boilerplate alone cannot reach the threshold, every match must contain one of its other seeds.
    """
    boilerplate = (
        ngrams.groupBy("seed")
        .agg((F.count_distinct("item") > _RARE_SEED_ITEMS).alias("stock"))
        .filter("stock")
    )
    flagged = join_dimension(ngrams, boilerplate, ["seed"], "left")
    positions = F.flatten(
        F.collect_list(F.sequence("start", F.col("start") + min_match - 1))
    )
    boilerplate_counts = (
        flagged.filter("stock")
        .groupBy("item", "length")
        .agg(F.size(F.array_distinct(positions)).alias("granted"))
    )
    informative_seeds = (
        flagged.join(
            boilerplate_counts.filter(
                F.col("granted") / F.col("length") < min_coverage
            ),
            ["item", "length"],
            "left",
        )
        .filter(F.col("stock").isNull() | F.col("granted").isNull())
        .groupBy(
            "seed", "item", "length", F.coalesce("granted", F.lit(0)).alias("granted")
        )
        .agg(F.count("*").alias("windows"))
    )
    return materialize(informative_seeds, "benchmark-seeds")


def _build_seed_filter(seeds: DataFrame) -> _SeedBloomFilter:
    """Build a Bloom filter per partition and merge them with a bitwise OR of their 64-bit words."""
    num_bytes = (
        min(
            1 << math.ceil(math.log2((seeds.count() + 1) * _FILTER_BITS_PER_SEED)),
            _MAX_FILTER_BITS,
        )
        // 8
    )

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_filter = _SeedBloomFilter(np.zeros(num_bytes, np.uint8))
        for batch in batches:
            partial_filter.add(batch["seed"].to_numpy())
        words = partial_filter.bits.view(np.int64)
        nonzero_indices = np.flatnonzero(words)
        yield pa.record_batch(
            {"place": nonzero_indices, "bits": words[nonzero_indices]}
        )

    partial_filters = seeds.select("seed").mapInArrow(
        build_partial_filter, "place long, bits long"
    )
    merged = (
        partial_filters.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_bytes // 8, np.int64)
    words[merged["place"].to_numpy()] = merged["bits"].to_numpy()
    return _SeedBloomFilter(words.view(np.uint8))


def _find_candidate_docs(
    docs: DataFrame,
    seed_filter: _SeedBloomFilter,
    min_match: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return documents with Bloom filter hits, along with the matching `seeds` and their `tokens` and `positions`."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_spans(texts: list[bytes]) -> list[tuple | None]:
        return _find_candidate_spans(texts, broadcast_filter.value, min_match)

    spans = map_texts(
        extract_spans,
        "text",
        "seeds array<long>, tokens array<long>, positions array<long>",
    )
    keyed_docs = docs.select(
        build_row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    candidates = (
        with_columns_evaluated_once(keyed_docs, found=spans)
        .filter(F.col("found").isNotNull())
        .select("key", "found.*")
    )
    return materialize(candidates.dropDuplicates(["key"]), "suspects")


def _find_candidate_spans(
    texts: list[bytes], seed_filter: _SeedBloomFilter, min_match: int
) -> list[tuple | None]:
    tokens, bounds = hash_tokens(decode_code_points(texts))
    seeds = _hash_seeds(tokens, min_match)
    hits = seed_filter.may_hold(seeds)
    hit_starts = np.searchsorted(hits, bounds[:-1])
    hit_stops = np.searchsorted(hits, bounds[1:] - min_match, side="right")

    spans = [None] * len(texts)
    for index in np.flatnonzero(hit_starts < hit_stops):
        starts = hits[hit_starts[index] : hit_stops[index]]
        positions = concat_ranges(
            starts, np.minimum(np.diff(starts, append=len(tokens)), min_match)
        )
        # Insert a zero sentinel between spans so that no tile crosses the gap.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        delimited = (
            np.insert(values, gaps, 0)
            for values in (tokens[positions].view(np.int64), positions - bounds[index])
        )
        spans[index] = np.unique(seeds[starts]), *delimited
    return spans


def _compute_tiles(
    patterns: pa.Array, texts: pa.Array, positions: pa.Array, min_match: int
) -> pa.Array:
    results = []
    for row in zip(patterns, texts, positions):
        pattern, text, doc_positions = (
            field.values.to_numpy().view(np.uint64) for field in row
        )
        tiles = find_greedy_tiles(pattern, text, min_match)
        results.append(
            [
                (item_start, int(doc_positions[text_start]), length)
                for item_start, text_start, length in tiles
            ]
        )
    return pa.array(
        results,
        pa.list_(
            pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int32()))
        ),
    )
