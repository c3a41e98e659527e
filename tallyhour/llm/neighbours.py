"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table. Queries are shuffled to their most promising buckets,
where candidates are reranked by exact cosine similarity. The bucket count grows with the corpus, and
the probe count is tuned to a target recall, so the cost scales with the difficulty of the dataset.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.llm.arrays import concat_ranges
from tallyhour.llm.buckets import compare_in_buckets
from tallyhour.llm.cross_polytope import CrossPolytopeTables
from tallyhour.llm.frames import sample_by_hash
from tallyhour.llm.tasks import add_library_to_worker_path

_PAIR_SCHEMA = "query_id long, id long, score double"
_EMPTY_PAIRS = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
).empty_table()

# Per-task memory limits: vector components per block, similarity scores per batch, and rows per hash batch.
_BLOCK_VALUES = 1 << 21
_SCORES_PER_BATCH = 1 << 20
_HASH_BATCH_SIZE = 128


class _ScaledVectors(NamedTuple):
    """Double-precision vectors, each scaled by a power of two to avoid overflow or underflow when squared."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, vectors: pa.Array, dimensions: int) -> _ScaledVectors:
        lengths = vectors.value_lengths().to_numpy()
        values = np.zeros((len(vectors), dimensions))
        values.ravel()[
            concat_ranges(np.arange(len(vectors)) * dimensions, lengths)
        ] = vectors.flatten().to_numpy()
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(ids.to_numpy(), values, np.sqrt((values * values).sum(axis=1)))

    @classmethod
    def of_table(cls, table: pa.Table, dimensions: int) -> _ScaledVectors:
        return cls.of(
            table["id"].combine_chunks(), table["vector"].combine_chunks(), dimensions
        )

    @property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def part(self, start: int, stop: int) -> _ScaledVectors:
        return _ScaledVectors(*(field[start:stop] for field in self))

    def parts(self, batch_size: int) -> Iterator[_ScaledVectors]:
        return (
            self.part(start, start + batch_size)
            for start in range(0, len(self.ids), batch_size)
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index for `k`-nearest neighbour search, materialized in shared storage. Created by `build_index`."""

    rows: DataFrame
    size: int
    dimensions: int
    tables: CrossPolytopeTables
    k: int
    probes: int
    # Recall on the tuning sample at this probe count.
    sample_recall: float

    def search(
        self,
        queries_df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        block_rows: int | None = None,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, neighbour id and cosine `score`.

        Ties are broken by the smaller id, and rows with the query's own id are excluded. Queries are
        dropped if they fail the validation in `build_index` or have more dimensions than the index.
        Queries that share an id are merged into one result. A query with fewer than `k` candidates
        in its buckets falls back to a brute-force search of the whole index.
        """
        valid_df = _filter_valid_vectors(queries_df, id_col, vector_col).filter(
            F.size("vector") <= self.dimensions
        )
        tables = self.tables
        num_probes = self.probes
        dimensions = self.dimensions
        k = self.k
        probe_buckets = _hash_to_buckets(
            lambda unit_vectors: tables.probes(unit_vectors, num_probes), dimensions
        )
        probes_df = materialize(valid_df.withColumn("buckets", probe_buckets), "probes")

        def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
            return _find_nearest_by_bucket(entries, probes, dimensions, k)

        def search_buckets(
            df: DataFrame, bucket: Column, expected_rows: int
        ) -> DataFrame:
            input_dfs = [
                input_df.select(bucket.alias("bucket"), "id", "vector")
                for input_df in (self.rows, df)
            ]
            block_size = block_rows or _BLOCK_VALUES // dimensions
            return _rank_top_k(
                compare_in_buckets(
                    *input_dfs, rerank, _PAIR_SCHEMA, expected_rows, block_size
                ),
                k,
            )

        neighbours_df = search_buckets(
            probes_df,
            F.explode("buckets"),
            self.size * tables.count + probes_df.count() * num_probes,
        )
        neighbours_df = materialize(neighbours_df, "neighbours")
        complete_ids_df = neighbours_df.filter(F.col("rank") == k).select("query_id")
        fallback_df = materialize(
            probes_df.drop("buckets").join(
                complete_ids_df.toDF("id"), "id", "left_anti"
            ),
            "isolated-queries",
        )
        if fallback_count := fallback_df.count():
            neighbours_df = neighbours_df.join(
                complete_ids_df, "query_id", "left_semi"
            ).union(search_buckets(fallback_df, F.lit(0), self.size + fallback_count))
        return neighbours_df.select(
            "query_id", "rank", F.col("id").alias(id_col), "score"
        )


def build_index(
    vectors_df: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = 16,
    bucket_rows: int | None = None,
    target_recall: float = 0.98,
    tuning_rows: int = 256,
    seed: int = 0,
) -> NeighbourIndex:
    """Build an LSH index over vectors with integer ids, with about `bucket_rows` rows per bucket.

    `bucket_rows` defaults to the square root of the vector count, which limits both the probes to
    shuffle and the candidates to rerank. The probe count is tuned to `target_recall` using a
    brute-force search for a sample of at most `tuning_rows` vectors.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null
    or non-finite component. Shorter vectors are zero-padded, and rows are deduplicated. Only the
    `k + 1` smallest ids of identical vectors are kept, since no other id can win a tie. Other
    columns are ignored, and searching an empty index returns no rows.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k must be positive and target_recall in (0, 1]")
    add_library_to_worker_path(vectors_df.sparkSession)
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    candidates_df = (
        _filter_valid_vectors(vectors_df, id_col, vector_col)
        .withColumn("place", duplicate_rank)
        .filter(F.col("place") <= k + 1)
    )
    candidates_df = materialize(candidates_df.drop("place").distinct(), "vectors")
    num_vectors, max_length = candidates_df.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()

    dimensions = max_length or 1
    num_buckets = num_vectors / bucket_rows if bucket_rows else math.sqrt(num_vectors)
    hash_tables = CrossPolytopeTables.draw(
        dimensions, tables, round(math.log2(max(num_buckets, 1))), seed
    )
    index_df = materialize(
        candidates_df.withColumn(
            "buckets", _hash_to_buckets(hash_tables.buckets, dimensions)
        ),
        "neighbour-index",
    )
    unit_vectors, true_buckets = _sample_exact_neighbours(
        index_df, dimensions, k, tuning_rows, seed
    )
    return NeighbourIndex(
        index_df,
        num_vectors,
        dimensions,
        hash_tables,
        k,
        *_tune_probe_count(hash_tables, unit_vectors, true_buckets, target_recall),
    )


def _filter_valid_vectors(
    vectors_df: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors_df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _hash_to_buckets(
    hash_fn: Callable[[np.ndarray], np.ndarray], dimensions: int
) -> Column:
    def hash_batch(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        chunks = _ScaledVectors.of(ids, vectors, dimensions).parts(_HASH_BATCH_SIZE)
        return pa.array(
            [row for chunk in chunks for row in hash_fn(chunk.units)],
            pa.list_(pa.int64()),
        )

    return F.arrow_udf(hash_batch, "array<long>")("id", "vector")


def _sample_exact_neighbours(
    index_df: DataFrame, dimensions: int, k: int, tuning_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample queries and return the query's unit vector and the neighbour's buckets for each exact top-`k` pair."""
    sample = _ScaledVectors.of_table(
        sample_by_hash(index_df, "id", tuning_rows, seed).toArrow().sort_by("id"),
        dimensions,
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest(
                sample, _ScaledVectors.of(batch["id"], batch["vector"], dimensions), k
            ).to_batches()

    # Small enough to broadcast: at most `tuning_rows * k` pairs.
    ground_truth_df = F.broadcast(
        _rank_top_k(
            index_df.select("id", "vector").mapInArrow(search_partition, _PAIR_SCHEMA),
            k,
        )
    )
    pairs = (
        index_df.join(ground_truth_df, "id")
        .groupBy("query_id", "id")
        .agg(F.min("buckets").alias("buckets"))
        .collect()
    )
    query_indices = np.searchsorted(sample.ids, [pair.query_id for pair in pairs])
    return sample.units[query_indices], np.array([pair.buckets for pair in pairs])


def _tune_probe_count(
    tables: CrossPolytopeTables,
    unit_vectors: np.ndarray,
    true_buckets: np.ndarray,
    target_recall: float,
) -> tuple[int, float]:
    """Return the lowest probe count (at least one per table) that meets the target on the sample, and its recall."""
    if not len(unit_vectors):
        return tables.count, 1.0
    probe_limit = tables.count
    while True:
        probe_limit = min(4 * probe_limit, tables.total_buckets)
        required_probes = []
        for start in range(0, len(unit_vectors), _HASH_BATCH_SIZE):
            batch_slice = slice(start, start + _HASH_BATCH_SIZE)
            hits = (
                tables.probes(unit_vectors[batch_slice], probe_limit)[:, :, None]
                == true_buckets[batch_slice, None, :]
            ).any(axis=2)
            required_probes.extend(
                np.where(hits.any(axis=1), hits.argmax(axis=1), probe_limit) + 1
            )
        num_probes = max(
            int(np.quantile(required_probes, target_recall, method="higher")),
            tables.count,
        )
        if num_probes <= probe_limit:
            return num_probes, float(np.mean(np.array(required_probes) <= num_probes))


def _find_nearest_by_bucket(
    entries: pa.Table, probes: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top `k` among the given index entries in the buckets it probes."""
    entries, probes = entries.sort_by("bucket"), probes.sort_by("bucket")
    common_buckets = np.intersect1d(
        entries["bucket"].to_numpy(), probes["bucket"].to_numpy()
    )

    def split_by_bucket(table: pa.Table) -> Iterator[_ScaledVectors]:
        starts, stops = (
            np.searchsorted(table["bucket"].to_numpy(), common_buckets, side)
            for side in ("left", "right")
        )
        return map(_ScaledVectors.of_table(table, dimensions).part, starts, stops)

    results = [
        _find_nearest(queries, candidates, k)
        for queries, candidates in zip(
            split_by_bucket(probes), split_by_bucket(entries)
        )
    ]
    return _select_top_k(pa.concat_tables([_EMPTY_PAIRS, *results]), k)


def _find_nearest(
    queries: _ScaledVectors, candidates: _ScaledVectors, k: int
) -> pa.Table:
    """Return each query's top `k` among `candidates`.

    A matrix product shortlists the pairs. Its rounding depends on the block shape, so their cosine
    similarities are recomputed pair by pair to give each pair the same score in every block.
    """
    results = [_EMPTY_PAIRS]
    candidate_matrix = candidates.units.T
    kth = -min(k, len(candidates.ids))
    for query_batch in queries.parts(max(_SCORES_PER_BATCH // len(candidates.ids), 1)):
        approx_scores = query_batch.units @ candidate_matrix
        approx_scores[query_batch.ids[:, None] == candidates.ids] = -np.inf
        rows, columns = np.nonzero(
            approx_scores > np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-12
        )
        pairs_per_batch = max(_SCORES_PER_BATCH // len(candidate_matrix), 1)
        for start in range(0, len(rows), pairs_per_batch):
            query_indices = rows[start : start + pairs_per_batch]
            candidate_indices = columns[start : start + pairs_per_batch]
            dot_products = (
                query_batch.values[query_indices] * candidates.values[candidate_indices]
            ).sum(axis=1)
            scores = dot_products / (
                query_batch.norms[query_indices] * candidates.norms[candidate_indices]
            )
            results.append(
                _select_top_k(
                    pa.table(
                        [
                            query_batch.ids[query_indices],
                            candidates.ids[candidate_indices],
                            scores,
                        ],
                        schema=_EMPTY_PAIRS.schema,
                    ),
                    k,
                )
            )
    return pa.concat_tables(results)


def _select_top_k(pairs: pa.Table, k: int) -> pa.Table:
    """Deduplicate pairs and return the top `k` for each query."""
    query_ids, neighbour_ids, scores = (column.to_numpy() for column in pairs.columns)
    order = np.lexsort((neighbour_ids, -scores, query_ids))
    is_duplicate = (np.diff(query_ids[order]) == 0) & (
        np.diff(neighbour_ids[order]) == 0
    )
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    return pairs.take(
        order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
    )


def _rank_top_k(pairs_df: DataFrame, k: int) -> DataFrame:
    """Rank each query's top `k`. Spark also applies the limit before the shuffle, so tasks emit few rows per query."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return pairs_df.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()
