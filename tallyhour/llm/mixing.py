"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target size divided by its current size. Each document is emitted
`floor(rate)` times, plus once more if a hash of its id is below the rate's fractional part.
Documents are never sorted or grouped, and only built-in DataFrame functions are used.

Sampling error only averages out over many documents. `with_best_seeds` picks the best of several
seeds per source, so small sources and those with very long documents also get close to their targets.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.llm.frames import (
    array_literal,
    hash_to_unit_interval,
    get_unique_column_name,
    with_row_index,
)
from tallyhour.operators.joins import join_dimension

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def make_named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in `weights`, falling back to `default`."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return assign_weights


def make_cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through `pattern` over the sources in ascending order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_row_index(sources, F.asc_nulls_last("source"), "position")
        weight = array_literal(pattern, "double")[
            (F.col("position") % len(pattern)).cast("int")
        ]
        return indexed.withColumn("weight", weight).drop("position")

    return assign_weights


def compute_source_targets(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column | str,
    total_fraction: float = 1.0,
    max_epochs: float = 4.0,
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return one row per `source` with its `source_size`, `weight`, `target` size, sampling `rate` and `seed`.

    A budget of `total_fraction` times the size of all documents is allocated by weight. Each target is
    capped at `max_epochs` times its source's size, and the excess is redistributed until no target
    exceeds its cap. Null is treated as its own source, and null sizes count as 0. A source with zero
    size or no positive weight gets a target and rate of 0. Any number of sources is supported.
    """
    if total_fraction < 0 or max_epochs < 0:
        raise ValueError("total_share and max_epochs cannot be negative")
    sizes = docs.select(F.col(source_col).alias("source"), _size(size).alias("size"))
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = materialize(
        weight_fn(sources).withColumn("weight", F.greatest("weight", F.lit(0.0))),
        "sources",
    )

    weight = F.col("weight")
    max_size = F.col("source_size") * float(max_epochs)
    target = F.least(
        max_size, weight * _solve_size_per_weight(sources, max_size, total_fraction)
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return sources.withColumn("target", target).withColumns(
        {"rate": rate, "seed": F.lit(seed).cast("long")}
    )


def with_best_seeds(
    docs: DataFrame,
    targets: DataFrame,
    size: Column | str,
    num_seeds: int = 64,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return `targets` with each source's seed chosen from `num_seeds` candidates to minimize `mix_sources` size error.

    This is rejective sampling (Fuller, 2009). A document's selection probability remains the rate's
    fractional part, unless it is long enough to dominate its source's total. Only one total per
    source and seed is shuffled.

    Null sizes count as 0, ties go to the smaller seed, and a source without documents keeps its seed.
    """
    if num_seeds < 1:
        raise ValueError("at least one seed must be tried")
    join_key = F.struct("source").alias("key")
    sizes = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        _size(size).alias("size"),
    )
    joined = join_dimension(
        sizes.select(join_key, "id", "size"),
        targets.select(join_key, "rate", "seed"),
        ["key"],
    )
    candidates = joined.withColumn(
        "attempt", F.explode(array_literal(range(num_seeds), "int"))
    )
    seed = F.xxhash64("seed", "attempt")
    size_error = F.sum(
        F.col("size") * _sample_copy_count(F.col("rate"), seed, "id")
    ) - F.col("rate") * F.sum("size")
    errors = candidates.groupBy("key", "rate", "seed", "attempt").agg(
        F.abs(size_error).alias("miss")
    )
    best_seeds = errors.groupBy("key").agg(
        F.min(F.struct("miss", seed.alias("seed"))).seed.alias("closest")
    )
    updated = (
        targets.withColumn("key", join_key)
        .join(best_seeds, "key", "left")
        .withColumn("seed", F.coalesce("closest", "seed"))
    )
    return materialize(updated.drop("key", "closest"), "sources")


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    keep_unused: bool = False,
) -> DataFrame:
    """Resample documents at the rates from `compute_source_targets`, adding a zero-based `copy` index.

    Each row also gets its source's `source_size` and `target`. Existing columns with these three names
    are replaced; all others are preserved. With `keep_unused`, each unsampled document is emitted once
    with a null `copy`. This includes every document whose source is missing from `targets`.

    Sampling depends only on the source's seed and the document id, so it is deterministic across
    reruns and retries. Rows with the same source and id, including null ids, get the same number of
    copies. Empty input produces empty output.
    """
    join_key = get_unique_column_name(docs, "key")
    plan_col = get_unique_column_name(docs, "plan")
    plans = targets.select(
        F.struct("source").alias(join_key),
        F.struct("source_size", "target", "rate", "seed").alias(plan_col),
    )
    joined = join_dimension(
        docs.withColumn(join_key, F.struct(F.col(source_col).alias("source"))),
        plans,
        [join_key],
        "left",
    )

    num_copies = _sample_copy_count(F.col(plan_col).rate, F.col(plan_col).seed, id_col)
    explode = F.explode_outer if keep_unused else F.explode
    return (
        joined.withColumn(
            "copy",
            explode(
                F.when(num_copies > 0, F.sequence(F.lit(0), num_copies.cast("int") - 1))
            ),
        )
        .withColumns(
            {
                "source_size": F.col(plan_col).source_size,
                "target": F.col(plan_col).target,
            }
        )
        .drop(join_key, plan_col)
    )


def _size(size: Column | str) -> Column:
    return F.coalesce(size, F.lit(0)).cast("long")


def _sample_copy_count(rate: Column, seed: Column, id_col: str) -> Column:
    return F.floor(rate) + (
        hash_to_unit_interval(seed, id_col) < rate - F.floor(rate)
    ).cast("int")


def _solve_size_per_weight(
    sources: DataFrame, max_size: Column, total_fraction: float
) -> float:
    """Find the size per unit weight by water-filling: increase it until uncapped sources use the remaining budget."""
    size_per_weight = 0.0
    while True:
        capped = F.col("weight") * size_per_weight >= max_size
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, max_size).otherwise(0.0)),
            F.sum(F.when(~capped, F.col("weight"))),
        ).first()
        estimate = (
            (total_fraction * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = estimate
