"""Cogroup hash table entries and probes into blocks of bounded size.

A join would emit every pair in a bucket. Instead, each task compares the two sides in memory
and emits only the results.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.llm.tasks import add_library_to_worker_path
from tallyhour.operators.joins import join_dimension

_SIDES = ("entry", "probe")


def compare_in_buckets(
    entries: DataFrame,
    probes: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    expected_rows: int,
    rows_per_block: int,
) -> DataFrame:
    """Call `compare(entries, probes)` on blocks, covering each entry-probe pair in a bucket exactly once.

    Both inputs need `bucket` and `id` columns and should be cheap to compute twice. Buckets are
    hashed into cells of about half of `rows_per_block`, assuming about `expected_rows` across both
    inputs. If a skewed bucket overflows its cell, each side is split into blocks by id and each
    pair of blocks forms its own group, which bounds group size without dropping rows.
    """
    spark = entries.sparkSession
    add_library_to_worker_path(spark)
    num_cells = max(
        math.ceil(2 * expected_rows / rows_per_block),
        4 * spark.sparkContext.defaultParallelism,
    )
    cell = F.pmod(F.xxhash64("bucket"), F.lit(num_cells))
    sides = {
        side: df.withColumn("cell", cell) for side, df in zip(_SIDES, (entries, probes))
    }

    entry_cells, probe_cells = (
        df.select("cell", F.lit(side).alias("side")) for side, df in sides.items()
    )
    count_exprs = [
        F.ceil(F.count_if(F.col("side") == side) / rows_per_block).alias(
            f"{side}_blocks"
        )
        for side in _SIDES
    ]
    block_counts = entry_cells.union(probe_cells).groupBy("cell").agg(*count_exprs)
    skewed_cells = materialize(
        block_counts.filter(F.greatest("entry_blocks", "probe_blocks") > 1),
        "crowded-cells",
    )

    left, right = (
        _replicate_blocks(join_dimension(df, skewed_cells, ["cell"], "left"), side)
        for side, df in sides.items()
    )
    group_cols = "cell", "entry_block", "probe_block"
    return (
        left.groupBy(*group_cols)
        .cogroup(right.groupBy(*group_cols))
        .applyInArrow(compare, schema)
    )


def _replicate_blocks(df: DataFrame, input_side: str) -> DataFrame:
    """Assign each row to one block on its own side and replicate it for every block on the other side."""
    for side in _SIDES:
        num_blocks = F.coalesce(f"{side}_blocks", F.lit(1))
        if side == input_side:
            block_id = F.pmod(F.xxhash64("id"), num_blocks)
        else:
            block_id = F.explode(
                F.when(num_blocks > 0, F.sequence(F.lit(0), num_blocks - 1))
            )
        df = df.withColumn(f"{side}_block", block_id).drop(f"{side}_blocks")
    return df
