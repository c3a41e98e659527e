"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import json
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhour.execution import materialize


def get_unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def build_row_key(id_col: str, text_col: str) -> Column:
    """Build a compact key that distinguishes documents even with null or duplicate ids. Duplicate rows share a key."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array. Spark parses it once during planning, which is much faster than a literal per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def sample_by_hash(
    df: DataFrame, key: Column | str, max_rows: int, seed: int
) -> DataFrame:
    """Return a deterministic uniform sample of at most `max_rows` rows, taking those with the lowest key hashes.

    Only about twice `max_rows` rows are sorted, regardless of how many partitions `df` has.
    """
    sample_hash = hash_to_unit_interval(F.lit(seed), key)
    return (
        df.filter(sample_hash * df.count() < 2 * max_rows + 20)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def with_row_index(df: DataFrame, order_by: Column, index_col: str) -> DataFrame:
    """Add a zero-based row index ordered by `order_by`, using range partitioning to avoid a single-partition window."""
    partition_col = get_unique_column_name(df, "part")
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn(
            partition_col, F.spark_partition_id()
        ),
        "ranges",
    )
    row_counts = dict(partitioned.groupBy(partition_col).count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    local_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(order_by)) - 1
    )
    return partitioned.withColumn(
        index_col, array_literal(offsets, "long")[F.col(partition_col)] + local_index
    ).drop(partition_col)
