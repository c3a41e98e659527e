"""A many-to-one join that handles skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import fits_broadcast, materialize

ROWS_PER_SLICE = 2_000_000

# Keys outside the top 10,000 each hold at most 0.01% of the rows, and are joined without salting.
_MAX_SLICED_KEYS = 10_000


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a `dimension` that has one row per key; `how` is `inner` or one of the left joins.

    A dimension within the session's broadcast threshold is broadcast to avoid shuffling the facts.
    Spark overestimates sizes after filters and aggregations, so a dimension that appears too large is
    materialized and measured. If it is still too large, skewed keys are salted and their dimension
    rows are replicated for each salt. The salt comes from the Spark partition ID rather than the
    row's values, so even large numbers of identical rows are distributed.
    """
    keys = list(keys)
    if not fits_broadcast(dimension):
        dimension = materialize(dimension, "dimension")
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)

    skewed_keys = F.broadcast(
        facts.groupBy(*keys)
        .agg(F.ceil(F.count("*") / ROWS_PER_SLICE).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), *keys)
        .limit(_MAX_SLICED_KEYS)
    )
    num_salts = F.coalesce("_slices", F.lit(1))
    salted_facts = facts.join(skewed_keys, keys, "left").withColumn(
        "_slice", F.spark_partition_id() % num_salts
    )
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_dimension = dimension.join(skewed_keys, keys, "left").withColumn(
        "_slice", salt_values
    )
    return (
        salted_facts.drop("_slices")
        .join(replicated_dimension.drop("_slices"), [*keys, "_slice"], how)
        .drop("_slice")
    )
