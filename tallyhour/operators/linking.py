"""Group identifiers that share devices, using distributed connected components.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and each iteration
shortens a path by a constant factor.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.operators.joins import join_dimension
from tallyhour.schemas import IDENTIFIER


def find_linked_groups(events: DataFrame) -> DataFrame:
    """Return each identifier with its `group_id` (the smallest member) and the group's size and event count."""
    device_usage = materialize(
        events.filter(F.col(IDENTIFIER).isNotNull())
        .groupBy(IDENTIFIER, "another_id")
        .count(),
        "uses",
    )

    # Link each of a device's users to its smallest identifier instead of linking every pair.
    shared_devices = (
        device_usage.filter(F.col("another_id").isNotNull())
        .groupBy("another_id")
        .agg(F.min(IDENTIFIER).alias("low"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = join_dimension(device_usage, shared_devices, ["another_id"]).select(
        F.col(IDENTIFIER).alias("high"), "low"
    )
    roots = find_connected_components(edges.filter(F.col("high") > F.col("low"))).toDF(
        IDENTIFIER, "root"
    )

    event_counts = device_usage.groupBy(IDENTIFIER).agg(F.sum("count").alias("events"))
    assigned = event_counts.join(roots, IDENTIFIER, "left").withColumn(
        "group_id", F.coalesce("root", IDENTIFIER)
    )
    members = materialize(assigned.drop("root"), "members")
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("events").alias("group_events")
    )
    return join_dimension(members, groups, ["group_id"]).select(
        IDENTIFIER, *groups.columns
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges `(high, low)` with `high > low`.

    The smallest node has no row. Each iteration is materialized, so losing an executor recomputes at most one.
    """
    edges = materialize(edges, "edges")
    while True:
        observation = Observation()
        updated_edges = _small_star(_large_star(edges)).observe(
            observation, F.count_if("moved").alias("moved")
        )
        edges = materialize(updated_edges.drop("moved"), "edges")
        if not observation.get.get("moved"):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    return join_dimension(edges, min_neighbours, ["low"], "left").select(
        "high",
        F.coalesce("lower", "low").alias("low"),
        F.col("lower").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that neighbour."""
    edges = materialize(edges, "edges")
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_min_neighbour = F.col("low") == F.col("lowest")
    return (
        join_dimension(edges, min_neighbours, ["high"])
        .groupBy(
            F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low")), "lowest"
        )
        .agg(F.bool_or(F.col("moved") | ~is_min_neighbour))
        .toDF("high", "low", "moved")
    )
