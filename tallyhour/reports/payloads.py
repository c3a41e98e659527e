"""Reports on raw JSON payloads. A payload that is not a single strictly valid JSON object yields no fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import materialize, session_settings, repartition_if_small
from tallyhour.functions.json_objects import parse_fields, get_field_if_valid
from tallyhour.functions.json_shapes import (
    VARIANT_SETTINGS,
    get_json_type,
    parse_object_fields,
)
from tallyhour.functions.text import is_full_match
from tallyhour.functions.times import format_hour
from tallyhour.operators.rollup import with_hour
from tallyhour.schemas import HOUR, ORIGIN


def profile_payload_keys(events: DataFrame) -> DataFrame:
    """Profile top-level fields and their JSON types per event type, with first and last received timestamps."""
    payloads = repartition_if_small(events.select("event_type", "raw", "received_at"))
    with session_settings(events.sparkSession, VARIANT_SETTINGS):
        profile = (
            payloads.select(
                "event_type", "received_at", F.inline(parse_object_fields(F.col("raw")))
            )
            .groupBy(
                "event_type",
                F.col("key").alias("field_name"),
                get_json_type(F.col("value")).alias("json_type"),
            )
            .agg(
                F.count("*").alias("event_count"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        return materialize(profile, "key-profile")


def roll_up_latency(events: DataFrame) -> DataFrame:
    """Aggregate latency by hour, origin and event type, using payloads whose `ms` field is 1 to 9 digits."""
    events_with_hour = repartition_if_small(
        with_hour(events).select("hour", ORIGIN, "event_type", "raw")
    )
    latency_text = get_field_if_valid(F.col("fields"), "ms")
    measures = {
        "event_count": F.count("*"),
        "measured_events": F.count("ms"),
        "total_ms": F.sum("ms"),
        "max_ms": F.max("ms"),
        "mean_ms": F.try_divide(F.sum("ms"), F.count("ms")),
    }
    return (
        events_with_hour.withColumn("fields", parse_fields(F.col("raw"), ["ms"]))
        .withColumn(
            "ms",
            F.when(
                is_full_match(latency_text, r"\d{1,9}"), latency_text.try_cast("long")
            ),
        )
        .groupBy("hour", ORIGIN, "event_type")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(format_hour(F.col("hour")).alias(HOUR), ORIGIN, "event_type", *measures)
    )
