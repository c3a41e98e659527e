"""Infer schemas for JSON payloads and widen column types to handle schema drift.

Objects become structs and arrays stay arrays. A field gets the narrowest type that fits every value
observed so far, so its column only widens: from bigint to double to string. To keep a metric usable despite
a few non-numeric values, a top-level field such as `ms` that was widened to string keeps its numeric
values, quoted or not, in `ms__number`. A payload that isn't an object is kept unchanged in `raw`.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StructField,
    StructType,
)

from tallyhour.execution import materialize, session_settings
from tallyhour.functions.json_objects import (
    is_valid_object,
    parse_object,
    with_validation_fields,
)
from tallyhour.functions.json_shapes import (
    VARIANT_SETTINGS,
    get_child_entries,
    parse_object_fields,
    infer_value_kind,
)
from tallyhour.functions.text import parse_number
from tallyhour.schemas import BIGINT, RECEIVED_EVENT_SCHEMA, STRING, columns

# Names that payload columns must not collide with.
_RESERVED_NAMES = [*RECEIVED_EVENT_SCHEMA.names, "table_name", "schema_version"]

_NUMBER_SUFFIX = "__number"

# Scalar types and the value kinds each represents losslessly. Any other combination falls back to string.
_SCALAR_TYPES = (
    (BooleanType(), {"boolean"}),
    (BIGINT, {"int", "bigint"}),
    (DoubleType(), {"int", "number"}),
)


@dataclass
class FieldStats:
    """Value statistics for one payload path and its children. Array elements are stored under the key None."""

    kinds: set[str] = field(default_factory=set)
    value_count: int = 0
    inner: dict[str | None, FieldStats] = field(
        default_factory=lambda: defaultdict(FieldStats)
    )

    def fields(self) -> StructType:
        return StructType(
            [
                StructField(name, self.inner[name].data_type())
                for name in sorted(self.inner)
            ]
        )

    def data_type(self) -> DataType:
        kinds = self.kinds - {"null"}
        if kinds == {"object"} and self.inner:
            return self.fields()
        if kinds == {"array"}:
            return ArrayType(self.inner[None].data_type())
        return next(
            (
                scalar_type
                for scalar_type, supported_kinds in _SCALAR_TYPES
                if kinds and kinds <= supported_kinds
            ),
            STRING,
        )


class PayloadColumn(NamedTuple):
    name: str
    data_type: DataType
    field_name: str
    seen: FieldStats


@dataclass
class PayloadSchema:
    """The payload schema of one table. `version` increases with each new field or value kind."""

    seen: FieldStats = field(default_factory=FieldStats)
    version: int = 0

    def note(
        self, path: Sequence[str | None], kinds: Sequence[str], value_count: int
    ) -> None:
        node = self.seen
        for key in path:
            node = node.inner[key]
        node.kinds, node.value_count = set(kinds), value_count
        self.version += len(kinds)

    @property
    def json_fields(self) -> StructType:
        """The schema with the original JSON field names."""
        return self.seen.fields()

    @property
    def table_columns(self) -> StructType:
        """The schema with field names sanitized for any SQL engine."""
        return _sanitize_field_names(self.json_fields, _RESERVED_NAMES)

    def describe(self) -> list[PayloadColumn]:
        """Return the table's payload columns in order, each followed by its `__number` column if it has one."""
        payload_columns = []
        for field_name, column in zip(self.json_fields.names, self.table_columns):
            stats = self.seen.inner[field_name]
            payload_columns.append(
                PayloadColumn(column.name, column.dataType, field_name, stats)
            )
            if column.dataType == STRING and stats.kinds & {"int", "number"}:
                payload_columns.append(
                    PayloadColumn(
                        column.name + _NUMBER_SUFFIX, DoubleType(), field_name, stats
                    )
                )
        return payload_columns


def count_payload_values(events: DataFrame) -> DataFrame:
    """Count payload values by `event_type`, `path` and `kind`.

    A path is a list of field names, with null for an array element. The empty path holds the event
    count. Payloads are flattened one level at a time until no objects or arrays remain.
    """
    root_level = events.withColumn("path", F.array().cast("array<string>"))
    counts = root_level.groupBy(
        "event_type", "path", F.lit("event").alias("kind")
    ).count()
    is_container = F.col("kind").isin("object", "array")
    with session_settings(events.sparkSession, VARIANT_SETTINGS):
        entries = root_level.select(
            "event_type", "path", F.inline(parse_object_fields(F.col("raw")))
        )
        while True:
            annotated = entries.withColumns(
                {
                    "path": F.concat("path", F.array("key")),
                    "kind": infer_value_kind(F.col("value")),
                }
            )
            level = materialize(
                annotated.withColumn(
                    "value", F.when(is_container, F.col("value"))
                ).drop("key"),
                "values",
            )
            counts = counts.union(level.groupBy("event_type", "path", "kind").count())
            containers = level.filter(is_container)
            if containers.isEmpty():
                return counts
            entries = containers.select(
                "event_type",
                "path",
                F.inline(get_child_entries(F.col("value"), F.col("kind"))),
            )


def infer_schemas(counts: DataFrame) -> dict[str | None, PayloadSchema]:
    """Infer each event type's schema from `count_payload_values` over all its events. Collects one row per column."""
    non_null_count = F.sum(F.when(F.col("kind") != "null", F.col("count")))
    path_stats = counts.groupBy("event_type", "path").agg(
        F.collect_set("kind"), non_null_count
    )
    schemas = defaultdict(PayloadSchema)
    for event_type, path, kinds, value_count in path_stats.collect():
        schemas[event_type].note(path, kinds, value_count or 0)
    return schemas


def with_payload_columns(events: DataFrame, schema: PayloadSchema) -> DataFrame:
    """Parse `raw` into the columns of `schema`, setting `raw` to null where the payload was fully parsed."""
    parsed = F.col("_parsed")
    table_schema = schema.table_columns
    payload_exprs = {
        "_payload": F.when(
            is_valid_object(parsed), parsed.cast(with_validation_fields(table_schema))
        ),
        "raw": F.when(~is_valid_object(parsed), F.col("raw")),
    }
    column_names = [column.name for column in schema.describe()]
    flattened = (
        events.withColumn("_parsed", parse_object(F.col("raw"), schema.json_fields))
        .withColumns(payload_exprs)
        .selectExpr(
            *events.columns, *[f"_payload.`{name}`" for name in table_schema.names]
        )
    )
    return _with_numeric_columns(flattened, column_names).select(
        *events.columns, *column_names
    )


def widen_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert rows written with an earlier schema version to the columns and types of `schema`."""
    return _with_numeric_columns(
        df.select(*_widen_fields(df, df.schema, schema)), schema.names
    )


def _with_numeric_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    source_columns = {
        name: F.col(name.removesuffix(_NUMBER_SUFFIX))
        for name in column_names
        if name.endswith(_NUMBER_SUFFIX)
    }
    return df.withColumns(
        {name: parse_number(column) for name, column in source_columns.items()}
    )


def _widen_fields(
    parent: DataFrame | Column, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    def widen_field(name: str, data_type: DataType) -> Column:
        if name not in source_schema.names:
            return F.lit(None).cast(data_type)
        return _widen_value(parent[name], source_schema[name].dataType, data_type)

    return [widen_field(f.name, f.dataType).alias(f.name) for f in target_schema]


def _widen_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    if target_type == STRING and isinstance(source_type, (StructType, ArrayType)):
        return F.to_json(value)
    if isinstance(source_type, StructType):
        return F.when(
            value.isNotNull(), F.struct(*_widen_fields(value, source_type, target_type))
        )
    if isinstance(source_type, ArrayType):
        return F.transform(
            value,
            lambda item: _widen_value(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if source_type == STRING:
        # A string column changes type only if all its values were nulls or empty objects.
        return (
            F.from_json(value, target_type)
            if isinstance(target_type, StructType)
            else F.lit(None).cast(target_type)
        )
    return value.cast(target_type)


def _sanitize_field_names(
    data_type: DataType, reserved: Sequence[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_sanitize_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        return columns(
            **{
                sanitize_name(f.name, reserved): _sanitize_field_names(f.dataType)
                for f in data_type
            }
        )
    return data_type


def sanitize_name(name: str | None, reserved: Sequence[str] = ()) -> str:
    """Return `name` if it is a short, lowercase, unreserved identifier; otherwise normalize it and append its hash.

    Names are sanitized independently, so results are stable across runs, and `ms` and `MS` never collide.
    """
    if (
        name
        and name not in reserved
        and len(name) <= 60
        and re.fullmatch(r"[a-z][a-z0-9]*(_[a-z0-9]+)*", name)
    ):
        return name
    stem = re.sub(r"[^a-z0-9]+", "_", (name or "").lower())[:40].strip("_") or "unnamed"
    return f"{stem}__{hashlib.sha256(json.dumps(name).encode()).hexdigest()[:12]}"
