"""Incrementally shred raw JSON payloads into typed tables, one per event type.

Schemas are inferred from the paths and types of all values seen so far, which are tracked in a small
table. When a schema widens, new files are written to a new `schema_version` partition. Existing files
are never rewritten: they are widened to the current schema on read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhour.deployment import Deployment
from tallyhour.execution import (
    create_local_df,
    run_concurrently,
    session_settings,
    repartition_if_small,
)
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.payload_schemas import (
    PayloadSchema,
    count_payload_values,
    infer_schemas,
    sanitize_name,
    widen_to_schema,
    with_payload_columns,
)
from tallyhour.schemas import BIGINT, INT, RECEIVED_EVENT_SCHEMA, STRING, columns
from tallyhour.sources.folders import Location, escape_glob
from tallyhour.sources.journal import Change, apply_once, require_no_pending_rewrite
from tallyhour.sources.tables import WRITE_SETTINGS, Table, write_unshuffled

_PARTITION_COLUMNS = ["table_name", "schema_version"]

_VALUE_COUNT_SCHEMA = columns(
    event_type=STRING, path=ArrayType(STRING), kind=STRING, count=BIGINT
)
_TABLE_NAME_SCHEMA = columns(table_name=STRING, event_type=STRING)
_ROUTE_SCHEMA = columns(_TABLE_NAME_SCHEMA, schema_version=INT, job=INT)
_CATALOG_SCHEMA = columns(
    _TABLE_NAME_SCHEMA,
    row_count=BIGINT,
    column_name=STRING,
    field_name=STRING,
    data_type=STRING,
    kinds_seen=STRING,
    value_count=BIGINT,
)

# Use smaller input splits because parsing compressed payloads costs far more than scanning them.
_PARSE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}


def get_payload_catalog(deployment: Deployment) -> Table:
    """Return the catalog: one row of field statistics per table and payload column, or a null row if a table has none."""
    return deployment.table("payloads/catalog", _CATALOG_SCHEMA)


def read_payload_table(deployment: Deployment, table_name: str) -> DataFrame:
    """Read all rows of a cataloged payload table, widened to its current schema."""
    require_no_pending_rewrite(get_payload_catalog(deployment))
    folders = Location(
        deployment.spark, deployment.path(f"payloads/tables/table_name={table_name}")
    ).children()
    if not folders:
        raise ValueError(f"there is no payload table {table_name!r}")
    newest_first = sorted(
        folders, key=lambda folder: -int(folder.name.partition("=")[2])
    )
    current_df, *older_dfs = [
        deployment.spark.read.parquet(escape_glob(folder.path))
        for folder in newest_first
    ]
    return reduce(
        DataFrame.union,
        [widen_to_schema(df, current_df.schema) for df in older_dfs],
        current_df,
    )


def shred(deployment: Deployment, batch_id: str, events: DataFrame) -> bool:
    """Append a batch of `events` to the payload tables and update the catalog. Return False if it was already applied."""
    catalog = get_payload_catalog(deployment)
    history = deployment.table("payloads/value_counts", _VALUE_COUNT_SCHEMA)

    def write_batch(change: Change) -> None:
        counts = change.keep(
            count_payload_values(
                repartition_if_small(events.select("event_type", "raw"))
            )
        )
        schemas = infer_schemas(history.read().union(counts))
        _write_tables(
            change,
            events.select(*RECEIVED_EVENT_SCHEMA.names),
            schemas,
            deployment.path("payloads/tables"),
        )
        entries = [
            {
                "table_name": sanitize_name(event_type),
                "event_type": event_type,
                "row_count": schema.seen.value_count,
                **column,
            }
            for event_type, schema in schemas.items()
            for column in _describe_columns(schema) or [{}]
        ]
        change.append(history, counts)
        change.overwrite(
            catalog,
            create_local_df(deployment.spark, entries, _CATALOG_SCHEMA).coalesce(1),
        )

    return apply_once(catalog, batch_id, write_batch)


def _write_tables(
    change: Change,
    events: DataFrame,
    schemas: Mapping[str | None, PayloadSchema],
    path: str,
) -> None:
    """Write the payload tables with one job per distinct schema, after partitioning the events by job in a single scan."""
    spark = events.sparkSession
    event_types_by_schema = defaultdict(list)
    for event_type, schema in schemas.items():
        event_types_by_schema[
            schema.json_fields, tuple(column.name for column in schema.describe())
        ].append(event_type)
    jobs = list(event_types_by_schema.values())
    routes = [
        (sanitize_name(event_type), event_type, schemas[event_type].version, job_id)
        for job_id, event_types in enumerate(jobs)
        for event_type in event_types
    ]
    route_lookup = create_local_df(
        spark,
        [dict(zip(_ROUTE_SCHEMA.names, route)) for route in routes],
        _ROUTE_SCHEMA,
    )
    # Wrap the join key in a struct for a null-safe join on event type.
    join_key = F.struct("event_type").alias("key")
    routed = join_dimension(
        events.select("*", join_key),
        route_lookup.select("*", join_key).drop("event_type"),
        ["key"],
    ).drop("key")
    temp_location = Location(spark, change.new_folder())

    def write_job_partition(source: Location, target: str) -> None:
        schema = schemas[jobs[int(source.name.partition("=")[2])][0]]
        job_events = spark.read.schema(routed.drop("job").schema).parquet(
            escape_glob(source.path)
        )
        write_unshuffled(
            with_payload_columns(job_events, schema), target, _PARTITION_COLUMNS
        )

    with session_settings(spark, {**WRITE_SETTINGS, **_PARSE_SETTINGS}):
        write_unshuffled(routed, temp_location.path, ["job"])
        run_concurrently(
            spark,
            [
                partial(write_job_partition, source, change.additions_to(path))
                for source in temp_location.children()
            ],
        )


def _describe_columns(schema: PayloadSchema) -> list[dict]:
    return [
        {
            "column_name": column.name,
            "field_name": column.field_name,
            "data_type": column.data_type.simpleString(),
            "kinds_seen": ",".join(sorted(column.seen.kinds)),
            "value_count": column.seen.value_count,
        }
        for column in schema.describe()
    ]
