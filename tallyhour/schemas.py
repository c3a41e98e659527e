"""Schemas for all tables that the jobs read or write."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()
COUNT_TYPE = DecimalType(38, 0)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema of nullable columns from `base_schemas`, overridden or extended by `column_types`."""
    inherited_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    }
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in {**inherited_types, **column_types}.items()
        ]
    )


DATE = "occurred_at_date_utc"
HOUR = "occurred_at_hour_utc"
ORIGIN = "event_origin"
IDENTIFIER = "a_unique_identifier"
RUN_TIMESTAMP = "_pipeline_received_at"
SURROGATE_KEY = "_surrogate_key"

# The composite key of a rollup row. The surrogate key omits `another_id`, so it cannot be used instead.
GRAIN = (DATE, HOUR, IDENTIFIER, "another_id", "event_type", ORIGIN)

# The six declared fields of a record in a landing file.
EVENT_SCHEMA = columns(
    a_unique_identifier=INT,
    another_id=INT,
    event_type=STRING,
    occurred_at=TIMESTAMP,
    source=STRING,
    raw=STRING,
)

PARTITION_SCHEMA = columns(
    occurred_at_date_utc=STRING, occurred_at_hour_utc=STRING, event_origin=STRING
)

PARTITIONED_EVENT_SCHEMA = columns(EVENT_SCHEMA, PARTITION_SCHEMA)

# Stored events use 64-bit IDs to support feeds other than the landing bucket.
RECEIVED_EVENT_SCHEMA = columns(
    EVENT_SCHEMA,
    a_unique_identifier=BIGINT,
    another_id=BIGINT,
    event_origin=STRING,
    received_at=TIMESTAMP,
)

LAKE_EVENT_SCHEMA = columns(
    RECEIVED_EVENT_SCHEMA, PARTITION_SCHEMA, file_id=BIGINT, object_key=STRING
)

STAGED_ROLLUP_SCHEMA = columns(
    occurred_at_date_utc=STRING,
    occurred_at_hour_utc=STRING,
    a_unique_identifier=STRING,
    another_id=STRING,
    event_type=STRING,
    event_count=BIGINT,
    event_origin=STRING,
    _pipeline_received_at=STRING,
    _surrogate_key=STRING,
)

WAREHOUSE_ROLLUP_SCHEMA = columns(STAGED_ROLLUP_SCHEMA, event_count=COUNT_TYPE)

BUCKET_OBJECT_SCHEMA = columns(
    file_id=BIGINT, object_key=STRING, size_bytes=BIGINT, last_modified=TIMESTAMP
)

LANDING_FILE_SCHEMA = columns(
    BUCKET_OBJECT_SCHEMA, event_origin=STRING, folder_day=STRING
)

INGESTED_FILE_SCHEMA = columns(
    object_key=STRING,
    size_bytes=BIGINT,
    last_modified=TIMESTAMP,
    event_origin=STRING,
    folder_day=STRING,
    bad_lines=BIGINT,
    partitions=ArrayType(
        columns(occurred_at_date_utc=STRING, occurred_at_hour_utc=STRING)
    ),
)

RETIRED_PARTITION_SCHEMA = columns(PARTITION_SCHEMA, event_count=BIGINT)

RAW_LINE_SCHEMA = columns(file_id=BIGINT, line_no=BIGINT, line_text=STRING)

QUARANTINED_LINE_SCHEMA = columns(
    file_id=BIGINT, line_no=BIGINT, object_key=STRING, reason=STRING, line_text=STRING
)

STAGED_FILE_SCHEMA = columns(
    stage_file_id=BIGINT,
    file_path=STRING,
    checksum=STRING,
    modified_at=TIMESTAMP,
    column_names=ArrayType(STRING),
)

STAGED_ROW_SCHEMA = columns(
    stage_file_id=BIGINT, row_no=BIGINT, cells=ArrayType(STRING)
)

LOAD_ATTEMPT_SCHEMA = columns(
    load_id=BIGINT,
    target_table=STRING,
    file_path=STRING,
    checksum=STRING,
    loaded_at=TIMESTAMP,
    status=STRING,
)

LEDGER_ENTRY_SCHEMA = columns(
    LOAD_ATTEMPT_SCHEMA, outcome=STRING, row_count=BIGINT, first_error_row=BIGINT
)

RUN_STEP_SCHEMA = columns(
    run_id=BIGINT,
    step_name=STRING,
    partition_key=STRING,
    data_origin=STRING,
    status=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    total_target_files=BIGINT,
    query_duration_seconds=DoubleType(),
)

RUN_LOG_ENTRY_SCHEMA = columns(
    RUN_STEP_SCHEMA, target_hour=STRING, location=STRING, detail=STRING
)
