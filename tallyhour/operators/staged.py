"""Map staged files to a table schema by column name and validate them for loading.

Each file is described by a metadata row with a `stage_file_id` and `column_names`. Its data rows
carry the same ID and a `row_no`.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType, StructType

from tallyhour.functions.text import ascii_lower, is_full_match, parse_count, parse_id
from tallyhour.functions.times import parse_event_time
from tallyhour.operators.joins import join_dimension
from tallyhour.schemas import COUNT_TYPE, TIMESTAMP, INT, STRING

LOADABLE = "loadable"
UNREADABLE = "unreadable"
BAD_VALUE = "bad_value"

LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"

# A file is reloaded when either of these changes.
FILE_VERSION_COLUMNS = ["file_path", "checksum"]

_PARSERS = {INT: parse_id, TIMESTAMP: parse_event_time, COUNT_TYPE: parse_count}


def path_matches(pattern: str) -> Column:
    return is_full_match(F.col("file_path"), pattern)


def get_loaded_versions(ledger: DataFrame, table_name: str) -> DataFrame:
    """Return the distinct (path, checksum) pairs that the ledger records as loaded into the table."""
    successful_loads = ledger.filter(
        (F.col("status") == LOADED) & (F.col("target_table") == table_name)
    )
    return successful_loads.select(*FILE_VERSION_COLUMNS).distinct()


def filter_new_files(
    listing: DataFrame, ledger: DataFrame, pattern: str, table_name: str
) -> DataFrame:
    """Return the listed files that match `pattern` and whose current version hasn't been loaded into the table."""
    return listing.filter(path_matches(pattern)).join(
        get_loaded_versions(ledger, table_name), FILE_VERSION_COLUMNS, "left_anti"
    )


def lowercase_column_names() -> Column:
    return F.transform("column_names", ascii_lower)


def map_cells_to_columns(
    files: DataFrame, rows: DataFrame, schema: StructType
) -> DataFrame:
    """Map string `cells` to the columns of `schema`, flagging rows that don't match the header width as `damaged`.

    Each column uses the first matching header, ignoring ASCII case, and is null if there is no match.
    Positions are resolved once per file, so each row needs only array lookups.
    """
    positions = F.array(
        *[F.array_position("lowered", name) - 1 for name in schema.names]
    ).cast("array<int>")
    header_columns = F.array_size("lowered").alias("width"), positions.alias(
        "positions"
    )
    headers = files.withColumn("lowered", lowercase_column_names()).select(
        "stage_file_id", *header_columns
    )
    return join_dimension(rows, headers, ["stage_file_id"]).select(
        "stage_file_id",
        "row_no",
        (~F.array_size("cells").eqNullSafe(F.col("width"))).alias("damaged"),
        *[
            F.get("cells", F.get("positions", index)).alias(name)
            for index, name in enumerate(schema.names)
        ],
    )


def convert_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Convert columns to the types in `schema`, setting `bad_value` on rows where a conversion fails."""
    source_types = {field.name: field.dataType for field in rows.schema}
    converted = {
        field.name: _convert_value(
            F.col(field.name), source_types[field.name], field.dataType
        )
        for field in schema
        if source_types[field.name] != field.dataType
    }
    conversion_failed = reduce(
        or_,
        [F.col(name).isNotNull() & value.isNull() for name, value in converted.items()],
        F.lit(False),
    )
    return rows.withColumns({"bad_value": conversion_failed, **converted})


def validate_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each file's validation `outcome`, `row_count` and any `first_error_row`, based on its converted `rows`.

    The outcome is `unreadable` if the file has no column names, a damaged row or a row count that doesn't
    match its metadata. It is `bad_value` if a cell fails type conversion, and `loadable` otherwise.
    """
    file_stats = rows.groupBy("stage_file_id").agg(
        F.count("*").alias("row_count"),
        F.bool_or("damaged").alias("damaged"),
        F.min(F.when(F.col("bad_value"), F.col("row_no"))).alias("first_error_row"),
    )
    row_count = F.coalesce("row_count", F.lit(0))
    is_corrupt = (
        F.col("column_names").isNull()
        | F.col("damaged")
        | (row_count != F.col("stored_rows"))
    )
    is_unreadable = F.coalesce(is_corrupt, F.lit(False))
    outcome = (
        F.when(is_unreadable, UNREADABLE)
        .when(F.col("first_error_row").isNotNull(), BAD_VALUE)
        .otherwise(LOADABLE)
    )
    return files.join(file_stats, "stage_file_id", "left").select(
        *files.columns,
        outcome.alias("outcome"),
        row_count.alias("row_count"),
        F.when(~is_unreadable, F.col("first_error_row")).alias("first_error_row"),
    )


def _convert_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast directly between integer types. Format any other value as a string and parse it as `target_type`."""
    if isinstance(source_type, IntegralType) and target_type in (INT, COUNT_TYPE):
        return value.try_cast(target_type)
    if source_type == TIMESTAMP:
        text = F.to_csv(
            F.struct(value),
            {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"},
        )
        text = F.replace(text, F.lit(".000000"))
    elif isinstance(source_type, (StructType, ArrayType, MapType)):
        text = F.to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})
    else:
        text = value.cast(STRING)
    return text if target_type == STRING else _PARSERS[target_type](text)
