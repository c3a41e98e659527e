"""Dry-run reports on staged files and audits of the load history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhour.operators.staged import (
    FILE_VERSION_COLUMNS,
    LOADED,
    validate_files,
    get_loaded_versions,
    lowercase_column_names,
    path_matches,
)
from tallyhour.sources.stage import Stage


def get_file_outcomes(
    stage: Stage, ledger: DataFrame, pattern: str, table_name: str, schema: StructType
) -> DataFrame:
    """Report whether each staged file would be loaded into the table and, if not, the reason."""
    files = stage.describe(stage.listing())
    loaded_versions = get_loaded_versions(ledger, table_name).withColumn(
        "is_loaded", F.lit(True)
    )
    skip_reason = F.when(~path_matches(pattern), "not_matched").when(
        F.col("is_loaded"), "already_loaded"
    )
    return (
        validate_files(files, stage.rows(files, schema, as_far_as_possible=True))
        .join(loaded_versions, FILE_VERSION_COLUMNS, "left")
        .select(
            "stage_file_id",
            "file_path",
            F.coalesce(skip_reason, "outcome").alias("outcome"),
            "row_count",
            F.when(skip_reason.isNull(), F.col("first_error_row")).alias(
                "first_error_row"
            ),
        )
    )


def detect_column_drift(stage: Stage, pattern: str, schema: StructType) -> DataFrame:
    """Report schema drift: columns that loading by name would set to null (`missing`) or drop (`extra`, `repeated`)."""
    files = stage.describe(stage.listing().filter(path_matches(pattern))).filter(
        F.col("column_names").isNotNull()
    )
    row_counts = (
        stage.rows(files, schema, as_far_as_possible=True)
        .groupBy("stage_file_id")
        .count()
    )
    file_schemas = (
        files.join(row_counts, "stage_file_id", "left")
        .groupBy("column_names")
        .agg(
            F.count("*").alias("files"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
        )
        .withColumn("names", F.array_compact(lowercase_column_names()))
    )
    column_name = F.col("column_name")
    occurrences = F.size("names") - F.size(F.array_remove("names", column_name))
    drift = (
        F.when(~column_name.isin(schema.names), "extra")
        .when(occurrences == 0, "missing")
        .when(occurrences > 1, "repeated")
    )
    return (
        file_schemas.withColumn(
            "column_name", F.explode(F.array_union("names", F.lit(schema.names)))
        )
        .filter(drift.isNotNull())
        .groupBy("column_name", drift.alias("drift"))
        .agg(F.sum("files").alias("file_count"), F.sum("rows").alias("row_count"))
    )


def find_duplicate_loads(ledger: DataFrame) -> DataFrame:
    """Return paths loaded into a table more than once, with the cause: `forced` (unchanged), `rewritten` or `both`."""
    load_count = F.col("load_count")
    version_count = F.col("version_count")
    return (
        ledger.filter(F.col("status") == LOADED)
        .groupBy("target_table", "file_path")
        .agg(
            F.count("*").alias("load_count"),
            F.count_distinct("checksum").alias("version_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(load_count > 1)
        .withColumn(
            "cause",
            F.when(version_count == 1, "forced")
            .when(version_count == load_count, "rewritten")
            .otherwise("both"),
        )
    )
