"""Step 3: load staged files into warehouse tables, matching columns by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.deployment import EVENTS_TABLE, ROLLUP_TABLE, Deployment
from tallyhour.operators.staged import (
    LOAD_FAILED,
    LOADABLE,
    LOADED,
    validate_files,
    filter_new_files,
)
from tallyhour.operators.warehouse import exclude_partitions
from tallyhour.partitions import Hour
from tallyhour.schemas import HOUR, WAREHOUSE_ROLLUP_SCHEMA
from tallyhour.sources.journal import Change, Origins, changing, recover
from tallyhour.sources.run_log import FAILURE, PROVISIONAL, SUCCESS, new_run_id
from tallyhour.sources.stage import ROLLUP_FOLDER, Stage
from tallyhour.sources.tables import BY_PARTITION, Table, align_to_schema


def target_table(deployment: Deployment, table_name: str) -> Table:
    """Return the named warehouse table. Every table except `events_raw`, including test copies, uses the rollup schema."""
    known_tables = {
        ROLLUP_TABLE: deployment.rollups,
        EVENTS_TABLE: deployment.events_raw,
    }
    return known_tables.get(table_name) or deployment.warehouse_table(
        table_name, WAREHOUSE_ROLLUP_SCHEMA
    )


def load_stage(
    deployment: Deployment, stage: Stage, pattern: str, table_name: str
) -> Table:
    """Append the staged files whose full path matches `pattern` to a table, creating it if needed.

    Each file is loaded once and reloaded only if it is rewritten. Files that are unreadable or contain
    a value that cannot be cast are skipped entirely. Every attempt is recorded in the load history
    in the same commit as the data, so a restart neither loses nor duplicates rows.
    """
    table = target_table(deployment, table_name).create_if_absent()
    with changing(table) as change:
        append_files(deployment, change, stage, stage.listing(), pattern, table_name)
    return table


def append_files(
    deployment: Deployment,
    change: Change,
    stage: Stage,
    listing: DataFrame,
    pattern: str,
    table_name: str,
) -> DataFrame:
    """Load the new files in `listing` as part of `change`, and return their rows with `stage_file_id`."""
    new_files = filter_new_files(
        listing, deployment.load_history.read(), pattern, table_name
    )
    rows, _ = _validate_and_log_files(deployment, change, stage, new_files, table_name)
    change.append(target_table(deployment, table_name), rows)
    return rows


def load_runs(
    deployment: Deployment,
    runs: DataFrame,
    last_complete_hour: Hour,
    origins: Origins = None,
) -> None:
    """Run the job's load step: overwrite the rollup table partitions in `runs` with their staged data.

    Files are validated and recorded in the load history as usual, so later loads don't append them
    again. If any file is skipped, the step is logged as failed. Partitions after `last_complete_hour`
    can still receive events and are logged as provisional.
    """
    table = deployment.rollups.create_if_absent()
    stage = deployment.stage
    with deployment.run_log.step("load", runs, table.path) as step, changing(
        table, origins=origins
    ) as change:
        files = stage.listing(
            [
                f"{ROLLUP_FOLDER}/{name}/"
                for name in deployment.staged_rollups.folder_names(runs)
            ]
        )
        rows, validation_results = _validate_and_log_files(
            deployment, change, stage, files, ROLLUP_TABLE
        )
        has_same_layout = table.layout == deployment.staged_rollups.layout
        change.rewrite_folders(
            table,
            _union_colocated_rows(table, rows, runs),
            runs,
            dealt_out=has_same_layout,
        )

        step.total_target_files, skipped_count = validation_results.agg(
            F.count("*"), F.count_if(F.col("outcome") != LOADABLE)
        ).first()
        if skipped_count:
            step.status, step.detail = (
                FAILURE,
                f"{skipped_count} staged files were skipped",
            )
        else:
            step.runs = runs.withColumn(
                "status",
                F.when(F.col(HOUR) > last_complete_hour.text, PROVISIONAL).otherwise(
                    SUCCESS
                ),
            )


def overwrite_partitions(table: Table, rollup: DataFrame) -> None:
    """Overwrite the (hour, origin) partitions present in `rollup`, creating the table if needed.

    All other rows are preserved. The operation is idempotent.
    """
    table.create_if_absent()
    if table.layout == BY_PARTITION:
        recover(table).replace_folders(rollup)
        return
    with changing(table) as change:
        new_rows = change.keep(align_to_schema(rollup, table.schema))
        change.rewrite_folders(
            table, _union_colocated_rows(table, new_rows, new_rows), new_rows
        )


def _union_colocated_rows(
    table: Table, new_rows: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Union `new_rows` with the existing rows of other partitions that share a folder with any of `partitions`."""
    if table.layout == BY_PARTITION:
        return new_rows
    return exclude_partitions(table.read_touched(partitions), partitions).unionByName(
        align_to_schema(new_rows, table.schema)
    )


def _validate_and_log_files(
    deployment: Deployment,
    change: Change,
    stage: Stage,
    files: DataFrame,
    table_name: str,
) -> tuple[DataFrame, DataFrame]:
    """Validate `files` and record them in the load history. Return the valid files' rows and every file's `outcome`."""
    schema = target_table(deployment, table_name).schema
    file_metadata = change.keep(stage.describe(files))
    validation_results = change.keep(
        validate_files(
            file_metadata, stage.rows(file_metadata, schema, as_far_as_possible=True)
        )
    )
    is_loadable = F.col("outcome") == LOADABLE
    audit_columns = {
        "load_id": F.xxhash64(F.lit(new_run_id()), "stage_file_id"),
        "target_table": F.lit(table_name),
        "loaded_at": F.current_timestamp(),
        "status": F.when(is_loadable, LOADED).otherwise(LOAD_FAILED),
    }
    change.append(
        deployment.load_history, validation_results.withColumns(audit_columns)
    )
    return (
        stage.rows(validation_results.filter(is_loadable), schema).select(
            "stage_file_id", *schema.names
        ),
        validation_results,
    )
