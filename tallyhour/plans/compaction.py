"""Compact the small files that repeated appends leave in a table's partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.operators.joins import join_dimension
from tallyhour.sources.journal import changing, recover
from tallyhour.sources.tables import FILE_SLOT, Table

ROWS_PER_FILE = 4_000_000


def compact(
    table: Table, since: date | None = None, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite only the partitions that have more files than their row count requires.

    Days before `since` are not scanned. Rows are written once, and row counts are validated before
    the new files replace the old ones. Large partitions are split into one task per output file.
    Returns each partition's `row_count` and `file_count` from before compaction.
    """
    partition_columns = list(table.layout.folders)
    if not partition_columns:
        raise ValueError(f"{table.path} has no partition folders to compact")
    existing = recover(table).scan_days(
        lambda day: not (since and day) or day >= str(since), with_files=True
    )
    file_row_counts = existing.groupBy(*partition_columns, "file_name").count()
    aggregations = F.sum("count").alias("row_count"), F.count("*").alias("file_count")
    partition_stats = materialize(
        file_row_counts.groupBy(*partition_columns).agg(*aggregations), "folder-sizes"
    )

    target_file_counts = partition_stats.withColumn(
        "files_needed", F.ceil(F.col("row_count") / rows_per_file)
    )
    fragmented = target_file_counts.filter(F.col("file_count") > F.col("files_needed"))
    if fragmented.isEmpty():
        return partition_stats

    # Join on a struct so that null partition values also match.
    join_key = F.struct(*partition_columns).alias("folder")
    file_slot = F.pmod(F.xxhash64("file_name", "file_row"), "files_needed")
    rows = table.scan(fragmented, with_files=True).select("*", join_key)
    rows = join_dimension(rows, fragmented.select(join_key, "files_needed"), ["folder"])
    with changing(table) as change:
        compacted = change.swap_folders(
            table, table.with_folder_values(rows).withColumn(FILE_SLOT, file_slot)
        )
        _validate_row_counts(fragmented, compacted.scan(), partition_columns)
    return partition_stats


def _validate_row_counts(
    expected: DataFrame, compacted: DataFrame, partition_columns: list[str]
) -> None:
    signed_counts = expected.select(*partition_columns, "row_count").union(
        compacted.select(*partition_columns, F.lit(-1))
    )
    mismatch = (
        signed_counts.groupBy(*partition_columns)
        .agg(F.sum("row_count").alias("rows_lost"))
        .filter(F.col("rows_lost") != 0)
        .first()
    )
    if mismatch:
        raise RuntimeError(
            f"compaction stopped and nothing was dropped, as the copy differs: {mismatch.asDict()}"
        )
