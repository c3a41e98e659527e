"""Partitioned Parquet tables with an explicit schema."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from tallyhour.execution import (
    get_rebalance_settings,
    create_local_df,
    run_concurrently,
    session_settings,
)
from tallyhour.operators.joins import join_dimension
from tallyhour.schemas import DATE, HOUR, TIMESTAMP, ORIGIN, STRING, columns
from tallyhour.sources.folders import (
    FILE_FORMAT_OPTIONS,
    Location,
    escape_glob,
    parallel_map,
)

# Optional column on write: rows in the same partition with the same value go to the same file.
FILE_SLOT = "_file_slot"

WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Per-file overhead dominates when writing many small files, so keep parallelism high even for small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Splitting a shuffle partition produces multiple files for every table partition in it, so use enough
# shuffle partitions to isolate large table partitions. Small ones are coalesced afterwards.
_MIN_SHUFFLE_PIECES = 1000

# Spark's partition value for null. Spark would also use it for empty strings, so those get their own sentinel.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_FOLDER = "__EMPTY__"

# Maximum number of partitions in a scan's IN filter. Above this, the scan prunes by day and filters with a join.
MAX_NAMED_FOLDERS = 20_000


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partition columns and the expressions that derive them from a row's date, hour and origin."""

    folders: tuple[str, ...]
    values: Callable[[], Sequence[Column]]

    @property
    def starts_with_day(self) -> bool:
        return self.folders[:1] in ((DATE,), ("target_date",))


FLAT = PartitionLayout((), lambda: ())
BY_ORIGIN = PartitionLayout((ORIGIN,), lambda: [F.col(ORIGIN)])
BY_DATE_HOUR_ORIGIN = PartitionLayout(
    (DATE, HOUR, ORIGIN), lambda: [F.col(DATE), F.col(HOUR), F.col(ORIGIN)]
)
BY_LANDING_FOLDER = PartitionLayout(
    ("folder_day", ORIGIN), lambda: [F.col("folder_day"), F.col(ORIGIN)]
)

# These two layouts use separate partition columns, so each file keeps all data columns and can be loaded on its own.
BY_DAY = PartitionLayout(("target_date",), lambda: [F.substring(HOUR, 1, 10)])
BY_PARTITION = PartitionLayout(
    ("target_date", "target_hour", "data_origin"),
    lambda: [F.substring(HOUR, 1, 10), F.col(HOUR), F.col(ORIGIN)],
)


def align_to_schema(rows: DataFrame, schema: StructType, *extra: str) -> DataFrame:
    """Cast `rows` to `schema` and append `extra`. Names match case-insensitively; missing columns become null."""
    source_columns = {name.lower(): f"`{name}`" for name in reversed(rows.columns)}
    cast_exprs = [
        f"CAST({source_columns.get(field.name, 'NULL')} AS {_to_sql_type(field.dataType)}) AS `{field.name}`"
        for field in schema
    ]
    return rows.selectExpr(*cast_exprs, *extra)


def _to_sql_type(data_type: DataType) -> str:
    # Be explicit, because the type that plain TIMESTAMP resolves to depends on a session setting.
    return "timestamp_ltz" if data_type == TIMESTAMP else data_type.simpleString()


def write_unshuffled(
    rows: DataFrame, path: str, folders: Sequence[str], keep_others: bool = False
) -> None:
    """Write `rows` to `path`, partitioned by `folders`. The overwrite is dynamic if `keep_others`, else static.

    Each task writes one file to every partition it has rows for.
    """
    writer = rows.write.options(
        **FILE_FORMAT_OPTIONS,
        partitionOverwriteMode="dynamic" if keep_others else "static",
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(folders))


def write_folders(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    replacing: Sequence[str] | None = None,
    shuffle_by: Sequence[str] | None = None,
) -> None:
    """Like `write_unshuffled`, but shuffle first to limit the number of files per partition.

    By default, rows are shuffled by the first two partition columns, so a small partition gets one
    file, and adaptive execution splits any hour or origin that is too large for one task.

    With `replacing`, partitions that receive no rows are cleared if listed there and preserved otherwise.
    """
    settings = (
        {**WRITE_SETTINGS, **get_rebalance_settings(rows)}
        if folders
        else WRITE_SETTINGS
    )
    if folders and FILE_SLOT in rows.columns:
        rows = rows.repartition(*folders, FILE_SLOT).drop(FILE_SLOT)
    elif folders:
        num_partitions = max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            _MIN_SHUFFLE_PIECES,
        )
        rows = rows.hint("rebalance", num_partitions, *(shuffle_by or folders[:2]))

    def list_files(name: str) -> list[str]:
        return [file.name for file in (table / name).children()]

    table = Location(rows.sparkSession, path)
    names = replacing or []
    files_before = parallel_map(list_files, names)
    with session_settings(rows.sparkSession, settings):
        write_unshuffled(rows, path, folders, keep_others=replacing is not None)
    empty_folders(
        table,
        [
            name
            for name, old, new in zip(
                names, files_before, parallel_map(list_files, names)
            )
            if old == new
        ],
    )


def empty_folders(table: Location, names: Sequence[str]) -> None:
    """Clear partitions by overwriting them with an empty DataFrame. The write is partitioned so it leaves no files."""
    non_empty_dirs = [table / name for name in names if (table / name).children()]
    if non_empty_dirs:
        empty_df = table.spark.range(0).withColumn("part", F.col("id"))
        run_concurrently(
            table.spark,
            [
                partial(write_unshuffled, empty_df, folder.path, ["part"])
                for folder in non_empty_dirs
            ],
        )


@dataclass(frozen=True)
class Table:
    """A table backed by a directory of Parquet files. Set `catalog_name` to make it queryable from SQL."""

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionLayout = FLAT
    catalog_name: str | None = None

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    def is_empty(self) -> bool:
        return not self.location.children()

    def create_if_absent(self) -> Table:
        """Create an empty table, or validate the schema and partition columns of the existing one."""
        definition = {
            "columns": self.schema.simpleString(),
            "folders": list(self.layout.folders),
        }
        metadata_file = self.location / "_table.json"
        if not metadata_file.exists():
            metadata_file.create_text(json.dumps(definition))
        elif json.loads(metadata_file.read_text()) != definition:
            raise ValueError(
                f"{self.path} was created as {metadata_file.read_text()}, not as {json.dumps(definition)}"
            )
        if self.catalog_name:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet "
                "OPTIONS (recursiveFileLookup 'true', compression 'snappy') LOCATION :path",
                args={"name": self.catalog_name, "path": unquote(self.location.uri())},
            )
        return self

    def read(self) -> DataFrame:
        """Read all rows. Return an empty DataFrame if the table doesn't exist yet."""
        return self._declared(self.scan())

    def read_folder(self, *values: str | None) -> DataFrame:
        """Read the directory identified by the leading partition `values`, without listing files in any other."""
        locations = [self.location]
        for value in values:
            locations = [
                child
                for parent in locations
                for child in parent.children()
                if _parse_partition_value(child) == value
            ]
        return self._declared(self._scan(locations))

    def read_days(self, first: date, last: date) -> DataFrame:
        """List and read only the days from `first` to `last` inclusive, or the whole table if not partitioned by day."""
        return self._declared(
            self.scan_days(
                lambda day: day is not None and str(first) <= day <= str(last)
            )
        )

    def read_touched(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that `rows` map to."""
        return self._declared(self.scan(rows.withColumns(self._folder_columns())))

    def read_untouched(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows of all partitions except those that `rows` map to."""
        if not self.layout.folders:
            return self._declared(self._scan([]))
        return self._declared(
            self._scan_chosen(rows.withColumns(self._folder_columns()), invert=True)
        )

    def scan(
        self, folders: DataFrame | None = None, with_files: bool = False
    ) -> DataFrame:
        """Read rows as stored, including partition columns and optionally `file_name` and `file_row`.

        If `folders` is given, read only the partitions whose values appear in its partition columns.
        """
        if folders is not None and self.layout.folders:
            return self._scan_chosen(folders, with_files=with_files)
        return self._scan([self.location] if self.location.exists() else [], with_files)

    def scan_days(
        self, day_filter: Callable[[str | None], bool], with_files: bool = False
    ) -> DataFrame:
        """Scan the days whose date string passes `day_filter`, or the whole table if not partitioned by day first."""
        if not self.layout.starts_with_day:
            return self.scan(with_files=with_files)
        return self._scan(
            [
                day_dir
                for day_dir in self.location.children()
                if day_filter(_parse_partition_value(day_dir))
            ],
            with_files,
        )

    def folder_names(
        self, rows: DataFrame | None = None, whole_days_before: date | None = None
    ) -> list[str]:
        """List the relative paths of existing partitions, optionally limited to those that `rows` map to.

        Days before `whole_days_before` are listed as their top-level directory. An unpartitioned table has the path "".
        """
        partitions = [] if self.is_empty() else [((), self.location)]
        target_prefixes = None
        if partitions and rows is not None and self.layout.folders:
            partition_keys = rows.select(*self.layout.values()).distinct().collect()
            target_prefixes = {
                tuple(key[:depth])
                for key in partition_keys
                for depth in range(1, len(key) + 1)
            }

        def expand_partition(
            partition: tuple[tuple, Location],
        ) -> list[tuple[tuple, Location]]:
            values, location = partition
            if whole_days_before and values and values[0] < str(whole_days_before):
                return [partition]
            children = [
                ((*values, _parse_partition_value(child)), child)
                for child in location.children()
            ]
            return [
                entry
                for entry in children
                if target_prefixes is None or entry[0] in target_prefixes
            ]

        for _ in self.layout.folders:
            partitions = [
                entry
                for children in parallel_map(expand_partition, partitions)
                for entry in children
            ]
        return [
            location.path[len(self.location.path) + 1 :] for _, location in partitions
        ]

    def with_folder_values(self, scanned_df: DataFrame) -> DataFrame:
        """Restore the original partition values of scanned rows by decoding the empty-string sentinel."""
        partition_cols = {
            name: F.col(name)
            for name in self.layout.folders
            if name in scanned_df.columns
        }
        decoded_cols = {
            name: F.when(value == _EMPTY_FOLDER, "").otherwise(value)
            for name, value in partition_cols.items()
        }
        return scanned_df.withColumns(decoded_cols)

    def as_stored(self, rows: DataFrame, *extra: str) -> DataFrame:
        """Align `rows` to the table schema by name, keep the `extra` columns and add the partition columns."""
        slot_cols = [FILE_SLOT] if FILE_SLOT in rows.columns else []
        return align_to_schema(rows, self.schema, *slot_cols, *extra).withColumns(
            self._folder_columns()
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        write_folders(self.as_stored(rows), self.path, self.layout.folders)
        self.create_if_absent().refresh()

    def replace_folders(
        self,
        rows: DataFrame,
        covering: DataFrame | None = None,
        sole_writer: bool = False,
    ) -> None:
        """Overwrite the partitions that `rows` map to, clear any others that `covering` maps to, and keep the rest.

        This is idempotent and safe to run concurrently on disjoint partitions.
        With `sole_writer`, an empty table gets a full overwrite to avoid swapping partitions one by one.
        If `rows` were derived from the target partitions, use the journal instead, since a failure
        during the swap would lose the source data.
        """
        if sole_writer and self.is_empty():
            self.overwrite(rows)
        else:
            covered_paths = [] if covering is None else self.folder_names(covering)
            write_folders(
                self.as_stored(rows),
                self.path,
                self.layout.folders,
                replacing=covered_paths,
            )
            self.refresh()

    def refresh(self) -> None:
        """Refresh the catalog table so that SQL queries in this session see the current files."""
        if self.catalog_name and self.spark.catalog.tableExists(self.catalog_name):
            self.spark.catalog.refreshTable(self.catalog_name)

    def _folder_columns(self) -> dict[str, Column]:
        partition_exprs = zip(self.layout.folders, self.layout.values())
        return {
            name: F.when(value == "", _EMPTY_FOLDER).otherwise(value)
            for name, value in partition_exprs
        }

    def _scan_chosen(
        self, folders: DataFrame, invert: bool = False, with_files: bool = False
    ) -> DataFrame:
        """Scan the given partitions, or all others if `invert`. Use partition pruning, or a join if there are too many."""
        partition_cols, top_level_dirs = self.layout.folders, self.location.children()
        if not top_level_dirs:
            return self._scan([], with_files)
        # A unique, null-safe partition ID that needs no escaping in SQL.
        partition_id = f"hex(to_json(array({', '.join(partition_cols)})))"
        partitions_df = folders.select(*partition_cols).distinct()
        id_rows = partitions_df.selectExpr(
            partition_cols[0], f"{partition_id} AS id"
        ).take(MAX_NAMED_FOLDERS + 1)
        exceeds_limit = len(id_rows) > MAX_NAMED_FOLDERS
        if not invert:
            partition_rows = (
                partitions_df.select(partition_cols[0]).distinct().collect()
                if exceeds_limit
                else id_rows
            )
            top_level_values = {
                "" if row[0] == _EMPTY_FOLDER else row[0] for row in partition_rows
            }
            top_level_dirs = [
                folder
                for folder in top_level_dirs
                if _parse_partition_value(folder) in top_level_values
            ]
        scanned_df = self._scan(top_level_dirs, with_files)

        if exceeds_limit:
            join_key = F.struct(*partition_cols).alias("_folder")
            join_type = "left_anti" if invert else "left_semi"
            return join_dimension(
                scanned_df.select("*", join_key),
                partitions_df.select(join_key),
                ["_folder"],
                join_type,
            ).drop("_folder")
        partition_filter = F.expr(
            f"{partition_id} IN ({', '.join(repr(row.id) for row in id_rows)})"
            if id_rows
            else "false"
        )
        return scanned_df.filter(~partition_filter if invert else partition_filter)

    def _scan(
        self, locations: Sequence[Location], with_files: bool = False
    ) -> DataFrame:
        # Declare partition columns as strings so that Spark doesn't infer date or timestamp types.
        schema = columns(self.schema, **dict.fromkeys(self.layout.folders, STRING))
        if not locations:
            file_cols = (
                {"file_name": STRING, "file_row": LongType()} if with_files else {}
            )
            return create_local_df(self.spark, [], columns(schema, **file_cols))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        scanned_df = reader.parquet(
            *[escape_glob(location.path) for location in locations]
        )
        if with_files:
            return scanned_df.select(
                "*",
                "_metadata.file_name",
                F.col("_metadata.row_index").alias("file_row"),
            )
        return scanned_df

    def _declared(self, scanned_df: DataFrame) -> DataFrame:
        return self.with_folder_values(scanned_df.select(*self.schema.names))


def _parse_partition_value(folder: Location) -> str | None:
    value = unquote(folder.name.partition("=")[2])
    return {_NULL_FOLDER: None, _EMPTY_FOLDER: ""}.get(value, value)
