"""The stage: Parquet files pending load into the warehouse, written by this job or by others."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, Row, StructField, StructType

from tallyhour.execution import create_local_df
from tallyhour.operators.staged import map_cells_to_columns, convert_to_schema
from tallyhour.schemas import BIGINT, STRING, columns
from tallyhour.sources.files import list_files, scan_files
from tallyhour.sources.folders import Location, parallel_map
from tallyhour.sources.footers import match_fields, read_footer, column_or_null

ROLLUP_FOLDER = "aggregates/rollups"
ROLLUP_FILE_PATTERN = ".*aggregates/rollups/.*[.]parquet"
EVENT_FILE_PATTERN = ".*events/raw/.*[.]parquet"

# Spark keeps uncommitted output in folders with these prefixes.
_UNCOMMITTED_PREFIXES = ("_temporary", ".spark-staging-")

_LISTING_SCHEMA = columns(file_path=STRING, checksum=STRING, size_bytes=BIGINT)
_FILE_METADATA_SCHEMA = columns(
    _LISTING_SCHEMA,
    column_names=ArrayType(STRING),
    stored_schema=STRING,
    stored_rows=BIGINT,
)


class Stage(Protocol):
    def listing(self) -> DataFrame:
        """List all files with `stage_file_id`, `file_path` and a `checksum` that changes when a file is rewritten."""

    def describe(self, files: DataFrame) -> DataFrame:
        """Return the listed files with `column_names` (null if a file can't be opened) and `stored_rows` (if known)."""

    def rows(
        self, files: DataFrame, schema: StructType, as_far_as_possible: bool = False
    ) -> DataFrame:
        """Read the files returned by `describe` into `schema`, matching columns by name.

        Each row also has `stage_file_id`, `row_no` and the `damaged` and `bad_value` indicators.
        A partially readable file fails the job unless `as_far_as_possible` enables best-effort reads.
        """


@dataclass(frozen=True)
class StageExtract:
    """The stage as two tables: file metadata and the files' rows."""

    staged_files: DataFrame
    staged_rows: DataFrame

    def listing(self) -> DataFrame:
        return self.staged_files

    def describe(self, files: DataFrame) -> DataFrame:
        return files.withColumn("stored_rows", F.lit(None).cast(BIGINT))

    def rows(
        self, files: DataFrame, schema: StructType, as_far_as_possible: bool = False
    ) -> DataFrame:
        return convert_to_schema(
            map_cells_to_columns(files, self.staged_rows, schema), schema
        )


@dataclass(frozen=True)
class ParquetStage:
    """Direct reader for the stage. Size and modification time act as the checksum, so loaded files are never reopened.

    Spark's reader requires one schema per scan, so files are grouped by the schema in their footers.
    """

    spark: SparkSession
    root: str

    def listing(self, prefixes: Sequence[str] = ("",)) -> DataFrame:
        """List the files under `prefixes`, or all files by default."""
        files = list_files(
            self._location,
            prefixes,
            lambda name: name.startswith(_UNCOMMITTED_PREFIXES),
        )
        return self._identified(
            [
                dict(zip(_LISTING_SCHEMA.names, (key, f"{size}-{mtime}", size)))
                for key, size, mtime in files
            ]
        )

    def describe(self, files: DataFrame) -> DataFrame:
        root = self._location

        def read_metadata(file: Row) -> dict:
            return file.asDict() | read_footer(root / file.file_path, file.size_bytes)

        return self._identified(
            parallel_map(read_metadata, files.select(*_LISTING_SCHEMA.names).collect()),
            _FILE_METADATA_SCHEMA,
        )

    def rows(
        self, files: DataFrame, schema: StructType, as_far_as_possible: bool = False
    ) -> DataFrame:
        keys_by_schema = defaultdict(list)
        for stored_schema, key in (
            files.filter(F.col("stored_rows") > 0)
            .select("stored_schema", "file_path")
            .collect()
        ):
            keys_by_schema[stored_schema].append(key)

        metadata_schema = columns(
            stage_file_id=BIGINT, row_no=BIGINT, damaged=BooleanType()
        )
        rows = convert_to_schema(
            create_local_df(self.spark, [], columns(metadata_schema, schema)), schema
        )
        for stored_schema, keys in keys_by_schema.items():
            fields = match_fields(
                StructType.fromJson(json.loads(stored_schema)), schema.names
            )
            rows = rows.union(
                convert_to_schema(
                    self._scan(keys, fields, schema, as_far_as_possible), schema
                )
            )
        return rows

    @cached_property
    def _location(self) -> Location:
        """The stage root, bound to a cloned session with case-sensitive column resolution."""
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        session.conf.set("spark.sql.caseSensitive", "true")
        return Location(session, self.root)

    def _identified(
        self, files: Sequence[dict], schema: StructType = _LISTING_SCHEMA
    ) -> DataFrame:
        return create_local_df(self.spark, files, schema).withColumn(
            "stage_file_id", F.xxhash64("file_path")
        )

    def _scan(
        self,
        keys: Sequence[str],
        fields: dict[str, StructField],
        schema: StructType,
        as_far_as_possible: bool,
    ) -> DataFrame:
        read_schema = StructType(
            list(fields.values()) or [StructField(schema.names[0], STRING)]
        )

        def configure_reader(reader: DataFrameReader) -> DataFrameReader:
            return (
                reader.format("parquet")
                .schema(read_schema)
                .option("ignoreCorruptFiles", as_far_as_possible)
            )

        return scan_files(
            self._location, dict.fromkeys(keys, ""), configure_reader
        ).select(
            F.xxhash64("file_key").alias("stage_file_id"),
            (F.col("file.row_index") + 1).alias("row_no"),
            # Always false, but forces validation to decode every column the load needs. Corruption shows as missing rows.
            (F.hash(*[F.isnull(name) for name in read_schema.names]) % 2 == 2).alias(
                "damaged"
            ),
            *[column_or_null(fields.get(name)).alias(name) for name in schema.names],
        )
