"""The landing bucket, where senders drop gzipped JSON lines under `some-partition/{origin}/{day}/`.

It can be read directly, or from an extract of its listing and its lines. Either way a landing
line has the `LINE_COLUMNS`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial, reduce
from itertools import batched, compress, groupby
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tallyhour.execution import (
    create_local_df,
    materialize,
    run_concurrently,
    session_settings,
    repartition_if_small,
    with_columns_evaluated_once,
)
from tallyhour.functions.times import parse_date
from tallyhour.operators.joins import join_dimension
from tallyhour.schemas import (
    BIGINT,
    BUCKET_OBJECT_SCHEMA,
    LANDING_FILE_SCHEMA,
    ORIGIN,
    RAW_LINE_SCHEMA,
    STRING,
    columns,
)
from tallyhour.sources.files import (
    StoredFile,
    list_files,
    build_listing_df,
    scan_files,
    unreadable_key,
)
from tallyhour.sources.folders import (
    Location,
    escape_glob,
    parallel_map,
    relative_file_path,
)
from tallyhour.sources.small_files import (
    GZIP_SIGNATURE,
    get_corrupt_file_key,
    is_plain_or_gzip,
    scan_small_files,
)

LANDING_PREFIX = "some-partition"

FOLDER = [ORIGIN, "folder_day"]
FILE_COLUMNS = ["file_id", "object_key", "last_modified", *FOLDER]
LINE_COLUMNS = [*FILE_COLUMNS, "line_no", "line_text"]

_LANDING_LINE = columns(LANDING_FILE_SCHEMA, RAW_LINE_SCHEMA)
_TAKEN_FILE = columns(
    object_key=STRING, size_bytes=BIGINT, millis=BIGINT, taken_for=STRING
)

# Parsing compressed data costs far more than opening a file, so files are assigned to tasks by size.
READ_SETTINGS = {
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.files.maxPartitionBytes": "32m",
}

# Between these sizes, a file is too large for one task if it exceeds twice the input size per core.
_SMALL_FILE_BYTES = 1 << 20
_LARGE_FILE_BYTES = 64 << 20

# Carriage returns aren't line separators. Truncated archives are never partially read, regardless of session config.
_LINE_FORMAT = {
    "lineSep": "\n",
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
}

# Checking a few files on the driver is faster than starting a job. Large file sets are split across concurrent jobs.
_FEW_FILES = 100
_FILES_PER_JOB = 10_000


class Folder(NamedTuple):
    origin: str
    day: date

    @property
    def prefix(self) -> str:
        return f"{LANDING_PREFIX}/{self.origin}/{self.day}/"

    @classmethod
    def of_key(cls, key: str) -> Folder | None:
        """Parse the folder from an object key, or return None if the key doesn't match the landing layout."""
        parts = re.match(f"{LANDING_PREFIX}/([^/]+)/([^/]+)/", key)
        day = parts and _parse_iso_date(parts[2])
        return cls(parts[1], day) if day else None


def file_row(file: StoredFile, origin: str | None = None) -> dict:
    """Build a `LANDING_FILE_SCHEMA` row without the id. `folder_day` is set only for files in a folder of `origin`."""
    folder = Folder.of_key(file.key)
    day = str(folder.day) if folder and folder.origin == origin else None
    return dict(
        zip(
            LANDING_FILE_SCHEMA.names[1:],
            (file.key, file.size_bytes, file.last_modified, origin, day),
        )
    )


def build_file_df(
    spark: SparkSession, by_origin: Iterable[tuple[str, Sequence[StoredFile]]]
) -> DataFrame:
    """Build a DataFrame of the `file_row` for each file and its origin, deriving the columns on the executors."""
    listing = build_listing_df(
        spark,
        ((*file, origin) for origin, files in by_origin for file in files),
        _TAKEN_FILE,
    )
    origin = F.col("taken_for")
    derived = (
        F.timestamp_millis("millis"),
        origin,
        F.when(F.col(ORIGIN) == origin, F.col("folder_day")),
    )
    return (
        with_folder_columns(listing)
        .select("object_key", "size_bytes", *derived)
        .toDF(*LANDING_FILE_SCHEMA.names[1:])
    )


def input_prefix(origin: Column, day: Column) -> Column:
    return F.concat(F.lit(f"{LANDING_PREFIX}/"), origin, F.lit("/"), day, F.lit("/"))


def with_folder_columns(objects: DataFrame) -> DataFrame:
    """Add `event_origin` and `folder_day` from `object_key`; both are null unless it matches the landing layout."""
    parts = _folder_columns()
    is_valid_date = parse_date(parts["folder_day"]).isNotNull()
    matches_layout = (
        F.col("object_key").rlike(f"^{LANDING_PREFIX}/[^/]+/[^/]+/") & is_valid_date
    )
    return with_columns_evaluated_once(
        objects, **{name: F.when(matches_layout, part) for name, part in parts.items()}
    )


def _folder_columns() -> dict[str, Column]:
    """Extract the origin and day, the second and third path segments of `object_key`."""
    prefixes = [F.substring_index("object_key", "/", depth) for depth in (2, 3)]
    return {
        name: F.substring_index(prefix, "/", -1)
        for name, prefix in zip(FOLDER, prefixes)
    }


def collect_folders(rows: DataFrame) -> list[Folder]:
    """Collect the distinct folders in `rows`. The result is bounded by the number of days and configured origins."""
    return sorted(
        Folder(origin, date.fromisoformat(day))
        for origin, day in rows.select(*FOLDER).distinct().collect()
    )


class Landing(Protocol):
    def files(self) -> DataFrame:
        """Return the landing files: objects in the folder of a configured origin and a valid date."""

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Return the lines of `files`, or of all landing files by default."""


@dataclass(frozen=True)
class LandingExtract:
    """The bucket as three tables: its listing, the lines of its objects and the configured origins."""

    objects: DataFrame
    raw_lines: DataFrame
    origins: DataFrame

    def files(self) -> DataFrame:
        return with_folder_columns(self.objects).join(self.origins, ORIGIN, "left_semi")

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        files = (self.files() if files is None else files).select(*FILE_COLUMNS)
        return join_dimension(
            repartition_if_small(self.raw_lines), files, ["file_id"]
        ).select(*LINE_COLUMNS)


@dataclass(frozen=True)
class LandingBucket:
    """Direct reader for the bucket, optionally limited to the folders from `first_day` through `last_day`.

    Every file is read regardless of its name, and decompressed if it starts with the gzip signature.
    A file's id is a hash of its key. Only `as_extract` assigns line numbers.
    """

    spark: SparkSession
    root: str
    origins: Sequence[str]
    first_day: date = date.min
    last_day: date = date.max

    @cached_property
    def _location(self) -> Location:
        return Location(self.spark, self.root)

    def folders(self) -> list[Folder]:
        """Return the existing folders, using one listing per origin."""
        prefix = self._location / LANDING_PREFIX
        found = [
            (origin, _parse_iso_date(child.name))
            for origin in self.origins
            for child in (prefix / origin).children()
        ]
        return sorted(
            Folder(origin, day)
            for origin, day in found
            if day and self.first_day <= day <= self.last_day
        )

    def list_folders(
        self, folders: Sequence[Folder], as_of: datetime | None = None
    ) -> dict[Folder, list[StoredFile]]:
        """Recursively list the files in each of `folders`, excluding those modified after `as_of` if given."""
        files_by_folder = {folder: [] for folder in folders}
        all_files = list_files(
            self._location, [folder.prefix for folder in files_by_folder]
        )
        for parent, files in groupby(
            all_files, lambda file: file.key.rpartition("/")[0]
        ):
            eligible_files = (
                file for file in files if as_of is None or file.last_modified <= as_of
            )
            files_by_folder[Folder.of_key(f"{parent}/")].extend(eligible_files)
        return files_by_folder

    def look_up(self, keys: Sequence[str]) -> list[StoredFile]:
        """Return the file metadata for each distinct key. Raise if a key doesn't refer to a file in the bucket."""
        if invalid_keys := [
            key for key in keys if {"", ".", ".."} & set(key.split("/"))
        ]:
            raise ValueError(f"{invalid_keys} are not keys of objects")
        return parallel_map(
            lambda key: StoredFile(key, *(self._location / key).size_and_time()),
            sorted(set(keys)),
        )

    def read(self, files: Sequence[StoredFile]) -> DataFrame:
        """Read the lines of only the given files."""
        total_bytes = sum(file.size_bytes for file in files)
        if not total_bytes:
            return create_local_df(self.spark, [], _LANDING_LINE).select(*LINE_COLUMNS)
        bytes_per_core = total_bytes // self.spark.sparkContext.defaultParallelism
        threshold_bytes = min(
            max(2 * bytes_per_core, _SMALL_FILE_BYTES), _LARGE_FILE_BYTES
        )
        small_files = [
            file
            for file in files
            if 0 < file.size_bytes <= min(threshold_bytes, _SMALL_FILE_BYTES)
        ]
        small_files, dfs = [
            file for file in small_files if is_plain_or_gzip(file.key)
        ], []
        if len(small_files) > _FEW_FILES and self._location.mounted_path():
            dfs.append(
                _select_line_columns(
                    scan_small_files(self._location, small_files, _folder_columns())
                )
            )
            files = sorted(set(files).difference(small_files))
        if max_bytes := max((file.size_bytes for file in files), default=0):
            scan = self._scan_text(files).withColumns(_folder_columns())
            dfs.append(
                self._shared_out(scan, threshold_bytes)
                if max_bytes > threshold_bytes
                else _select_line_columns(scan)
            )
        # Tasks start in union order. Put large files first so they don't become stragglers.
        return reduce(lambda acc, df: acc.union(df), reversed(dfs))

    def unreadable_key(self, error: Exception) -> str | None:
        """Return the key of the unreadable file (e.g. a truncated archive) that failed a job using `read`, if any."""
        return unreadable_key(error, self._location) or get_corrupt_file_key(error)

    def stream(self, files_per_batch: int = 10_000) -> DataFrame:
        """Stream the lines of existing and newly arriving files.

        This uses Spark's file source, which relies on file names: it infers compression from the
        extension and skips names that start with `_` or `.`.
        """
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # A late-arriving file can have an old modification time and must not be skipped because of it.
        reader = reader.option("maxFileAge", "36500d")
        scan = reader.options(**_LINE_FORMAT).text(
            escape_glob((self._location / LANDING_PREFIX).path)
        )
        scan = scan.withColumns(
            {"file_key": relative_file_path(self._location), "file": F.col("_metadata")}
        )
        objects = with_folder_columns(_with_file_columns(scan))
        return self._shared_out(
            objects.filter(F.col(ORIGIN).isin(*self.origins)), _LARGE_FILE_BYTES
        )

    def files(self) -> DataFrame:
        return self._listing(self._landing_files()).withColumns(_folder_columns())

    def objects(self) -> DataFrame:
        """List every object in the bucket, including those outside the landing folders."""
        return self._listing(list_files(self._location))

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        if files is None:
            return self.read(self._landing_files())
        file_rows = files.select(
            "object_key", "size_bytes", F.unix_millis("last_modified")
        ).collect()
        return self.read([StoredFile(*row) for row in file_rows])

    def as_extract(self, numbered: bool = False) -> LandingExtract:
        """Return the landing files as an extract for reports. `numbered` adds line numbers via a scratch table."""
        origins = create_local_df(
            self.spark,
            [{ORIGIN: origin} for origin in self.origins],
            columns(event_origin=STRING),
        )
        lines = (
            self._numbered_lines()
            if numbered
            else self.lines().select(*RAW_LINE_SCHEMA.names)
        )
        return LandingExtract(
            self.files().select(*BUCKET_OBJECT_SCHEMA.names), lines, origins
        )

    def _landing_files(self) -> list[StoredFile]:
        return list_files(self._location, [folder.prefix for folder in self.folders()])

    def _listing(self, files: Sequence[StoredFile]) -> DataFrame:
        listing = create_local_df(
            self.spark, [file_row(file) for file in files], BUCKET_OBJECT_SCHEMA
        )
        return listing.withColumn("file_id", F.xxhash64("object_key"))

    def _scan_text(self, files: Sequence[StoredFile]) -> DataFrame:
        files = [file for file in files if file.size_bytes]
        extensions = {
            file.key: ".gz" if file.key.endswith(".gz") else "" for file in files
        }
        extensions |= {
            key: ".txt" if key.endswith(".gz") else ".gz"
            for key in self._misnamed(files)
        }
        scan = scan_files(
            self._location,
            extensions,
            lambda reader: reader.format("text").options(**_LINE_FORMAT),
        )
        return _with_file_columns(scan)

    def _misnamed(self, files: Sequence[StoredFile]) -> list[str]:
        """Return the keys of files that have the gzip signature but no `.gz` extension, or vice versa.

        Executors check small files. They can only fetch whole files, so large files' headers are read on the driver.
        """

        def is_misnamed(key: str) -> bool:
            is_gzip = (self._location / key).read_bytes(
                0, len(GZIP_SIGNATURE)
            ) == GZIP_SIGNATURE
            return is_gzip != key.endswith(".gz")

        def configure_reader(reader: DataFrameReader) -> DataFrameReader:
            # Ignore corrupt files here; the text scan will fail on them later.
            return reader.format("binaryFile").option("ignoreCorruptFiles", True)

        def check_headers(keys: Sequence[str]) -> None:
            scan = scan_files(self._location, dict.fromkeys(keys, ""), configure_reader)
            is_gzip = F.substring("content", 1, len(GZIP_SIGNATURE)) == F.lit(
                GZIP_SIGNATURE
            )
            mismatches = (
                scan.filter(is_gzip != F.col("file_key").endswith(".gz"))
                .select("file_key")
                .collect()
            )
            misnamed_keys.extend([key for (key,) in mismatches])

        threshold_bytes = _SMALL_FILE_BYTES if len(files) > _FEW_FILES else 0
        executor_keys = [
            file.key for file in files if file.size_bytes <= threshold_bytes
        ]
        driver_keys = [file.key for file in files if file.size_bytes > threshold_bytes]
        misnamed_keys = list(
            compress(driver_keys, parallel_map(is_misnamed, driver_keys))
        )
        with session_settings(self.spark, READ_SETTINGS):
            run_concurrently(
                self.spark,
                [
                    partial(check_headers, keys)
                    for keys in batched(executor_keys, _FILES_PER_JOB)
                ],
            )
        return misnamed_keys

    def _numbered_lines(self) -> DataFrame:
        """Number lines by position in their block plus the lines in earlier blocks. Each block is read in order."""
        files = self._landing_files()
        if not any(file.size_bytes for file in files):
            return create_local_df(self.spark, [], RAW_LINE_SCHEMA)
        scan = self._scan_text(files).withColumn(
            "block", F.col("file.file_block_start")
        )
        block_key = ["file_id", "block"]
        position = F.monotonically_increasing_id().alias("place")
        lines = materialize(scan.select(*block_key, position, "value"), "landing-lines")

        blocks = lines.groupBy(*block_key).agg(
            F.count("*").alias("lines"), F.max("place").alias("last_place")
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy("file_id").orderBy("block")
        )
        offsets = blocks.select(
            *block_key, (last_line_no - F.col("last_place")).alias("shift")
        )
        numbered = join_dimension(lines, offsets, block_key).select(
            "file_id", F.col("place") + F.col("shift"), "value"
        )
        return numbered.toDF(*RAW_LINE_SCHEMA.names)

    def _shared_out(self, scan: DataFrame, threshold_bytes: int) -> DataFrame:
        """Repartition the lines of large files for parallel parsing, since gzip files aren't splittable."""
        is_large = F.col("size_bytes") > threshold_bytes
        repartitioned = _select_line_columns(scan.filter(is_large)).repartition(
            self.spark.sparkContext.defaultParallelism
        )
        return _select_line_columns(scan.filter(~is_large)).union(repartitioned)


def _select_line_columns(scan: DataFrame) -> DataFrame:
    return scan.select(
        *FILE_COLUMNS,
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line_text"),
    )


def _with_file_columns(scan: DataFrame) -> DataFrame:
    mapping = {
        "object_key": "file_key",
        "size_bytes": "file.file_size",
        "last_modified": "file.file_modification_time",
    }
    with_metadata = scan.withColumns(
        {name: F.col(source) for name, source in mapping.items()}
    )
    return with_metadata.withColumn("file_id", F.xxhash64("object_key"))


def _parse_iso_date(name: str) -> date | None:
    try:
        day = date.fromisoformat(name)
    except ValueError:
        return None
    return day if day.isoformat() == name else None
