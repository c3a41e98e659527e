"""List and read files regardless of Spark's file naming conventions.

Spark's readers skip names that start with `_` or `.` and infer the compression codec from the extension.
Affected files are read under an alias, using a Hadoop ViewFs link.
No data is copied, and the session's storage settings apply as they do to any other path.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timedelta, timezone
from functools import reduce
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhour.execution import session_settings
from tallyhour.sources.folders import (
    Location,
    parallel_map,
    load_paths,
    relative_file_path,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_HIDDEN = re.compile(r"(?s)(.*/)?([_.][^/]*|[^/]*\._COPYING_)")
_LINKS = "viewfs://links-"

# Hadoop copies the ViewFs configuration, including every link, for each file it opens.
_LINKS_PER_VIEW = 5000

_ROWS_PER_BATCH = 10_000


class StoredFile(NamedTuple):
    """File metadata: path relative to a root, size and modification time."""

    key: str
    size_bytes: int
    modified_millis: int

    @property
    def last_modified(self) -> datetime:
        return _EPOCH + timedelta(milliseconds=self.modified_millis)


def list_files(
    root: Location,
    prefixes: Sequence[str] = ("",),
    should_skip_folder: Callable[[str], bool] = lambda name: False,
) -> list[StoredFile]:
    """Recursively list files under `prefixes` in `root`, sorted by key. Non-empty prefixes need a trailing slash."""

    def list_entries(prefix: str) -> list[tuple[str, str, int | None, int | None]]:
        return [(prefix, *entry) for entry in (root / prefix).entries()]

    files = []
    while prefixes:
        entries = [
            entry
            for listing in parallel_map(list_entries, prefixes)
            for entry in listing
        ]
        files += [
            StoredFile(prefix + name, size, mtime)
            for prefix, name, size, mtime in entries
            if size is not None
        ]
        prefixes = [
            f"{prefix}{name}/"
            for prefix, name, size, _ in entries
            if size is None and not should_skip_folder(name)
        ]
    return sorted(files)


def build_listing_df(
    spark: SparkSession, rows: Iterable[Iterable], schema: StructType
) -> DataFrame:
    """Build a DataFrame with one row per file. Large listings are sent to tasks in batches, not inlined in the plan."""
    arrow_schema = to_arrow_schema(schema)
    batches = [
        pa.record_batch(list(zip(*batch)), schema=arrow_schema)
        for batch in batched(rows, _ROWS_PER_BATCH)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.localRelationThreshold": "1m"}
    ):
        return spark.createDataFrame(
            pa.Table.from_batches(batches, arrow_schema), schema
        )


def scan_files(
    root: Location,
    suffix_by_key: Mapping[str, str],
    configure_reader: Callable[[DataFrameReader], DataFrameReader],
) -> DataFrame:
    """Read the given files using `configure_reader`, adding `file_key` and Spark's `file` metadata to each row.

    `suffix_by_key` must not be empty. Each file is read as if its name had the given suffix.
    """
    spark = root.spark
    root_uri = root.uri().rstrip("/")

    def scan(
        paths: Sequence[str], key: Column, options: Mapping[str, str]
    ) -> DataFrame:
        rows = load_paths(
            spark,
            configure_reader(spark.read.options(recursiveFileLookup=True, **options)),
            paths,
        )
        return rows.select("*", key.alias("file_key"), F.col("_metadata").alias("file"))

    def scan_linked(keys: Sequence[str]) -> DataFrame:
        view_id = uuid.uuid4().hex
        mounts = {
            f"fs.viewfs.mounttable.links-{view_id}.link./{links[key]}": f"{root_uri}/{quote(key)}"
            for key in keys
        }
        linked_key = F.unhex(F.substring_index("_metadata.file_name", ".", 1)).cast(
            "string"
        )
        return scan(
            [f"{_LINKS}{view_id}/{links[key]}" for key in keys], linked_key, mounts
        )

    links = {
        key: f"{key.encode().hex()}{suffix}"
        for key, suffix in suffix_by_key.items()
        if _needs_link(key, suffix)
    }
    direct_paths = [f"{root.path}/{key}" for key in suffix_by_key if key not in links]
    with limit_listing_parallelism(spark):
        scans = (
            [scan(direct_paths, relative_file_path(root), {})] if direct_paths else []
        )
        scans += map(scan_linked, batched(links, _LINKS_PER_VIEW))
    return reduce(lambda acc, df: acc.union(df), scans)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits file listing to one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def unreadable_key(error: Exception, root: Location) -> str | None:
    """Extract the file key from a `scan_files` read failure, or return None for any other error."""
    match = re.search(
        r"\[FAILED_READ_FILE\.NO_HINT\] Encountered error while reading file (\S+)\. ",
        str(error),
    )
    if not match:
        return None
    path, root_path = (
        unquote(urlsplit(uri).path) for uri in (match[1], f"{root.uri().rstrip('/')}/")
    )
    if match[1].startswith(_LINKS):
        return bytes.fromhex(path[1:].partition(".")[0]).decode()
    return path.removeprefix(root_path) if path.startswith(root_path) else None


def _needs_link(key: str, suffix: str) -> bool:
    return not key.endswith(suffix) or bool(_HIDDEN.fullmatch(key))
