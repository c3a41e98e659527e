"""Restore gzipped objects from an extract of the landing bucket, for test runs of the jobs that read files."""

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import fits_broadcast, materialize
from tallyhour.functions.text import is_full_match
from tallyhour.schemas import ORIGIN
from tallyhour.sources.files import limit_listing_parallelism
from tallyhour.sources.folders import (
    FILE_FORMAT_OPTIONS,
    Location,
    WorkFolder,
    escape_glob,
    parallel_map,
)
from tallyhour.sources.landing import FOLDER, input_prefix, with_folder_columns

_FAST_GZIP_OPTIONS = {
    "zlib.compress.level": "BEST_SPEED",
    "compression": "gzip",
    "lineSep": "\n",
}

# A name that is valid on every file system: printable ASCII without colons, excluding reserved names.
_SAFE_NAME_PATTERN = r"(?!\.\.?$|\..*\.crc$)[ -9;-~]{1,200}"


def restore_bucket(
    root: Location, objects: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Write one file for each of `objects` under a new `root`, preserving line order and modification time.

    Object stores allow keys that aren't valid paths, such as a key that is also the parent folder of other keys.
    Those objects are renamed within the same landing folder. Returns each `object_key` with its `stored_key`.
    """
    targets = materialize(_places(objects), "restored-keys")
    if fits_broadcast(file_ids := targets.select("file_id")):
        raw_lines = raw_lines.join(F.broadcast(file_ids), "file_id", "left_semi")
    num_partitions = max(
        int(root.spark.conf.get("spark.sql.shuffle.partitions")),
        root.spark.sparkContext.defaultParallelism,
    )
    copartitioned = targets.repartition(
        num_partitions, "file_id"
    ), raw_lines.repartition(num_partitions, "file_id")

    temp_dir = WorkFolder(root.parent, f"restoring-{uuid.uuid4().hex}")
    write_fn = _write_in_place if root.mounted_path() else _write_and_move
    write_fn(root, temp_dir, *copartitioned)
    temp_dir.remove()
    return targets.select("object_key", "stored_key")


def _places(objects: DataFrame) -> DataFrame:
    """Compute each object's destination `stored_key` and its modification time in `millis`."""

    def is_safe_name(name: Column) -> Column:
        return is_full_match(name, _SAFE_NAME_PATTERN)

    key = F.col("object_key")
    segments = F.split("object_key", "/")
    parent_paths = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth), "/")
    )
    folders = objects.select(F.explode(parent_paths).alias("folder")).distinct()
    joined = with_folder_columns(objects.select("file_id", key, "last_modified")).join(
        folders, key == F.col("folder"), "left"
    )

    prefix = F.when(is_safe_name(F.col(ORIGIN)), input_prefix(*map(F.col, FOLDER)))
    fallback_key = F.concat_ws("", prefix, F.lit("renamed-object-"), "file_id")
    stored_key = F.when(
        F.isnull("folder") & F.forall(segments, is_safe_name), key
    ).otherwise(fallback_key)
    millis = F.greatest(
        F.ceil(F.unix_micros("last_modified").cast("decimal(20)") / 1000), F.lit(0)
    ).cast("long")
    return joined.select(
        "file_id", key, stored_key.alias("stored_key"), millis.alias("millis")
    ).distinct()


def _write_in_place(
    root: Location, drafts: Location, places: DataFrame, raw_lines: DataFrame
) -> None:
    """Write each file atomically to a mounted file system, setting its name and modification time in the task."""
    bucket = root.mounted_path()
    temp_dir = drafts.mounted_path()

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, bytes | None]]:
        for batch in filter(len, batches):
            keys, millis, lines = batch.columns
            offsets = [0, *pc.run_end_encode(keys).run_ends.to_pylist()]
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines), pa.scalar(b"", lines.type)
            )
            yield from zip(
                keys.take(offsets[:-1]).to_pylist(),
                millis.take(offsets[:-1]).to_pylist(),
                chunks.to_pylist(),
            )

    def commit_file(temp_path: str, target: str) -> None:
        # Linux serializes cross-directory renames per file system. Hard links avoid that contention between tasks.
        try:
            os.link(temp_path, target)
        except OSError:
            # The folder is missing, an earlier attempt left the file, or hard links aren't supported.
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.replace(temp_path, target)
        else:
            os.unlink(temp_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.mkdir(task_dir := f"{temp_dir}/{uuid.uuid4().hex}")
        temp_path = f"{task_dir}/draft"
        for (key, millis), file_chunks in groupby(
            iter_chunks(batches), itemgetter(0, 1)
        ):
            with open(temp_path, "wb") as file:
                compressor = None
                for chunk in filter(None, map(itemgetter(2), file_chunks)):
                    compressor = compressor or zlib.compressobj(
                        zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS
                    )
                    file.write(compressor.compress(chunk))
                file.write(compressor.flush() if compressor else b"")
            os.utime(temp_path, ns=(millis * 1_000_000,) * 2)
            commit_file(temp_path, f"{bucket}/{key}")
        yield from ()

    line = F.concat(F.coalesce("line_text", F.lit("")), F.lit("\n")).cast("binary")
    lines = places.join(
        raw_lines.withColumn("line", line).hint("merge"), "file_id", "left"
    )
    sorted_lines = lines.sortWithinPartitions(
        "file_id", "stored_key", "line_no"
    ).select("stored_key", "millis", "line")
    sorted_lines.mapInArrow(write_partition, "stored_key string").collect()


def _write_and_move(
    root: Location, drafts: Location, places: DataFrame, raw_lines: DataFrame
) -> None:
    """Write files with Spark, then set their names and modification times from the driver.

    Tasks can only reach unmounted file systems through Spark's writer, which can't set either.
    """
    lines = raw_lines.join(places, "file_id", "left_semi")
    writer = (
        lines.sortWithinPartitions("file_id", "line_no")
        .select("file_id", "line_text")
        .write
    )
    writer.options(**FILE_FORMAT_OPTIONS | _FAST_GZIP_OPTIONS).partitionBy(
        "file_id"
    ).mode("append").text(drafts.path)
    with limit_listing_parallelism(root.spark):
        files = root.spark.read.load(
            escape_glob(drafts.path), format="binaryFile", recursiveFileLookup=True
        )
    part_files = dict(
        path.split("/")[-2:] for (path,) in files.select("path").collect()
    )

    def commit_file(row: tuple[int, str, int]) -> None:
        file_id, key, millis = row
        target, folder = root / key, f"file_id={file_id}"
        if folder in part_files:
            (drafts / f"{folder}/{part_files[folder]}").rename(target)
        else:
            target.create_text("")
        target.set_time(millis)

    targets = places.select("file_id", "stored_key", "millis").collect()
    parallel_map(
        Location.make_folder,
        [
            root / name
            for name in {row.stored_key.rpartition("/")[0] for row in targets}
        ],
    )
    parallel_map(commit_file, targets)
