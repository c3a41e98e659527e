"""Read lines from large numbers of small files on a mounted file system.

Spark's readers look up, index and plan each file on the driver, which costs more than parsing a file
of a few lines. This reader distributes only the file listing, and each task opens its own files.
"""

import math
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhour.schemas import BIGINT, STRING, columns
from tallyhour.sources.files import StoredFile, build_listing_df
from tallyhour.sources.folders import Location

GZIP_SIGNATURE = b"\x1f\x8b"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_OTHER_CODECS = (".bz2", ".deflate", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")
_DAMAGED = "damaged archive, its key in hex: "

_LISTED = columns(object_key=STRING, size_bytes=BIGINT, millis=BIGINT)

# Target input size per task, estimated cost of opening a file, and size of a task's text buffer.
_TASK_BYTES = 16 << 20
_OPEN_COST_BYTES = 1 << 10
_TEXT_BYTES = 4 << 20


def is_plain_or_gzip(key: str) -> bool:
    """Return whether `scan_small_files` supports this file extension. Other codecs are left to Spark's reader."""
    return not key.lower().endswith(_OTHER_CODECS)


def scan_small_files(
    root: Location, files: Sequence[StoredFile], extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Read each line into `value`, like Spark's text reader, along with `object_key`, `file_id` and `last_modified`.

    Files that start with the gzip signature are decompressed. A corrupt or truncated archive fails the job.
    `extra_columns` are derived from `object_key` before the lines are exploded into rows.
    """
    root_path = root.mounted_path()

    def decompress_gzip(data: bytes) -> Iterator[bytes]:
        while data:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            while not decompressor.eof:
                chunk = decompressor.decompress(data, _TEXT_BYTES)
                data = decompressor.unconsumed_tail
                if not (chunk or data or decompressor.eof):
                    raise zlib.error("the archive is cut off")
                yield chunk
            data = decompressor.unused_data

    def read_line_chunks(key: str) -> Iterator[bytes]:
        with open(f"{root_path}/{key}".encode(), "rb", buffering=0) as file:
            data, remainder, bom = file.read(), b"", _BYTE_ORDER_MARK
        try:
            for chunk in (
                decompress_gzip(data) if data.startswith(GZIP_SIGNATURE) else [data]
            ):
                lines, line_feed, remainder = (remainder + chunk).rpartition(b"\n")
                if line_feed:
                    yield lines.removeprefix(bom)
                    bom = b""
        except zlib.error as error:
            raise OSError(_DAMAGED + key.encode().hex()) from error
        if remainder := remainder.removeprefix(bom):
            yield remainder

    def with_lines(
        batch: pa.RecordBatch, row_indices: list[int], chunks: list[bytes]
    ) -> pa.RecordBatch:
        return batch.take(row_indices).append_column(
            "lines", pc.split_pattern(pa.array(chunks, pa.binary()), b"\n")
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, chunks, buffered_bytes = [], [], 0
            for row_index, key in enumerate(batch.column("object_key").to_pylist()):
                for chunk in read_line_chunks(key):
                    row_indices.append(row_index)
                    chunks.append(chunk)
                    if (buffered_bytes := buffered_bytes + len(chunk)) >= _TEXT_BYTES:
                        yield with_lines(batch, row_indices, chunks)
                        row_indices, chunks, buffered_bytes = [], [], 0
            if row_indices:
                yield with_lines(batch, row_indices, chunks)

    num_cores = root.spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        sum(file.size_bytes + _OPEN_COST_BYTES for file in files)
        / (_TASK_BYTES * num_cores)
    )
    listing = (
        build_listing_df(root.spark, files, _LISTED)
        .drop("size_bytes")
        .repartition(tasks_per_core * num_cores)
    )
    chunks_df = listing.mapInArrow(
        read_partition, "object_key string, millis long, lines array<binary>"
    )
    derived = {
        "file_id": F.xxhash64("object_key"),
        "last_modified": F.timestamp_millis("millis"),
        **extra_columns,
    }
    lines = chunks_df.withColumns(derived).select(
        "object_key", *derived, F.explode("lines").alias("value")
    )
    return lines.withColumn("value", F.col("value").cast("string"))


def get_corrupt_file_key(error: Exception) -> str | None:
    """Extract the corrupt archive's key from a `scan_small_files` failure, or return None for any other error."""
    match = re.search(f"{_DAMAGED}([0-9a-f]+)", str(error))
    return bytes.fromhex(match[1]).decode() if match else None
