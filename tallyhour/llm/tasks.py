"""Apply NumPy functions to a DataFrame's text column in chunks of bounded byte size."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tallyhour.llm.arrays import batch_by_size

# Intermediate arrays use tens of bytes per byte of text. At this chunk size they roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 16


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location to the Python workers' PYTHONPATH in local mode.

    On a cluster, the library must be installed on the executors or passed with `--py-files`.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        paths = [
            *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).resolve().parents[2]),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(filter(None, paths))
        )


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield chunks of about `chunk_bytes` without splitting texts. A longer text gets its own chunk."""
    for chunk_slice in batch_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes
    ):
        yield texts[chunk_slice].to_pylist()


def map_texts(
    func: Callable[[list[bytes]], object],
    text: Column | str,
    result_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF with return type `result_ddl`.

    `func` takes a list of UTF-8 texts and returns one value per text. Nulls are passed as empty bytes.
    """
    add_library_to_worker_path(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        values = [
            pa.array(func(chunk), arrow_type)
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, result_type)(encode_utf8(text))
