"""Schema discovery from Parquet footers, for files whose columns aren't known in advance."""

import string
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type

from tallyhour.schemas import BIGINT, TIMESTAMP, INT, STRING
from tallyhour.sources.folders import Location

# Most footers fit within the prefetch size. A Parquet file ends with the footer length and magic bytes.
_FOOTER_PREFETCH_BYTES = 1 << 13
_TRAILER_BYTES = 8
_PARQUET_MAGIC = b"PAR1"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def read_footer(file: Location, file_size: int) -> dict:
    """Return `column_names`, `stored_rows` and `stored_schema` (Spark JSON), or an empty dict for invalid Parquet.

    Storage access errors are propagated because they do not indicate a corrupt file.
    """
    tail = file.read_bytes(
        max(file_size - _FOOTER_PREFETCH_BYTES, 0), _FOOTER_PREFETCH_BYTES
    )
    footer_size = (
        int.from_bytes(tail[-_TRAILER_BYTES : -len(_PARQUET_MAGIC)], "little")
        + _TRAILER_BYTES
    )
    if tail.endswith(_PARQUET_MAGIC) and len(tail) < footer_size <= file_size:
        tail = file.read_bytes(file_size - footer_size, footer_size)
    try:
        footer = pq.ParquetFile(
            pa.BufferReader(_PARQUET_MAGIC + tail), coerce_int96_timestamp_unit="us"
        )
        arrow_schema = footer.schema_arrow
    except (pa.ArrowException, OSError):
        return {}
    stored_schema = _to_spark_schema_json(
        tuple(arrow_schema.names), tuple(arrow_schema.types)
    )
    return {
        "column_names": arrow_schema.names,
        "stored_schema": stored_schema,
        "stored_rows": footer.metadata.num_rows,
    }


def match_fields(
    stored_schema: StructType, names: Sequence[str]
) -> dict[str, StructField]:
    """Map each of `names` to the first field whose ASCII-lowercased name matches, omitting unmatched names."""
    fields_by_name = {
        field.name.translate(_ASCII_LOWER): field
        for field in reversed(stored_schema.fields)
    }
    return {name: fields_by_name[name] for name in names if name in fields_by_name}


def column_or_null(field: StructField | None) -> Column:
    """Return the column expression for a `stored_schema` field, or null if the field is missing from the file."""
    if field is None:
        return F.lit(None).cast(STRING)
    if field.metadata.get("nanoseconds"):
        return F.expr(
            f"timestamp_micros((`{field.name}` - pmod(`{field.name}`, 1000)) div 1000)"
        )
    return F.col(field.name)


@lru_cache
def _to_spark_schema_json(
    names: tuple[str, ...], types: tuple[pa.DataType, ...]
) -> str:
    return StructType(
        [_to_spark_field(name, arrow_type) for name, arrow_type in zip(names, types)]
    ).json()


def _to_spark_field(name: str, arrow_type: pa.DataType) -> StructField:
    """Build a Spark field, treating naive timestamps as UTC. Unsupported types map to binary and fail on read."""
    if pa.types.is_timestamp(arrow_type):
        in_nanoseconds = arrow_type.unit == "ns"
        return StructField(
            name,
            BIGINT if in_nanoseconds else TIMESTAMP,
            metadata={"nanoseconds": in_nanoseconds},
        )
    if pa.types.is_unsigned_integer(arrow_type):
        return StructField(
            name, {64: DecimalType(20), 32: BIGINT}.get(arrow_type.bit_width, INT)
        )
    try:
        return StructField(
            name, INT if pa.types.is_null(arrow_type) else from_arrow_type(arrow_type)
        )
    except PySparkTypeError:
        return StructField(name, BinaryType())
