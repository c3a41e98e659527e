"""Store a corpus as a single stream of token ids in Re-Pair compressed shards with random access.

Documents are concatenated in id order, each followed by an end-of-document token. A store is a
directory with two Parquet tables, so Spark can commit and read it on any file system:

- `shards` has one row per batch of complete documents: its `part`, the `offset` of its first token
  within the part, its `doc_ids` and `doc_lengths`, and its `grammar` (see `grammar.Grammar.to_bytes`).
- `parts` has the `start` of each part in the stream. It is written last and marks the store complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhour.execution import new_scratch_path
from tallyhour.llm.arrays import lengths_to_bounds, batch_by_size
from tallyhour.llm.grammar import Grammar, compress
from tallyhour.llm.tasks import add_library_to_worker_path
from tallyhour.llm.tokenizing import Encoder, encoder_for
from tallyhour.sources.folders import FILE_FORMAT_OPTIONS, escape_glob

SHARD_TOKENS = 1 << 19

_TEXT_BYTES_PER_BATCH = 4 << 20

_SHARD_SCHEMA = "part int, offset long, tokens long, doc_ids array<long>, doc_lengths array<long>, grammar binary"
_PART_SCHEMA = "part int, start long, tokens long"

# Each row is an entire shard, so Parquet must check the row group size after every row. Grammars don't compress further.
_SHARD_WRITE_OPTIONS = {
    **FILE_FORMAT_OPTIONS,
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_shards(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenize all texts without truncation and write a new store at `path`, by default in the shared scratch directory.

    A shard holds up to `shard_tokens` tokens, or a single longer document. A null or empty text yields
    only `eos_token_id`, and invalid UTF-8 is replaced with U+FFFD. Every row is stored: null ids sort
    first, and rows with the same integer id are ordered by text hash. Other columns are ignored, and
    empty input gives an empty store.
    """
    spark = docs.sparkSession
    add_library_to_worker_path(spark)
    store = TokenStore(spark, path or new_scratch_path(spark, "token-shards"))
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shards(
            batches, encoder_for(tokenizer_broadcast.value), eos_token_id, shard_tokens
        )

    texts_df = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    sort_keys = "id", F.xxhash64("text")
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", F.make_valid_utf8("text"))
    )
    sorted_df.mapInArrow(encode_partition, _SHARD_SCHEMA).write.options(
        **_SHARD_WRITE_OPTIONS
    ).parquet(f"{store.path}/shards")

    # There is only one row per write task, so an unpartitioned window is safe.
    parts = (
        store.read("shards", _SHARD_SCHEMA)
        .groupBy("part")
        .agg(F.sum("tokens").alias("tokens"))
    )
    start = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts.withColumn("start", start).write.options(**FILE_FORMAT_OPTIONS).parquet(
        f"{store.path}/parts"
    )
    return store


@dataclass(frozen=True)
class TokenStore:
    """Reader for a directory written by `write_token_shards`."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        """Return the shards, with `start` as the stream offset of each shard's first token."""
        # There is only one row per write task, so the table is small enough to broadcast.
        parts = F.broadcast(self.read("parts", _PART_SCHEMA).drop("tokens"))
        return (
            self.read("shards", _SHARD_SCHEMA)
            .join(parts, "part")
            .withColumn("start", F.col("start") + F.col("offset"))
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, stream offset `start`, `n_tokens`, and `ids` as little-endian 32-bit integers."""
        add_library_to_worker_path(self.spark)
        return self.shards().mapInArrow(
            _decode_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in `[start, stop)` as one (`start`, `ids`) row per overlapping shard.

        Only those shards are read, and only the grammar rules that overlap the span are expanded.
        """
        add_library_to_worker_path(self.spark)
        overlaps_span = (F.col("start") < stop) & (
            F.col("start") + F.col("tokens") > start
        )
        first_part, last_part = (
            self.read("parts", _PART_SCHEMA)
            .filter(overlaps_span)
            .agg(F.min("part"), F.max("part"))
            .first()
        )

        def decode_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                local_start = max(start - shard["start"], 0)
                local_stop = min(stop - shard["start"], shard["tokens"])
                ids = Grammar.from_bytes(shard["grammar"]).decode(
                    local_start, max(local_start, local_stop)
                )
                yield pa.record_batch(
                    {
                        "start": [shard["start"] + local_start],
                        "ids": [ids.astype(np.int64)],
                    }
                )

        overlapping_shards = self.shards().filter(
            F.col("part").between(first_part, last_part) & overlaps_span
        )
        return overlapping_shards.select("start", "tokens", "grammar").mapInArrow(
            decode_span, "start long, ids array<long>"
        )

    def read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.path}/{table}")
        )


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    eos_token_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    offset = 0
    for batch in batches:
        for chunk_slice in batch_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            ids, bounds = encoder.encode(batch["text"][chunk_slice])
            ids = np.insert(ids, bounds[1:], eos_token_id)
            lengths = np.diff(bounds) + 1
            bounds = lengths_to_bounds(lengths)
            for shard_slice in batch_by_size(lengths, shard_tokens):
                tokens = ids[bounds[shard_slice.start] : bounds[shard_slice.stop]]
                doc_ids = pa.ListArray.from_arrays(
                    [0, shard_slice.stop - shard_slice.start],
                    batch["id"][chunk_slice][shard_slice],
                )
                columns = (
                    partition_id,
                    [offset],
                    [len(tokens)],
                    doc_ids,
                    [lengths[shard_slice]],
                    [compress(tokens).to_bytes()],
                )
                yield pa.record_batch(
                    list(columns),
                    ["part", "offset", "tokens", "doc_ids", "doc_lengths", "grammar"],
                )
                offset += len(tokens)


def _decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(batches):
        ids, bounds = Grammar.from_bytes(shard["grammar"]).decode_all().astype(
            "<u4"
        ), lengths_to_bounds(shard["doc_lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": [
                    ids[start:stop].tobytes()
                    for start, stop in zip(bounds[:-1], bounds[1:])
                ],
            }
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
