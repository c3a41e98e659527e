"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`), `labels` (`doc_id`, `quality`,
`toxic`), `benchmark` (`item_id`, `text`) and `embeddings` (`vec_id`, `embedding`). Models are
trained on a subset of the document folds, and `held_out` marks the rows reserved for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.llm import (
    decontamination,
    language,
    mixing,
    neighbours,
    pseudonyms,
    quality,
    simhash,
    toxicity,
)
from tallyhour.llm.sharding import assign_shards
from tallyhour.llm.tasks import encode_utf8
from tallyhour.llm.token_shards import write_token_shards

QUERY_ID_STEP = 50
NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
MIN_QUALITY = 0.3

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Spark redacts settings with `secret` in their name from logs. The demo secret is public and offers no protection.
PSEUDONYM_SETTING = "spark.tallyhour.pseudonym.secret"
_DEMO_SECRET = "for rehearsals only, not a secret"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is a multiple of 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings_df, k=5).search(
        embeddings_df.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, keeping identical texts adjacent."""
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (
            F.octet_length(encode_utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.xxhash64(encode_utf8("text")).alias("key"),
    )
    sharding_strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(records_df, NUM_SHARDS, "key", "size")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", sharding_strategy, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on positive and unlabelled documents."""
    docs_df = read_table(spark, data_dir, "documents")
    score = train_quality_model(spark, docs_df, data_dir).score("text")
    scored_df = docs_df.select(
        "doc_id", _is_label_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the weighted source mix, including repeated copies."""
    sizes_df = compute_document_sizes(read_table(spark, data_dir, "documents"))
    mixed_df = mixing.mix_sources(
        sizes_df, compute_mix_targets(sizes_df), keep_unused=True
    )
    sampled_words = (F.count("copy") * F.col("size")).alias("taken")
    return mixed_df.groupBy("doc_id", "size", "source_size", "target").agg(
        sampled_words, F.count("copy").alias("copies")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, along with the matching tiles."""
    docs_df = read_table(spark, data_dir, "documents")
    matches_df = decontamination.benchmark_matches(
        docs_df, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs_df, matches_df)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key in `spark.tallyhour.pseudonym.secret`."""
    key = spark.conf.get(PSEUDONYM_SETTING, _DEMO_SECRET).encode()
    pseudonymized_df = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return pseudonymized_df.withColumn("pii_count", F.size("pii_spans"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back and return each one's offset and checksum."""
    return write_and_digest_tokens(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at 0.5 (`predicted`) and its language's threshold (`flagged`)."""
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = _read_training_labels(spark, data_dir)
    scored_df = toxicity.score_documents(
        docs_df, toxicity.fit_toxicity_model(docs_df, labels_df)
    )
    classified_df = toxicity.flag_toxic(
        scored_df, toxicity.calibrate_thresholds(scored_df, labels_df)
    )
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return classified_df.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and whether it is rejected as an outlier for that language."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = language.fit_language_model(docs_df.filter(~is_held_out))
    return language.identify_languages(
        docs_df.select("doc_id", is_held_out.alias("held_out"), "text"), model
    ).drop("text")


def train_quality_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> quality.QualityModel:
    return quality.fit_quality_model(
        docs_df, _read_training_labels(spark, data_dir).filter(F.col("quality") == 1)
    )


def compute_document_sizes(docs_df: DataFrame) -> DataFrame:
    """Return each document's id, source and word count (`size`), materialized to avoid recounting."""
    return materialize(
        docs_df.select("doc_id", "source", mixing.word_count("text").alias("size")),
        "document-sizes",
    )


def compute_mix_targets(sizes_df: DataFrame) -> DataFrame:
    targets_df = mixing.compute_source_targets(
        sizes_df,
        mixing.make_cyclic_weights(SOURCE_WEIGHTS),
        "size",
        MIX_SHARE,
        MAX_EPOCHS,
    )
    return mixing.with_best_seeds(sizes_df, targets_df, "size")


def write_and_digest_tokens(
    docs_df: DataFrame, tokenizer_dir: str | None = None, path: str | None = None
) -> DataFrame:
    """Write a token store and read it back. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME
    stored_df = write_token_shards(
        docs_df, str(tokenizer_file), END_OF_DOCUMENT, path
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_label_held_out() -> Column:
    return _assign_fold(5) == 0


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_label_held_out())
