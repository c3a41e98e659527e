"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory that also contains the
`labels` and `benchmark` tables. Each stage processes the full output of the previous one, and all
but the last preserve the columns of `docs`. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.llm import decontamination, mixing, quality, queries, simhash

# Config key for the token store's output directory, which must be new. Defaults to shared scratch storage.
TOKEN_STORE_SETTING = "spark.tallyhour.corpus.output"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `docs` and drop low-scoring rows. Null text is scored as an empty string."""
    return quality.drop_low_quality(
        docs, queries.train_quality_model(spark, docs, sf_dir), queries.MIN_QUALITY
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per SimHash group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    matches = decontamination.benchmark_matches(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words. Each row is emitted zero to two times."""
    packed = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return mixing.mix_sources(
        packed, queries.compute_mix_targets(queries.compute_document_sizes(docs))
    ).select("document.*")


def encode_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as compressed token ids, then read back its location and checksum."""
    return queries.write_and_digest_tokens(
        docs, path=spark.conf.get(TOKEN_STORE_SETTING, None)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_ids", encode_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
