"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

The network's only input is the text, and max pooling lets a single abusive phrase determine the
score regardless of text length. Score distributions vary with the amount of labelled data in each
language, which the thresholds compensate for.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.llm.convnet import ConvNet, train_convnet, hash_word_forms
from tallyhour.llm.frames import array_literal, sample_by_hash
from tallyhour.llm.tasks import map_texts, encode_utf8
from tallyhour.operators.joins import join_dimension

DEFAULT_THRESHOLD = 0.5

_SCORE_BINS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    net: ConvNet

    def score(self, text: Column | str) -> Column:
        """Return a score in [0, 1] based only on the full text. Null scores the same as a text with no words."""
        # Safe to broadcast: the network's size depends on its architecture, not on the training data.
        net_broadcast = SparkSession.active().sparkContext.broadcast(self.net)
        return map_texts(
            lambda texts: net_broadcast.value.scores(hash_word_forms(texts)),
            text,
            "double",
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    seed: int = 0,
) -> ToxicityModel:
    """Train a classifier on the full text of the documents labelled 0 or 1 in `labels`.

    Each class is uniformly sampled to at most `max_examples` documents and `max_bytes` of text.
    Null labels and labels for unknown ids are ignored, rows are deduplicated, and an id with
    conflicting labels counts as toxic. If either class has no examples, all texts get the same score.
    """
    matched_labels = _marks(labels, id_col, label_col).join(
        docs.select(F.col(id_col).alias("id")), "id", "left_semi"
    )
    matched_labels = materialize(matched_labels, "labels")
    negatives, positives = (
        sample_by_hash(
            matched_labels.filter(F.col("label") == label), "id", max_examples, seed
        )
        for label in (0, 1)
    )
    texts_df = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    sample_df = texts_df.join(F.broadcast(negatives.union(positives)), "id").withColumn(
        "place", F.xxhash64("id", "text")
    )
    sample_df = materialize(
        sample_df.filter(F.octet_length("text") <= max_bytes).distinct(), "examples"
    )

    hash_cutoffs = [None, None]
    cumulative_bytes = [0, 0]
    for label, row_hash, size in sorted(
        sample_df.select("label", "place", F.octet_length("text")).collect()
    ):
        cumulative_bytes[label] += size
        if cumulative_bytes[label] <= max_bytes:
            hash_cutoffs[label] = row_hash

    train_df = sample_df.filter(
        F.col("place") <= array_literal(hash_cutoffs, "long")[F.col("label")]
    )
    examples = (
        train_df.select("place", "label", encode_utf8("text").alias("text"))
        .toArrow()
        .sort_by("place")
    )
    word_hashes = [hash_word_forms([text.as_py()]).values for text in examples["text"]]
    return ToxicityModel(
        train_convnet(word_hashes, examples["label"].to_numpy(), seed=seed)
    )


def score_documents(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the id, `lang` and `score` of every row, including duplicates and rows with nulls. Other columns are ignored."""
    scored_df = docs.select(
        id_col, F.col(lang_col).alias("lang"), model.score(text_col).alias("score")
    )
    return materialize(scored_df, "toxicity-scores")


def calibrate_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    min_examples: int = 20,
    id_col: str = "doc_id",
    label_col: str = "toxic",
) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each `lang`, using all labelled rows from `score_documents`.

    Ties are broken by choosing the threshold closest to the default. Null languages and languages
    with fewer than `min_examples` of either class are omitted.
    """
    labelled_df = scored_df.withColumnRenamed(id_col, "id").join(
        _marks(labels, id_col, label_col), "id"
    )
    bins = (
        labelled_df.filter(F.col("lang").isNotNull())
        .groupBy("lang", F.floor(F.col("score") * _SCORE_BINS).alias("bin"))
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("bin"))
    total_toxic = F.sum("toxic").over(lang_window)
    f1 = (
        2
        * F.sum("toxic").over(desc_window)
        / (F.sum("all").over(desc_window) + total_toxic)
    )
    # All thresholds above the next lower non-empty bin, up to this bin, give the same predictions.
    min_bin = F.lead("bin", 1, -1).over(desc_window) + 1
    max_bin = F.col("bin")
    threshold = F.least(
        F.greatest(F.lit(DEFAULT_THRESHOLD), min_bin / _SCORE_BINS),
        max_bin / _SCORE_BINS,
    )
    minority_count = F.least(total_toxic, F.sum("all").over(lang_window) - total_toxic)

    candidates = bins.select(
        "lang",
        threshold.alias("threshold"),
        f1.alias("f1"),
        minority_count.alias("fewest"),
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    best_threshold = F.max(ranking_key).threshold.alias("threshold")
    return (
        candidates.filter(F.col("fewest") >= min_examples)
        .groupBy("lang")
        .agg(best_threshold)
    )


def flag_toxic(scored_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the language's `threshold` (or the default) and a boolean `flagged` to the output of `score_documents`."""
    joined_df = join_dimension(scored_df, thresholds, ["lang"], "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return joined_df.select(
        *scored_df.columns,
        "threshold",
        (F.col("score") >= F.col("threshold")).alias("flagged"),
    )


def _marks(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    normalized_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    return (
        normalized_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
