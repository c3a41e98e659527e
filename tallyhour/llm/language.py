"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1999).

Spark counts the character 4-grams of all labelled texts and derives the continuation counts of the
lower orders. Each language's model is a set of sorted hash arrays. A text is assigned the language
with the lowest per-character cross-entropy, and is rejected if that value exceeds the cross-entropy
of nearly all texts in that language. A model too large for one broadcast stays in shared storage,
and each text's score (negative log-likelihood in bits) is summed across the model's shards.

Texts are lowercased, and each run of characters other than letters and marks collapses to one space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhour.execution import materialize, with_columns_evaluated_once
from tallyhour.llm.arrays import lengths_to_bounds, mix
from tallyhour.llm.characters import (
    RaggedArray,
    build_character_table,
    decode_code_points,
    to_lower_code_point,
)
from tallyhour.llm.frames import array_literal, get_unique_column_name, with_row_index
from tallyhour.llm.tasks import (
    map_texts,
    add_library_to_worker_path,
    iter_text_chunks,
    encode_utf8,
)
from tallyhour.operators.joins import join_dimension

UNDETERMINED = "und"

# N-grams pack 16-bit character symbols into a long, last symbol in the low bits. Texts are left-padded with 0.
NGRAM_ORDER = 4
_SYMBOL_BITS = 16
_SPACE = ord(" ")

# Letters that do not fit in 16 bits share symbols in the Unicode surrogate range.
_SHARED_SYMBOLS = range(0xD800, 0xE000)

# One fold is held out from the model used to calibrate the rejection thresholds.
_CALIBRATION_FOLDS = 8
_MIN_CALIBRATION_TEXTS = 5

_CHUNK_BYTES = 1 << 20
_COUNTS_PER_TASK = 1_000_000

# Multiples of this step sum without rounding error, so scores do not depend on shard boundaries.
_BIT_STEP = 2.0**-20

_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, length long, rejected boolean"


class _NgramLookup(NamedTuple):
    """A lookup table keyed by sorted n-gram hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> _NgramLookup:
        hashes = mix(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class _NgramLevel(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights for one model order."""

    shares: _NgramLookup
    backoffs: _NgramLookup

    @classmethod
    def of(cls, ngrams: np.ndarray, probs: np.ndarray) -> _NgramLevel:
        contexts, inverse = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
        return cls(
            _NgramLookup.of(ngrams, probs),
            _NgramLookup.of(contexts, 1 - np.bincount(inverse, probs)),
        )


class RejectionThreshold(NamedTuple):
    """A text of n characters is rejected above `usual + slack / sqrt(n)` bits per character."""

    usual: float
    slack: float


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models, with rejection thresholds for languages that had enough calibration texts."""

    levels: Mapping[str, Sequence[_NgramLevel]]
    limits: Mapping[str, RejectionThreshold]

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the probability of each 4-gram's last character given the previous three."""
        lookup_keys = []
        for order in range(1, NGRAM_ORDER + 1):
            suffixes, inverse = np.unique(
                ngrams & np.uint64((1 << order * _SYMBOL_BITS) - 1), return_inverse=True
            )
            lookup_keys.append((mix(suffixes), mix(suffixes >> _SYMBOL_BITS), inverse))
        for levels in self.levels.values():
            probs = np.full(len(ngrams), 1 / (1 << _SYMBOL_BITS))
            for level, (suffixes, contexts, inverse) in zip(levels, lookup_keys):
                probs = (
                    level.shares.get(suffixes, 0)[inverse]
                    + level.backoffs.get(contexts, 1)[inverse] * probs
                )
            yield probs

    def costs(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        return (-np.log2(probs) for probs in self.probabilities(ngrams))

    def identify(self, texts: list[bytes]) -> list[tuple]:
        """Return `(language, probability, cross_entropy, length, rejected)` for each text."""
        characters = decode_code_points(texts)
        ngrams, bounds = _extract_ngrams(characters)
        lengths = np.diff(bounds)
        results = [
            (UNDETERMINED, 0.0, None, length, True) for length in lengths.tolist()
        ]
        if not self.levels:
            return results

        bits = _sum_bits_per_text(ngrams, bounds, self.costs)
        best_indices = bits.argmin(axis=0)
        entropies = bits.min(axis=0) / lengths
        posteriors = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)

        languages = list(self.levels)
        for index in np.flatnonzero(_has_letter(characters)):
            language, entropy, length = (
                languages[best_indices[index]],
                float(entropies[index]),
                int(lengths[index]),
            )
            threshold = self.limits.get(language)
            rejected = (
                threshold is not None
                and entropy > threshold.usual + threshold.slack / length**0.5
            )
            results[index] = (
                language,
                float(posteriors[index]),
                entropy,
                length,
                rejected,
            )
        return results


@dataclass(frozen=True)
class _ModelShard:
    """A subset of a `ShardedLanguageModel`'s terms, keyed by language and then by `(order, of_context)`."""

    terms: Mapping[str, Mapping[tuple[int, int], _NgramLookup]]

    @classmethod
    def of(cls, table: pa.Table) -> _ModelShard:
        terms = {}
        for language, rows in _split_by_language(table):
            order, is_context, ngrams, bits = (
                rows[name].to_numpy()
                for name in ("order", "of_context", "gram", "bits")
            )
            masks = {
                (n, flag): (order == n) & (is_context == flag)
                for n in range(1, NGRAM_ORDER + 1)
                for flag in (0, 1)
            }
            terms[language] = {
                key: _NgramLookup.of(ngrams[mask], bits[mask])
                for key, mask in masks.items()
                if mask.any()
            }
        return cls(terms)

    def costs(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language in this shard, the partial cost in bits of each 4-gram's last character."""
        lookup_keys = {}
        for order, is_context in set().union(*self.terms.values()):
            suffixes = ngrams & np.uint64((1 << order * _SYMBOL_BITS) - 1)
            hashes = mix(suffixes >> _SYMBOL_BITS if is_context else suffixes)
            lookup_keys[order, is_context] = np.unique(hashes, return_inverse=True)
        for terms in self.terms.values():
            cost = np.zeros(len(ngrams))
            for term_type, lookup in terms.items():
                hashes, inverse = lookup_keys[term_type]
                cost += lookup.get(hashes, 0)[inverse]
            yield cost

    def measure(self, texts: list[bytes]) -> list[tuple | None]:
        """Return each text's length and partial cost in bits per language, or None if it has no letters."""
        characters = decode_code_points(texts)
        ngrams, bounds = _extract_ngrams(characters)
        scores = zip(
            np.diff(bounds).tolist(),
            _sum_bits_per_text(ngrams, bounds, self.costs).T.tolist(),
        )
        return [
            score if has_letter else None
            for score, has_letter in zip(scores, _has_letter(characters))
        ]


@dataclass(frozen=True)
class ShardedLanguageModel:
    """Per-language character models kept as a table in shared storage and loaded `shard_size` rows at a time.

    A character's cost in bits is a sum of `terms`: one per known n-gram ending with it and one per known
    preceding context. The table can therefore be split at any row and its shards applied sequentially.
    """

    terms: DataFrame
    shard_size: int
    limits: Mapping[str, RejectionThreshold]

    def shards(self) -> Iterator[_ModelShard]:
        for start in range(0, self.terms.count(), self.shard_size):
            yield _ModelShard.of(
                self.terms.filter(
                    F.col("place").between(start, start + self.shard_size - 1)
                ).toArrow()
            )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    discount: float = 0.75,
    false_rejection_rate: float = 0.005,
    max_ngrams: int = 4_000_000,
) -> LanguageModel | ShardedLanguageModel:
    """Fit a language model on the full text of every row with a non-null language.

    Thresholds are calibrated to reject about `false_rejection_rate` of a language's unseen texts.
    No n-grams are pruned. `max_ngrams` only limits how many are broadcast at a time, at up to 24
    bytes each. Larger models are sharded, and each shard requires one pass over the texts.

    Null texts and texts without letters are ignored, and duplicate rows are counted each time.
    Empty input produces a model with no languages.
    """
    if not 0 < discount < 1:
        raise ValueError("the discount must lie between 0 and 1")
    if max_ngrams < 1:
        raise ValueError("max_ngrams must be positive")
    add_library_to_worker_path(docs.sparkSession)
    # Split by text hash so that duplicates cannot leak between the training and holdout sets.
    is_holdout = F.pmod(F.xxhash64(text_col), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.filter(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"),
        is_holdout.alias("set_aside"),
        F.col(text_col).alias("text"),
    )
    partial_counts = (
        labelled.filter(F.col("text").rlike(r"\p{L}"))
        .withColumn("text", encode_utf8("text"))
        .mapInArrow(
            _count_ngrams, "lang string, set_aside boolean, gram long, count long"
        )
    )
    counts = partial_counts.groupBy("lang", "set_aside", "gram").agg(
        F.sum("count").alias("count")
    )
    counts = materialize(counts, "character-counts")

    calibration_model = _build_smoothed_model(
        counts.filter(~F.col("set_aside")), discount, max_ngrams
    )
    thresholds = _calibrate_rejection_thresholds(
        labelled.filter("set_aside"), calibration_model, false_rejection_rate
    )
    return replace(
        _build_smoothed_model(counts, discount, max_ngrams), limits=thresholds
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel | ShardedLanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, its `cross_entropy` in bits per character, and `rejected`.

    `lang_pred` is the most likely language, even for a rejected text, with ties broken alphabetically.
    Null texts and texts without letters are labelled `und` and rejected, with score 0 and null
    cross-entropy. The same applies to every text if the model has no languages. Returns one row per
    input row. Existing columns with these four names are replaced; all others are preserved.
    """
    output_col = get_unique_column_name(docs, "identified")
    prediction_cols = {
        name: F.col(output_col)[name]
        for name in ("lang_pred", "score", "cross_entropy", "rejected")
    }
    return (
        _with_predictions(docs, model, text_col, output_col)
        .withColumns(prediction_cols)
        .drop(output_col)
    )


def _with_predictions(
    docs: DataFrame,
    model: LanguageModel | ShardedLanguageModel,
    text_col: str,
    output_col: str,
) -> DataFrame:
    """Add a struct column `output_col` with the fields returned by `LanguageModel.identify`."""
    if isinstance(model, LanguageModel):
        model_bc = docs.sparkSession.sparkContext.broadcast(model)
        prediction = map_texts(
            lambda texts: model_bc.value.identify(texts),
            text_col,
            _PREDICTION_SCHEMA,
            _CHUNK_BYTES,
        )
        return with_columns_evaluated_once(docs, **{output_col: prediction})

    join_key = get_unique_column_name(docs, "digest")
    digest = F.unhex(F.sha2(encode_utf8(text_col), 256))
    texts = docs.select(digest.alias("digest"), F.col(text_col).alias("text"))
    partial_scores = reduce(
        lambda a, b: a.union(b),
        (_score_shard(texts, shard) for shard in model.shards()),
    )
    predictions = _predict_from_partial_scores(partial_scores, model.limits).toDF(
        join_key, output_col
    )
    undetermined = F.struct(*map(F.lit, (UNDETERMINED, 0.0, None, None, True))).cast(
        f"struct<{_PREDICTION_SCHEMA}>"
    )
    joined = join_dimension(
        docs.withColumn(join_key, digest), predictions, [join_key], "left"
    )
    return joined.withColumn(output_col, F.coalesce(output_col, undetermined)).drop(
        join_key
    )


def _score_shard(texts: DataFrame, shard: _ModelShard) -> DataFrame:
    """Compute a shard's `bits` per distinct text and language, materialized so its broadcast can be released."""
    shard_bc = texts.sparkSession.sparkContext.broadcast(shard)
    score = map_texts(
        lambda batch: shard_bc.value.measure(batch),
        "text",
        "length long, bits array<double>",
        _CHUNK_BYTES,
    )
    scored = with_columns_evaluated_once(texts, found=score).select("digest", "found.*")
    materialized = materialize(scored.dropDuplicates(["digest"]), "partial-bits")
    shard_bc.destroy()
    bits_by_language = F.map_from_arrays(array_literal(shard.terms, "string"), "bits")
    return materialized.select(
        "digest", "length", F.explode(bits_by_language).alias("lang", "bits")
    )


def _predict_from_partial_scores(
    partial_scores: DataFrame, thresholds: Mapping[str, RejectionThreshold]
) -> DataFrame:
    """Aggregate all `_score_shard` results into each text's digest and prediction, as in `LanguageModel.identify`."""
    totals = partial_scores.groupBy("digest", "length", "lang").agg(
        F.sum("bits").alias("bits")
    )
    texts = totals.groupBy("digest", "length").agg(
        F.sort_array(F.collect_list(F.struct("bits", "lang"))).alias("all")
    )
    best = F.col("all")[0]
    normalizer = F.aggregate(
        "all", F.lit(0.0), lambda acc, x: acc + F.pow(2.0, best["bits"] - x["bits"])
    )
    entropy = best["bits"] / F.col("length")
    threshold_map = F.map_from_arrays(
        array_literal(thresholds, "string"),
        array_literal(thresholds.values(), "array<double>"),
    )
    threshold = F.try_element_at(threshold_map, best["lang"])
    rejected = F.coalesce(
        entropy > threshold[0] + threshold[1] / F.sqrt("length"), F.lit(False)
    )
    prediction = F.struct(best["lang"], 1 / normalizer, entropy, "length", rejected)
    return texts.select("digest", prediction.cast(f"struct<{_PREDICTION_SCHEMA}>"))


def _sum_bits_per_text(
    ngrams: np.ndarray, bounds: np.ndarray, cost_fn: Callable
) -> np.ndarray:
    """Sum the 4-gram costs per language and text, looking up each distinct 4-gram only once."""
    encoded = pc.dictionary_encode(pa.array(ngrams))
    inverse = encoded.indices.to_numpy().astype(np.intp)
    return np.array(
        [
            np.add.reduceat(cost.take(inverse), bounds[:-1])
            for cost in cost_fn(encoded.dictionary.to_numpy())
        ]
    )


def _has_letter(characters: RaggedArray) -> np.ndarray:
    return np.logical_or.reduceat(
        _get_letter_table().take(characters.values), characters.bounds[:-1]
    )


def _extract_ngrams(characters: RaggedArray) -> RaggedArray:
    """Return the 4-gram ending at each symbol of each text. Every text ends with one space."""
    symbols = _get_symbol_table().take(characters.values)
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[characters.bounds[1:] - 1] |= ~np.logical_or.reduceat(
        keep_mask, characters.bounds[:-1]
    )
    bounds = lengths_to_bounds(
        np.add.reduceat(keep_mask, characters.bounds[:-1], dtype=np.int64)
    )

    ngrams = symbols[keep_mask].astype(np.uint64)
    for width in (1, 2):
        prefixes = ngrams[:-width] << width * _SYMBOL_BITS
        for offset in range(1, width + 1):
            # Prevent n-grams from crossing text boundaries.
            ends = bounds[1:-1] - offset
            prefixes[ends[(ends >= 0) & (ends < len(prefixes))]] = 0
        ngrams[width:] |= prefixes
    return RaggedArray(ngrams, bounds)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's 4-grams, pre-aggregating them in a bounded buffer before the shuffle."""
    pending, pending_rows = [], 0
    for batch in batches:
        for group in (
            pa.table(batch)
            .group_by(["lang", "set_aside"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            group_mask = pc.and_(
                *[pc.equal(batch[name], value) for name, value in group.items()]
            )
            for texts in iter_text_chunks(
                batch["text"].filter(group_mask), _CHUNK_BYTES
            ):
                ngrams, counts = pc.value_counts(
                    pa.array(
                        _extract_ngrams(decode_code_points(texts)).values.view(np.int64)
                    )
                ).flatten()
                labels = {
                    name: pa.repeat(value, len(ngrams)) for name, value in group.items()
                }
                pending.append(pa.table({**labels, "gram": ngrams, "count": counts}))
                pending_rows += len(ngrams)
                if pending_rows > _COUNTS_PER_TASK:
                    yield from _merge_counts(pending)
                    pending, pending_rows = [], 0
    if pending:
        yield from _merge_counts(pending)


def _merge_counts(counts: Sequence[pa.Table]) -> list[pa.RecordBatch]:
    keys = ["lang", "set_aside", "gram"]
    totals = (
        pa.concat_tables(counts)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return (
        totals.select([*keys, "count_sum"])
        .rename_columns([*keys, "count"])
        .to_batches()
    )


def _build_smoothed_model(
    counts: DataFrame, discount: float, max_ngrams: int
) -> LanguageModel | ShardedLanguageModel:
    """Build a Kneser-Ney model using raw counts for the highest order and continuation counts for lower orders."""
    orders = [
        counts.groupBy("lang", F.lit(NGRAM_ORDER).alias("order"), "gram").agg(
            F.sum("count").alias("count")
        )
    ]
    for order in range(NGRAM_ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << order * _SYMBOL_BITS) - 1)
        orders.append(
            orders[-1]
            .groupBy("lang", F.lit(order).alias("order"), suffix.alias("gram"))
            .count()
        )

    # Window partitions are bounded: each context has at most one row per symbol.
    window = Window.partitionBy(
        "lang", "order", F.shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    total = F.sum("count").over(window)
    weights = {
        "share": (F.col("count") - discount) / total,
        "backoff": discount * F.count("*").over(window) / total,
    }
    entries = reduce(lambda a, b: a.union(b), orders).withColumns(weights).drop("count")
    entries = materialize(entries, "character-model")
    if entries.count() > max_ngrams:
        return ShardedLanguageModel(_build_interpolation_terms(entries), max_ngrams, {})

    models = {}
    for language, rows in _split_by_language(entries.drop("backoff").toArrow()):
        order, ngrams, probs = (
            rows["order"].to_numpy(),
            rows["gram"].to_numpy().view(np.uint64),
            rows["share"].to_numpy(),
        )
        models[language] = [
            _NgramLevel.of(ngrams[order == n], probs[order == n])
            for n in range(1, NGRAM_ORDER + 1)
        ]
    return LanguageModel(models, {})


def _split_by_language(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    table = table.sort_by([(name, "ascending") for name in ("lang", "order", "gram")])
    start = 0
    for language, size in zip(*pc.value_counts(table["lang"]).flatten()):
        yield language.as_py(), table.slice(start, size.as_py())
        start += size.as_py()


def _build_interpolation_terms(entries: DataFrame) -> DataFrame:
    """Decompose the interpolation into additive `bits` terms, indexed by `place` with each language contiguous.

    `share + backoff * lower` factors into `lower`, `backoff` (which depends only on the context) and
    `1 + share / (backoff * lower)` (which is 1 for an unseen n-gram).
    """
    backoff_prob = F.col("backoff") * F.col("lower")
    orders = [
        entries.filter(F.col("order") == 1).withColumn(
            "lower", F.lit(1 / (1 << _SYMBOL_BITS))
        )
    ]
    for order in range(2, NGRAM_ORDER + 1):
        lower_order = orders[-1].select(
            "lang",
            F.col("gram").alias("ending"),
            (F.col("share") + backoff_prob).alias("lower"),
        )
        suffix = F.col("gram").bitwiseAND((1 << (order - 1) * _SYMBOL_BITS) - 1)
        # Join skew is bounded: each suffix has at most one row per symbol.
        current_order = entries.filter(F.col("order") == order).withColumn(
            "ending", suffix
        )
        orders.append(
            current_order.join(lower_order, ["lang", "ending"]).drop("ending")
        )

    ngram_terms = reduce(lambda a, b: a.unionByName(b), orders).select(
        "lang",
        "order",
        F.lit(False),
        "gram",
        -F.log2(1 + F.col("share") / backoff_prob),
    )
    # The empty context applies to every character, so its term also includes the uniform distribution's cost.
    uniform_bits = F.when(F.col("order") == 1, _SYMBOL_BITS).otherwise(0)
    context_terms = entries.select(
        "lang",
        "order",
        F.lit(True),
        F.shiftrightunsigned("gram", _SYMBOL_BITS),
        uniform_bits - F.log2("backoff"),
    )
    terms = ngram_terms.union(context_terms.distinct()).toDF(
        "lang", "order", "of_context", "gram", "bits"
    )
    terms = materialize(
        terms.withColumn("bits", F.rint(F.col("bits") / _BIT_STEP) * _BIT_STEP),
        "character-terms",
    )
    indexed = with_row_index(
        terms, F.struct("lang", "order", "of_context", "gram"), "place"
    )
    return materialize(indexed, "character-terms")


def _calibrate_rejection_thresholds(
    holdout: DataFrame,
    model: LanguageModel | ShardedLanguageModel,
    false_rejection_rate: float,
) -> dict[str, RejectionThreshold]:
    """Fit cross-entropy thresholds on correctly classified texts, allowing for higher variance in short texts."""
    scored = _with_predictions(holdout, model, "text", "found").select(
        "lang", "found.*"
    )
    correct = materialize(
        scored.filter(F.col("lang") == F.col("lang_pred")).dropna(), "cross-entropies"
    )
    language_stats = correct.groupBy("lang").agg(
        F.avg("cross_entropy").alias("usual"), F.count("*").alias("texts")
    )
    scaled_residual = (F.col("cross_entropy") - F.col("usual")) * F.sqrt("length")
    # Safe to broadcast and collect: there is only one row per language.
    thresholds = (
        correct.join(
            F.broadcast(
                language_stats.filter(F.col("texts") >= _MIN_CALIBRATION_TEXTS)
            ),
            "lang",
        )
        .groupBy("lang", "usual")
        .agg(
            F.percentile_approx(scaled_residual, 1 - false_rejection_rate),
            F.stddev(scaled_residual),
        )
    )
    # Tail quantiles are unreliable for small samples, so use the normal quantile as a lower bound.
    z_score = NormalDist().inv_cdf(1 - false_rejection_rate)
    return {
        lang: RejectionThreshold(mean, max(quantile, z_score * std))
        for lang, mean, quantile, std in thresholds.collect()
    }


@cache
def _get_symbol_table() -> np.ndarray:
    def to_symbol(character: str) -> int:
        if unicodedata.category(character)[0] not in "LM":
            return _SPACE
        code_point = to_lower_code_point(character)
        return (
            code_point
            if code_point < 1 << _SYMBOL_BITS
            else _SHARED_SYMBOLS[code_point % len(_SHARED_SYMBOLS)]
        )

    return build_character_table(to_symbol, np.uint16)


@cache
def _get_letter_table() -> np.ndarray:
    return build_character_table(str.isalpha, np.bool_)
