"""Vocabulary-independent text shape features that generalize across topics and languages."""

import unicodedata
from functools import cache
from itertools import pairwise

import numpy as np

from tallyhour.llm.arrays import get_parent_indices
from tallyhour.llm.characters import (
    RaggedArray,
    build_character_table,
    decode_code_points,
    compute_rolling_hashes,
    hash_words,
)

_CHAR_CLASSES = (
    _LETTER,
    _CAPITAL,
    _DIGIT,
    _BLANK,
    _LINE_END,
    _PAUSE,
    _EMPHASIS,
    _BRACKET,
    _SYMBOL,
) = range(9)

_CHAR_CLASS_OVERRIDES = {
    "\n": _LINE_END,
    **dict.fromkeys(".,;:。、，", _PAUSE),
    **dict.fromkeys("!?¡¿！？", _EMPHASIS),
}
_REPEATED_NGRAM_SIZES = (2, 5)

NUM_SHAPE_FEATURES = (
    len(_CHAR_CLASSES) + len(_CHAR_CLASSES) ** 2 + 1 + len(_REPEATED_NGRAM_SIZES)
)


def extract_shape_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature vector of ratios in [0, 1] per text, computed over the full text.

    The features are the relative frequencies of each character class, each character class bigram,
    consecutive repeated words, and word 2-grams and 5-grams already seen in the text.
    """
    characters = decode_code_points(texts)
    words = hash_words(characters)
    repeat_counts = [
        _count_consecutive_repeats(words),
        *(
            _count_repeated_ngrams(words, ngram_size)
            for ngram_size in _REPEATED_NGRAM_SIZES
        ),
    ]
    repeat_ratios = (
        np.stack(repeat_counts, axis=1) / np.maximum(np.diff(words.bounds), 1)[:, None]
    )
    pair_ratios = (
        _count_char_class_pairs(characters) / np.diff(characters.bounds)[:, None, None]
    )
    return np.hstack(
        [pair_ratios.sum(axis=1), pair_ratios.reshape(len(texts), -1), repeat_ratios]
    )


def _count_char_class_pairs(characters: RaggedArray) -> np.ndarray:
    """Return counts indexed by (text, previous class, current class). Each text is treated as following a newline."""
    char_classes = _get_char_class_table().take(characters.values)
    num_classes = len(_CHAR_CLASSES)
    flat_indices = get_parent_indices(characters.bounds) * num_classes**2 + (
        np.roll(char_classes, 1) * num_classes + char_classes
    )
    return np.bincount(
        flat_indices, minlength=(len(characters.bounds) - 1) * num_classes**2
    ).reshape(-1, num_classes, num_classes)


def _count_consecutive_repeats(words: RaggedArray) -> np.ndarray:
    text_indices = get_parent_indices(words.bounds)
    is_repeat = (words.values[1:] == words.values[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return np.bincount(text_indices[1:][is_repeat], minlength=len(words.bounds) - 1)


def _count_repeated_ngrams(words: RaggedArray, ngram_size: int) -> np.ndarray:
    ngram_hashes = compute_rolling_hashes(words.values, ngram_size)
    sorted_hashes = (
        np.sort(ngram_hashes[start : max(stop - ngram_size + 1, start)])
        for start, stop in pairwise(words.bounds.tolist())
    )
    return np.array(
        [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in sorted_hashes]
    )


@cache
def _get_char_class_table() -> np.ndarray:
    def classify_character(character: str) -> int:
        category = unicodedata.category(character)
        if character in _CHAR_CLASS_OVERRIDES:
            return _CHAR_CLASS_OVERRIDES[character]
        if category[0] in "LM":
            return _CAPITAL if category == "Lu" else _LETTER
        if category in ("Pd", "Ps", "Pe", "Pi", "Pf") or character in "'\"":
            return _BRACKET
        return (
            _DIGIT if category[0] == "N" else _BLANK if character.isspace() else _SYMBOL
        )

    return build_character_table(classify_character, np.uint8)
