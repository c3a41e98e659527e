"""Vectorized conversion of text batches to arrays of code points and word hashes."""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from tallyhour.llm.arrays import lengths_to_bounds, mix, batch_by_size

# Unicode has no letters or digits at or above this code point.
_LETTERS_END = 0x32400

_HASH_BASE = 0x9E3779B97F4A7C15
_USUAL_LENGTH = 1 << 19

# Unicode name prefixes of scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    *(
        "CJK ",
        "IDEOGRAPHIC ",
        "BOPOMOFO ",
        "YI ",
        "HIRAGANA ",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "COMBINING KATAKANA",
    ),
    *(
        "THAI ",
        "LAO ",
        "KHMER ",
        "MYANMAR ",
        "TAI ",
        "NEW TAI LUE ",
        "JAVANESE ",
        "BALINESE ",
    ),
)
_SPACED, _UNSPACED, _UNSPACED_MARK = range(3)


class RaggedArray(NamedTuple):
    """Values for multiple texts in one flat array. Text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    values: np.ndarray
    bounds: np.ndarray

    def pieces(self) -> list[np.ndarray]:
        return [
            self.values[start:stop]
            for start, stop in zip(self.bounds[:-1], self.bounds[1:])
        ]


def decode_code_points(texts: Sequence[bytes]) -> RaggedArray:
    """Decode UTF-8 texts to code points, appending a line feed to each text. Invalid bytes become U+FFFD."""
    decoded = [text.decode(errors="replace") + "\n" for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return RaggedArray(
        code_points,
        lengths_to_bounds(np.fromiter(map(len, decoded), np.int64, len(decoded))),
    )


def build_character_table(value_fn: Callable[[str], int], dtype: type) -> np.ndarray:
    """Build a lookup table of `value_fn` results, indexed by code point."""
    table = np.full(sys.maxunicode + 1, value_fn(chr(sys.maxunicode)), dtype)
    table[:_LETTERS_END] = [
        value_fn(chr(code_point)) for code_point in range(_LETTERS_END)
    ]
    return table


def to_lower_code_point(character: str) -> int:
    """Return the lowercase code point of a character, normalizing final sigma to sigma."""
    return ord(character.lower()[0].replace("ς", "σ"))


def hash_words(characters: RaggedArray) -> RaggedArray:
    """Return a case-insensitive 64-bit hash of each word (a run of letters, marks and digits)."""
    return _hash_folded_words(characters, *_casefold_words(characters))


def hash_tokens(characters: RaggedArray) -> RaggedArray:
    """Like `hash_words`, but in scripts without spaces each character and its marks form a separate token."""
    folded, starts = _casefold_words(characters)
    spacing = _get_spacing_table().take(characters.values)
    if spacing.any():
        is_start = spacing == _UNSPACED
        is_start[1:] |= (
            (spacing[:-1] != _SPACED) & (spacing[1:] == _SPACED) & (folded[1:] != 0)
        )
        is_start[starts] = True
        starts = np.flatnonzero(is_start)
    return _hash_folded_words(characters, folded, starts)


def _hash_folded_words(
    characters: RaggedArray, folded: np.ndarray, starts: np.ndarray
) -> RaggedArray:
    hashes = np.empty(len(starts), np.uint64)
    spans = np.diff(starts, append=len(folded))
    for batch in batch_by_size(spans, _USUAL_LENGTH):
        # Compute each word's polynomial hash by summing over its positions and rescaling to position 0.
        batch_start = starts[batch.start]
        size = spans[batch].sum()
        offsets, (powers, inv_powers) = starts[batch] - batch_start, _get_hash_powers(
            size
        )
        hashes[batch] = (
            np.add.reduceat(folded[batch_start : batch_start + size] * powers, offsets)
            * inv_powers[offsets]
        )
    return RaggedArray(mix(hashes), np.searchsorted(starts, characters.bounds))


def hash_stems(characters: RaggedArray, lengths: Sequence[int]) -> list[np.ndarray]:
    """Hash each word's prefix at each of the ascending `lengths`. Words are split as in `hash_words`."""
    folded, positions = _casefold_words(characters)
    running_hashes = np.zeros(len(positions), np.uint64)
    stem_hashes = []
    for length in range(1, max(lengths) + 1):
        letters = folded.take(positions)
        # Shorter words stop advancing at their trailing separator.
        positions += letters != 0
        running_hashes = running_hashes * _HASH_BASE + letters
        if length in lengths:
            stem_hashes.append(mix(running_hashes))
    return stem_hashes


def compute_rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of `width` values, each in constant time from prefix sums."""
    num_windows = max(len(values) - width + 1, 0)
    powers, inv_powers = _get_hash_powers(len(values))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * inv_powers[:num_windows]


def _casefold_words(characters: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points (0 for non-word characters) and the start offset of each word."""
    folded = _get_word_character_table().take(characters.values)
    is_start = folded != 0
    is_start[1:] &= ~is_start[:-1]
    return folded, np.flatnonzero(is_start)


def _get_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `count` powers of the hash base and of its inverse, modulo 2**64."""
    powers, inv_powers = _build_power_table(max(count, _USUAL_LENGTH))
    return powers[:count], inv_powers[:count]


@lru_cache(maxsize=1)
def _build_power_table(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, factor, np.uint64))
        for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]


@cache
def _get_spacing_table() -> np.ndarray:
    def classify_spacing(character: str) -> int:
        category = unicodedata.category(character)[0]
        if category not in "LMN" or not unicodedata.name(character, "").startswith(
            _UNSPACED_SCRIPTS
        ):
            return _SPACED
        return _UNSPACED_MARK if category == "M" else _UNSPACED

    return build_character_table(classify_spacing, np.uint8)


@cache
def _get_word_character_table() -> np.ndarray:
    return build_character_table(
        lambda char: (
            to_lower_code_point(char) if unicodedata.category(char)[0] in "LMN" else 0
        ),
        np.uint32,
    )
