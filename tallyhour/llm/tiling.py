"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from typing import NamedTuple

import numpy as np

from tallyhour.llm.arrays import lengths_to_bounds
from tallyhour.llm.characters import compute_rolling_hashes


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window of `length` unmarked tokens."""
        marked_prefix_sums = lengths_to_bounds(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, compute_rolling_hashes(self.tokens, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Check that a window is still unmarked, assuming it was before tiles of this length were added.

        An overlapping tile of the same length must cover an endpoint, so only the endpoints are checked.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens until none of at least `min_match` tokens remains.

    Tokens are 64-bit hashes. Tiles do not overlap in either sequence and may appear in any order in
    the text. Ties are broken by earliest position in the pattern, then in the text.
    """
    sequences = (_TokenSequence(pattern), _TokenSequence(text))
    tiles = []
    length = min(len(pattern), len(text)) + 1
    while (
        length := _find_longest_match_length(*sequences, min_match, length - 1)
    ) >= min_match:
        tiles += _mark_matches(*sequences, length)
    return tiles


def _find_longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Return the greatest length at which both sequences share an unmarked window hash, or `min_length - 1` if none."""

    def has_match(length: int) -> bool:
        return not set(pattern.free_windows(length)[1].tolist()).isdisjoint(
            text.free_windows(length)[1].tolist()
        )

    if max_length < min_length or not has_match(min_length):
        return min_length - 1
    if has_match(max_length):
        return max_length
    while max_length - min_length > 1:
        mid = (min_length + max_length) // 2
        min_length, max_length = (
            (mid, max_length) if has_match(mid) else (min_length, mid)
        )
    return min_length


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    text_starts_by_hash: dict[int, list[int]] = {}
    for start, window_hash in zip(
        *(array[::-1].tolist() for array in text.free_windows(length))
    ):
        text_starts_by_hash.setdefault(window_hash, []).append(start)

    tiles = []
    for start, window_hash in zip(
        *(array.tolist() for array in pattern.free_windows(length))
    ):
        while pattern.is_free(start, length) and text_starts_by_hash.get(window_hash):
            text_start = text_starts_by_hash[window_hash].pop()
            pattern_slice = slice(start, start + length)
            text_slice = slice(text_start, text_start + length)
            if text.is_free(text_start, length) and np.array_equal(
                pattern.tokens[pattern_slice], text.tokens[text_slice]
            ):
                pattern.marked[pattern_slice] = text.marked[text_slice] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
