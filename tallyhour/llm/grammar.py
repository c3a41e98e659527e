"""Re-Pair compression of a sequence of ids (Larsson and Moffat, 1999), with random access.

Frequent pairs of adjacent symbols are replaced by new symbols until no further rule saves space.
Each pass replaces a batch of pairs: those more frequent than the pairs they overlap. These are the
same pairs that sequential replacement in frequency order would start with.

A pair formed later across a rare pair's boundary cannot be more frequent than that rare pair. A symbol
between two rare pairs is therefore final, so the many late passes only process spans that still repeat.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhour.llm.arrays import lengths_to_bounds, mix, concat_ranges

# A rule stores two symbols and a length, so it only saves space with at least four occurrences.
MIN_PAIR_COUNT = 4

_MAGIC = b"RPG1"
_HEADER = struct.Struct("<4s4Q4B")


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence. The lowest symbols map to `terminals`; each higher one expands to two lower symbols."""

    terminals: np.ndarray
    # Each nonterminal's symbol pair and expanded length in ids.
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)`, expanding only the symbols and rules that overlap the range."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start} to {stop} is not within {len(self)} ids")
        span = slice(
            np.searchsorted(self._bounds, start, side="right") - 1,
            np.searchsorted(self._bounds, stop),
        )
        return self._expand(
            self.sequence[span], self._bounds[span] - start, stop - start
        )

    def decode_all(self) -> np.ndarray:
        """Decode all ids, expanding each distinct symbol once and copying the result to every occurrence."""
        used_symbols = np.flatnonzero(np.bincount(self.sequence))
        bounds = lengths_to_bounds(self._sizes[used_symbols])
        starts = np.zeros(len(self._sizes), np.int64)
        starts[used_symbols] = bounds[:-1]
        expansions = self._expand(used_symbols, bounds[:-1], bounds[-1])
        return expansions.take(
            concat_ranges(starts[self.sequence], self._sizes[self.sequence])
        )

    def to_bytes(self) -> bytes:
        """Serialize the four arrays as little-endian unsigned integers, after a header of lengths and item sizes."""
        arrays = self.terminals, self.rules, self.lengths, self.sequence
        downcast = [
            array.astype(np.min_scalar_type(array.max(initial=0)).newbyteorder("<"))
            for array in arrays
        ]
        header = _HEADER.pack(
            _MAGIC,
            *(array.size for array in downcast),
            *(array.itemsize for array in downcast),
        )
        return b"".join([header, *(array.tobytes() for array in downcast)])

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        magic, *sizes = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a stored grammar")
        arrays, offset = [], _HEADER.size
        for count, item_size in zip(sizes[:4], sizes[4:]):
            arrays.append(
                np.frombuffer(data, f"<u{item_size}", count, offset).astype(np.int64)
            )
            offset += count * item_size
        terminals, rules, lengths, sequence = arrays
        return cls(terminals, rules.reshape(-1, 2), lengths, sequence)

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_bounds(self._sizes[self.sequence])

    def _expand(
        self, symbols: np.ndarray, offsets: np.ndarray, num_ids: int
    ) -> np.ndarray:
        """Expand each symbol at its offset, clipping the output to `[0, num_ids)`."""
        ids = np.empty(num_ids, np.uint32)
        while len(symbols):
            in_range = (offsets < num_ids) & (offsets + self._sizes[symbols] > 0)
            is_terminal = in_range & (symbols < len(self.terminals))
            is_rule = in_range & (symbols >= len(self.terminals))
            ids[offsets[is_terminal]] = self.terminals[symbols[is_terminal]]
            (left, right), offsets = (
                self.rules[symbols[is_rule] - len(self.terminals)].T,
                offsets[is_rule],
            )
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self._sizes[left]])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Compress token ids until no pair has `MIN_PAIR_COUNT` non-overlapping occurrences in the sequence."""
    present = np.bincount(ids) > 0
    terminals = np.flatnonzero(present)
    output = (np.cumsum(present, dtype=np.int32) - 1).take(ids)
    rules = [np.empty((0, 2), np.int64)]
    sizes = np.ones(len(terminals), np.int64)
    # Track the active symbols, their indices in `output`, and whether each can still merge with the next.
    sequence = output.copy()
    indices = np.arange(len(ids), dtype=np.int32)
    can_merge = indices < len(ids) - 1
    while len(sequence):
        positions, pairs = _replace_pairs(sequence, can_merge, len(sizes))
        if not len(pairs):
            break
        rules.append(pairs)
        sizes = np.concatenate([sizes, sizes[pairs].sum(axis=1)])
        output[indices.take(positions)], output[indices.take(positions + 1)] = (
            sequence.take(positions),
            -1,
        )

        is_active = can_merge.copy()
        is_active[1:] |= can_merge[:-1]
        is_active[positions + 1] = False
        active_idx = np.flatnonzero(is_active)
        sequence = sequence.take(active_idx)
        indices = indices.take(active_idx)
        can_merge = can_merge.take(active_idx)
    return Grammar(
        terminals,
        np.concatenate(rules),
        sizes[len(terminals) :],
        output.take(np.flatnonzero(output >= 0)),
    )


def _replace_pairs(
    sequence: np.ndarray, can_merge: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass in place and return the new symbols' positions and the pairs they represent.

    New symbols are numbered from `num_symbols` and overwrite the first symbol of each pair. The most
    frequent pair is always replaced if it reaches `MIN_PAIR_COUNT`.
    """
    key_type = np.uint32 if num_symbols <= 1 << 16 else np.uint64
    keys = sequence[:-1].astype(key_type) * num_symbols + sequence[1:].astype(key_type)
    usable = _find_usable_pairs(keys, can_merge[:-1])
    pairs = _find_frequent_pairs(keys[usable])
    ranks, maybe_deferred = _lookup_pair_ranks(keys, pairs)
    can_merge[:-1] &= (ranks > 0) | maybe_deferred
    positions = np.flatnonzero(_select_non_overlapping(ranks * usable))

    pair_indices = ranks[positions] - 1
    is_frequent = np.bincount(pair_indices, minlength=len(pairs)) >= MIN_PAIR_COUNT
    new_symbols = np.where(
        is_frequent, num_symbols - 1 + np.cumsum(is_frequent, dtype=np.int32), -1
    ).take(pair_indices)
    positions = positions[new_symbols >= 0]
    new_symbols = new_symbols[new_symbols >= 0]
    sequence[positions], can_merge[positions] = new_symbols, can_merge.take(
        positions + 1
    )
    return positions, np.stack(
        np.divmod(pairs[is_frequent].astype(np.int64), num_symbols), axis=1
    )


def _find_usable_pairs(keys: np.ndarray, can_merge: np.ndarray) -> np.ndarray:
    """Return a mask of mergeable pairs. Pairs in a run of one symbol overlap, so every other one is skipped."""
    repeats = (
        np.flatnonzero((keys[1:] == keys[:-1]) & can_merge[1:] & can_merge[:-1]) + 1
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    usable = can_merge.copy()
    usable[repeats[(repeats - run_starts) % 2 == 0]] = False
    return usable


def _find_frequent_pairs(keys: np.ndarray) -> np.ndarray:
    """Return the keys that occur at least `MIN_PAIR_COUNT` times, in ascending order of frequency.

    Ties are broken by hash. With any order correlated with text position, ranks would increase
    along a repeated passage and produce only one local maximum.
    """
    sorted_keys = np.sort(keys)
    lag = MIN_PAIR_COUNT - 1
    pairs, excess_counts = np.unique(
        sorted_keys[lag:][sorted_keys[lag:] == sorted_keys[:-lag]], return_counts=True
    )
    return pairs[np.lexsort((mix(pairs), excess_counts))]


def _lookup_pair_ranks(
    keys: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's 1-based rank in `pairs` (0 if not found) and whether it may have been deferred.

    Lookups use a sparse hash table. On a collision, the less frequent pair is deferred to the next pass.
    """
    key_bits = 8 * keys.itemsize
    table_bits = len(pairs).bit_length() + 4

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * (0x9E3779B97F4A7C15 >> 64 - key_bits) >> key_bits - table_bits

    table = np.zeros(1 << table_bits, np.min_scalar_type(len(pairs)))
    np.maximum.at(
        table, hash_to_slots(pairs), np.arange(1, len(pairs) + 1, dtype=table.dtype)
    )
    ranks = table.take(hash_to_slots(keys))
    has_collision = (
        np.bincount(table.take(hash_to_slots(pairs)), minlength=len(pairs) + 1) > 1
    )
    indices = ranks.astype(np.intp)
    return ranks * (np.insert(pairs, 0, 0).take(indices) == keys), has_collision.take(
        indices
    )


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Select non-adjacent positions with positive rank by taking local maxima, then repeating once on the rest."""
    selected = np.zeros(len(ranks), bool)
    for _ in range(2):
        ranks[1:] *= ~selected[:-1]
        ranks[:-1] *= ~selected[1:]
        peaks = ranks > 0
        peaks[1:] &= ranks[1:] > ranks[:-1]
        peaks[:-1] &= ranks[:-1] > ranks[1:]
        selected |= peaks
    return selected
