"""A keyed permutation of an integer range of any size, using a Feistel network with cycle walking.

The construction is from Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). It is
not a certified implementation of the NIST format-preserving encryption modes.
"""

import hashlib
from collections.abc import Callable

_NUM_ROUNDS = 10


class Permutation:
    """A permutation of `range(size)`. Each combination of `key` and `tweak` gives an independent permutation."""

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        derived_key = hashlib.blake2b(
            f"{size}:{tweak}".encode(), key=hashlib.sha512(key).digest()
        ).digest()
        self._keyed = hashlib.shake_256(derived_key)

    def forward(self, value: int) -> int:
        return self._walk(value, range(_NUM_ROUNDS))

    def backward(self, value: int) -> int:
        return self._walk(value, range(_NUM_ROUNDS)[::-1])

    def shift(
        self, value: int, step: int, is_allowed: Callable[[int], bool] = lambda _: True
    ) -> int:
        """Return the next (`step` 1) or previous (`step` -1) allowed value in the keyed order of all values.

        This is itself a permutation of the allowed values, with no fixed points unless only one is allowed.
        """
        rank = self.forward(value)
        while True:
            rank = (rank + step) % self._size
            if is_allowed(value := self.backward(rank)):
                return value

    def _walk(self, value: int, rounds: range) -> int:
        num_bytes = (self._half_bits + 7) // 8
        mask = (1 << self._half_bits) - 1
        while True:
            left = value >> self._half_bits
            right = value & mask
            for round_index in rounds:
                round_hash = self._keyed.copy()
                round_hash.update(bytes([round_index]) + right.to_bytes(num_bytes))
                left, right = (
                    right,
                    left ^ int.from_bytes(round_hash.digest(num_bytes)) & mask,
                )
            value = right << self._half_bits | left
            if value < self._size:
                return value
