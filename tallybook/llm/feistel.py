"""Keyed format-preserving permutations, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation that shifts each value by `step` positions in a key-derived ordering of a finite domain.

    The shift ensures that no value is its own pseudonym, and negating `step` inverts the permutation. Each `tweak`
    yields an independent ordering.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer within `range(domain_size)`."""
        base_hasher = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{domain_size:x}:{tweak}:".encode()
        )
        half_bits = max((domain_size.bit_length() + 1) // 2, 2)
        half_bytes = (half_bits + 7) // 8
        mask = (1 << half_bits) - 1

        def cycle_walk(value: int, rounds: range) -> int:
            # The network's domain is up to four times larger, so reapply it until the output is back in range.
            while True:
                left, right = value >> half_bits, value & mask
                for round_index in rounds:
                    round_hasher = base_hasher.copy()
                    round_hasher.update(
                        bytes([round_index]) + right.to_bytes(half_bytes)
                    )
                    left, right = right, left ^ (
                        int.from_bytes(round_hasher.digest(half_bytes)) & mask
                    )
                value = right << half_bits | left
                if value < domain_size:
                    return value

        return cycle_walk(
            (cycle_walk(value, range(ROUNDS)) + self.step) % domain_size,
            range(ROUNDS)[::-1],
        )

    def fields(self, values: Sequence, domains: Sequence[Sequence], tweak: str) -> list:
        """Permute a record by encoding it as one mixed-radix integer, so each field stays within its own domain."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
