"""Parity sketches of shingle sets: the task-local part of the Jaccard similarity join.

Each shingle flips one sketch bit, selected by its hash. Shared shingles flip the same bits in both sketches, so the
Hamming distance never exceeds the size of the sets' symmetric difference. If that is at most d and the sketches are
split into more than d segments, at least one segment must be equal in both.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

# The maximum set size of each band. All sets in a band share one sketch layout.
BAND_TOPS = tuple(8 * 3**band // 2**band for band in range(52))
# Extra segments beyond what the pigeonhole principle requires, as a fraction plus a fixed count. A document can skip
# that many of its most frequent segments, which are the ones that are empty or contain only boilerplate.
SPARE_SHARE, SPARE_SEGMENTS = 0.2, 8
# With this many bits per shingle, few flips cancel, and the Hamming distance is within 3% of the symmetric difference.
BITS_PER_SHINGLE = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes.

        Only A-Z are lower-cased. A non-empty text shorter than the shingle width becomes a single shingle.
        """
        words = text.encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        width = min(self.words, len(words))
        n_shingles = len(words) - width + 1
        shingles = hashes[:n_shingles]
        for shift in range(1, width):
            shingles = _mix_hashes(shingles) + hashes[shift : shift + n_shingles]
        shingles = np.sort(shingles)
        return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]

    def band_segments(self, shingles: np.ndarray) -> list[dict]:
        """Return a set's sketch for each band that may contain a match. Pairs are joined in the smaller set's band.

        `below` is how many bands lower this is than the set's own, and `spare` is how many segments it may skip.
        """
        size = len(shingles)
        own_band = bisect_left(BAND_TOPS, size)
        min_band = bisect_left(BAND_TOPS, -(-size * self.percent // 100))
        prefix_xor = np.concatenate(
            (np.zeros(1, np.uint64), np.bitwise_xor.accumulate(shingles))
        )
        sketches = []
        for band in range(min_band, own_band + 1) if size else ():
            n_segments = (
                int(self._segments_needed(BAND_TOPS[band]) * (1 + SPARE_SHARE))
                + SPARE_SEGMENTS
            )
            # This sketch has one bit per hash value, so a segment is encoded as the XOR of its set bit positions.
            segment_ids = np.arange(n_segments, dtype=np.uint64)
            boundary_xor = prefix_xor[
                np.append(
                    np.searchsorted(
                        shingles, segment_ids * np.uint64(2**64 // n_segments)
                    ),
                    size,
                )
            ]
            segments = (
                boundary_xor[1:]
                ^ boundary_xor[:-1]
                ^ _mix_hashes(segment_ids + np.uint64(band << 40))
            )
            n_spare = n_segments - self._segments_needed(min(size, BAND_TOPS[band]))
            sketches.append(
                {
                    "below": own_band - band,
                    "spare": n_spare,
                    "segments": segments.view(np.int64),
                }
            )
        return sketches

    def merge_linked(
        self, sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Merge clusters of non-empty sets wherever two sets match. Each set gets the lowest label in its cluster.

        Sets already in the same cluster are not compared, so a cluster of near-duplicates costs one comparison each.
        """
        labels = labels.copy()
        filter_candidates = self._hamming_filter(sets)
        for i in range(len(sets) - 1):
            for j in filter_candidates(
                i, i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            ):
                if labels[j] != labels[i] and self._links(sets[i], sets[j]):
                    low, high = sorted((labels[i], labels[j]))
                    labels[labels == high] = low
        return labels

    def linked_pairs(
        self, sets: Sequence[np.ndarray], should_compare: Callable[[int, int], bool]
    ) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of matching non-empty sets that pass `should_compare`, lower index first."""
        filter_candidates = self._hamming_filter(sets)
        for i in range(len(sets) - 1):
            for j in filter_candidates(i, np.arange(i + 1, len(sets))).tolist():
                if should_compare(i, j) and self._links(sets[i], sets[j]):
                    yield i, j

    def _hamming_filter(
        self, sets: Sequence[np.ndarray]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that prunes a set's candidates by the Hamming distance between their sketches."""
        sizes = np.array([len(shingles) for shingles in sets])
        width = 64 * -(-int(sizes.mean()) * BITS_PER_SHINGLE // 64)
        sketches = np.stack([folded_sketch(shingles, width) for shingles in sets])

        def filter_candidates(i: int, candidates: np.ndarray) -> np.ndarray:
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            return candidates[self._allows(distances, sizes[candidates] + sizes[i])]

        return filter_candidates

    def _segments_needed(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent + 1

    def _allows(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, expressed as a bound on the size of the symmetric difference."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def _links(self, left: np.ndarray, right: np.ndarray) -> bool:
        return self._allows(
            len(np.setxor1d(left, right, assume_unique=True)), len(left) + len(right)
        )


def folded_sketch(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return the parity sketch folded to `width` bits, packed into 64-bit words."""
    flip_counts = np.bincount(
        (shingles % np.uint64(width)).view(np.int64), minlength=width
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


def fingerprint(shingles: np.ndarray) -> bytes | None:
    """Return a 128-bit hash of a shingle set, or None if the set is empty."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def short_fingerprint(shingles: np.ndarray) -> int:
    """Return a 64-bit hash of a shingle set for candidate generation. A collision can only add candidates."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
