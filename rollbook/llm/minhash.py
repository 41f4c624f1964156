"""Word shingles and their circulant MinHash signatures (C-MinHash; Li and Li, ICML 2022).

Standard MinHash needs one permutation per coordinate. C-MinHash uses only two: the first randomizes
the structure of the sets, and circular shifts of the second produce all coordinates.
"""

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from rollbook.llm.arrays import (
    split_lowercase_words,
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
)

_UNIVERSE_SIZE = 1 << 20
_SHINGLES_PER_BATCH = 512


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `width` words, with ASCII letters lowercased.

    A non-blank text with fewer than `width` words produces a single shingle.
    """
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's `shingle_set`."""
    words, offsets = split_lowercase_words(texts)
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    word_counts = np.diff(offsets)
    padding = np.maximum(width - word_counts, 0)
    hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 0)

    shingles = np.zeros(len(hashes) - width + 1, np.uint64)
    for shift in range(width):
        shingles = splitmix64(shingles + hashes[shift : shift + len(shingles)])
    shingle_counts = np.where(word_counts > 0, word_counts + padding - width + 1, 0)
    sorted_hashes = (
        np.sort(shingles[start : start + n])
        for start, n in zip(lengths_to_offsets(word_counts + padding), shingle_counts)
    )
    return [doc_hashes[run_start_mask(doc_hashes)] for doc_hashes in sorted_hashes]


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme that splits a signature into `bands` bands of `rows` coordinates."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, coordinates: int, miss_rate: float
    ) -> "Banding":
        """Return the most selective banding with a false negative rate of at most `miss_rate`.

        The rate is evaluated for pairs whose similarity equals `threshold`.
        """
        for rows in range(coordinates, 0, -1):
            for bands in range(1, coordinates // rows + 1):
                if (1 - threshold**rows) ** bands <= miss_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{coordinates} coordinates are too few for a threshold of {threshold}"
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket key per signature and band."""
        bands = signatures.reshape(len(signatures), self.bands, self.rows)
        keys = np.arange(self.bands, dtype=np.uint64) << 32
        for row in range(self.rows):
            keys = splitmix64(keys + bands[:, :, row])
        return keys.view(np.int64)


class CirculantMinHash:
    """Computes C-MinHash signatures. Each task lazily derives both permutations from the seed."""

    def __init__(self, coordinates: int, seed: int = 0):
        self._coordinates = coordinates
        self._seed = seed

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the signature of a set of shingle hashes.

        Coordinate k is the set's minimum under the second permutation shifted by k positions.
        """
        initial, shifted = self._permutations
        positions = initial[hashes % _UNIVERSE_SIZE]
        min_hashes = np.full(self._coordinates, _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            permuted = shifted[positions[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(min_hashes, permuted.min(0), out=min_hashes)
        return min_hashes

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        sort_keys = splitmix64(
            np.arange(2 * _UNIVERSE_SIZE, dtype=np.uint64) + (self._seed + 1 << 32)
        )
        initial, second = (
            sort_keys.reshape(2, _UNIVERSE_SIZE).argsort().astype(np.uint32)
        )
        wrapped = np.append(second, second[: self._coordinates - 1])
        return initial, sliding_window_view(wrapped, self._coordinates)


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length in which each shingle toggles one bit."""
    num_bits = 1 << max(10, (4 * len(hashes)).bit_length())
    return np.packbits(
        np.bincount((hashes % num_bits).astype(np.int64), minlength=num_bits) & 1
    ).tobytes()


def folded(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold parity bitmaps to the shortest length and return them as rows of 64-bit words.

    Shared shingles cancel out, so the Hamming distance between two rows is a lower bound on the
    size of their sets' symmetric difference (the bitmap filter of Sandes, Teodoro and Melo, 2017).
    """
    num_words = min(map(len, bitmaps)) // 8
    segments = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, num_words)
    starts = itertools.accumulate(
        (len(bitmap) // 8 // num_words for bitmap in bitmaps[:-1]), initial=0
    )
    return np.bitwise_xor.reduceat(segments, list(starts))
