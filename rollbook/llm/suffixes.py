"""NumPy kernels for substring deduplication: minimizer bucketing and suffix radix sorting."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import concat_ranges, run_start_mask

_SLICE_BITS = 17
_HASH_BASE = 0x9E3779B97F4A7C15
_FIRST_DIGIT_BYTES = 12
_MAX_DIGIT_BYTES = 124


class Minimizers:
    """Buckets each window of a text by its minimizer, the smallest hash of its byte n-grams.

    Identical windows get the same bucket regardless of position. So do most adjacent windows, which
    can therefore be represented, and later shuffled, as a single run.
    """

    def __init__(self, window: int, ngram_size: int):
        self._window = window
        self._gram = ngram_size

    def runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield runs covering each window once: text index, start, window count, bucket and `echo`.

        The `echo` flag is set when the minimizer occurs more than once in the run, which is always
        the case if the run contains a repeated window.
        """
        for slice_start in range(0, len(data) - self._window + 1, 1 << _SLICE_BITS):
            hashes, anchors = self._anchors(
                data[slice_start : slice_start + (1 << _SLICE_BITS) + self._window - 1]
            )
            anchor_changes = np.flatnonzero(run_start_mask(anchors))
            text_bounds = (
                np.concatenate([offsets, offsets - self._window + 1]) - slice_start
            )
            hash_changes = anchor_changes[
                run_start_mask(hashes[anchors[anchor_changes]])
            ]
            run_bounds = np.union1d(hash_changes, text_bounds.clip(0, len(anchors)))

            # Only periodic text produces runs longer than this.
            max_run_length = 4 * (self._window - self._gram) + 1
            num_parts = -(-np.diff(run_bounds) // max_run_length)
            starts = np.repeat(
                run_bounds[:-1], num_parts
            ) + max_run_length * concat_ranges(np.zeros_like(num_parts), num_parts)
            ends = np.append(starts[1:], len(anchors))
            text_idx = np.searchsorted(offsets, slice_start + starts, "right") - 1
            in_bounds = slice_start + starts + self._window <= offsets[text_idx + 1]
            text_idx = text_idx[in_bounds]
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            buckets = hashes[anchors[starts]]
            has_repeated_minimizer = anchors[starts] != anchors[ends - 1]
            yield text_idx, slice_start + starts - offsets[
                text_idx
            ], ends - starts, buckets.view(np.int64), has_repeated_minimizer

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash at each byte and each window's leftmost minimizer position."""
        powers, inverses = self._powers
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        hashes *= inverses[: len(hashes)]

        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        ngrams_per_window = self._window - self._gram + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return hashes, minima.astype(np.uint32)

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        """Base powers and inverses that turn prefix sums into a position-independent rolling hash."""
        count = (1 << _SLICE_BITS) + self._window
        inverses = np.full(count, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        inverses[0] = 1
        return np.full(count, _HASH_BASE, np.uint64).cumprod(), inverses.cumprod()


def find_repeated_suffixes(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth_limit: int
) -> np.ndarray:
    """Return the sorted indices of suffixes whose first `depth_limit` bytes match another suffix.

    Runs a most-significant-digit radix sort within each group. Each pass sorts a group by its next
    few bytes and splits it where they differ. Singleton groups are dropped from later passes.
    """
    candidates = np.arange(len(starts))
    depth, width = 0, _FIRST_DIGIT_BYTES
    while depth < depth_limit and len(candidates):
        width = min(width, depth_limit - depth)
        keys = np.empty((len(candidates), 4 + width), np.uint8)
        keys[:, :4] = group_ids.astype(">u4").view(np.uint8).reshape(-1, 4)
        keys[:, 4:] = sliding_window_view(data, width)[starts[candidates] + depth]
        keys = keys.view(f"S{4 + width}").ravel()
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        candidates = candidates[order[is_tied]]
        group_ids = np.cumsum(is_group_start)[is_tied]
        depth = depth + width
        width = min(4 * width, _MAX_DIGIT_BYTES)
    return np.sort(candidates)
