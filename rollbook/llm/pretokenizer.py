r"""Pre-tokenize texts into the words within which byte-level BPE merges are applied.

Words are the matches of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends only on the few characters around it, so all boundaries in a block of texts
are computed at once with vectorized array operations.
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.llm.arrays import concat_ranges

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_KIND_BY_EXAMPLE = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class Pretokenizer:
    """Splits UTF-8 texts into words, treating each special token as a separate word."""

    def __init__(self, special_tokens: Collection[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._ascii_kinds = bytes(
            _classify_character(chr(byte)) for byte in range(128)
        ).ljust(256, b"\0")
        self._kinds: dict[int, int] = {}

    def word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the words in `data`, whose texts are delimited by `offsets`."""
        raw = data.tobytes()
        special_spans = self._special_spans(raw, offsets)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

        kinds = self._byte_kinds(raw, data)
        is_start = is_boundary[: len(data) + 1].copy()
        is_start[1:-1] |= kinds[1:] != kinds[:-1]
        _split_last_spaces(data, kinds, is_boundary, is_start)
        _split_contractions(data, is_boundary, is_start)
        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_start)

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._specials and self._specials.search(raw):
            for start, end in zip(offsets, offsets[1:]):
                spans += [
                    match.span() for match in self._specials.finditer(raw, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_kinds(self, raw: bytes, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        kinds = np.frombuffer(raw.translate(self._ascii_kinds), np.uint8).copy()
        multibyte_idx = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[multibyte_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_points, inverse = np.unique(code_points, return_inverse=True)
        for point in set(unique_points.tolist()) - self._kinds.keys():
            self._kinds[point] = _classify_character(chr(point))
        point_kinds = np.array(
            [self._kinds[point] for point in unique_points.tolist()], np.uint8
        )
        kinds[multibyte_idx] = point_kinds[inverse][
            np.cumsum(data[multibyte_idx] >= 0xC0) - 1
        ]
        return kinds


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pretokenizer = ByteLevel(add_prefix_space=False)
    for example, kind in _KIND_BY_EXAMPLE.items():
        if len(pretokenizer.pre_tokenize_str(example + character)) == 1:
            return kind
    return _SPACE


def _split_last_spaces(
    data: np.ndarray, kinds: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    """Split off the last whitespace character before a word, updating `is_start` in place.

    If that character is an ASCII space, it becomes the word's prefix.
    """
    is_whitespace = kinds == _SPACE
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1 : len(data)]
    )
    is_ascii = data[:-1] < 0x80
    is_start[1:-1] &= ~(is_last_whitespace & (data[:-1] == ord(" ")))
    is_start[:-2] |= is_last_whitespace & is_ascii
    multibyte_idx = np.flatnonzero(is_last_whitespace & ~is_ascii)
    while (is_continuation := data[multibyte_idx] < 0xC0).any():
        multibyte_idx -= is_continuation
    is_start[multibyte_idx] = True


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    """Mark a word-initial apostrophe and its suffix (`s`, `re`, etc.) as one word, in place."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
