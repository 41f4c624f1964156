"""A byte-level BPE vocabulary that encodes words speculatively and verifies the result.

Greedy longest match proposes candidate tokens. A token sequence equals the BPE encoding if and
only if every adjacent pair is compatible, meaning that BPE on the pair's bytes alone returns the
same two tokens (van Antwerpen and Neubeck, 2024). The check is vectorized over all pairs, and only
words with an incompatible pair fall back to standard BPE merging.
"""

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from rollbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)

DEFAULT_FILE = "byte_bpe_50k.json"

_NO_MERGE_RANK = np.iinfo(np.int32).max
_NO_TOKEN = -1


class Vocabulary:
    """Tokens indexed by id, (left, right, result) merges in rank order, and special tokens."""

    def __init__(
        self, tokens: list[bytes], merges: np.ndarray, specials: dict[bytes, int]
    ):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.specials = specials
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self._left, self._right, self._merged = merges.T
        self._pairs = pd.Index(self._left << 32 | self._right)
        # Rank of the merge that creates each token, or -1 for base tokens such as single bytes.
        self._birth = np.full(len(tokens), -1)
        self._birth[self._merged] = ranks = np.arange(len(merges))
        max_input_rank = np.maximum(self._birth[self._left], self._birth[self._right])
        if (self._birth[self._merged] != ranks).any() or (
            max_input_rank >= ranks
        ).any():
            raise ValueError("each token must come from one merge of earlier tokens")
        self._edges, self._node_tokens = _build_trie(
            {tokens[i]: i for i in self._reachable_ids()}
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file, by default from the `TOKENIZER_DIR` directory.

        The file is only needed on the driver.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_bytes())
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = _build_char_to_byte_map()
        tokens = {
            i: token.translate(char_to_byte).encode("latin-1")
            for token, i in vocab.items()
        }
        tokens |= {i: token for token, i in specials.items()}
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        tokens_by_id = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        return cls(tokens_by_id, np.array(merges, np.int64).reshape(-1, 3), specials)

    def encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the token ids and each word's offset into them."""
        word_idx = offsets_to_row_indices(offsets)
        word_end = offsets[1:][word_idx]
        match, match_end = self._longest_matches(data, word_end)

        token_at = np.full(len(data), _NO_TOKEN, np.int32)
        cursor = offsets[:-1]
        while len(cursor):
            token_at[cursor] = match[cursor]
            cursor = match_end[cursor][match_end[cursor] < word_end[cursor]]

        pair_starts = np.flatnonzero((token_at != _NO_TOKEN) & (match_end < word_end))
        is_compatible = self.compatible(
            match[pair_starts], match[match_end[pair_starts]]
        )
        failed_words = np.flatnonzero(
            np.bincount(word_idx[pair_starts[~is_compatible]])
        )

        # Merges can't cross a position that no token spans, so long words can be split there.
        max_prior_end = np.append(0, np.maximum.accumulate(match_end))
        fallback_idx = concat_ranges(
            offsets[failed_words], np.diff(offsets)[failed_words]
        )
        token_at[fallback_idx] = self._merge_exactly(
            data[fallback_idx], max_prior_end[fallback_idx] == fallback_idx
        )
        has_token = token_at != _NO_TOKEN
        return token_at[has_token], lengths_to_offsets(has_token)[offsets]

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below `rank_limit` crosses its boundary.

        Merges at the boundary are undone in descending rank order. At each step, the two adjacent
        tokens must not form a pair that would have merged before the merge just undone.
        """
        result = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            crosses_boundary = self._ranks(left, right) < rank_limit
            result[pair_idx[crosses_boundary]] = False
            last_rank = np.maximum(self._birth[left], self._birth[right])
            active = ~crosses_boundary & (last_rank >= 0)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            # Merges of equal rank are applied left to right.
            split_right = self._birth[right] == last_rank
            rank_limit = last_rank + split_right
            left = np.where(split_right, left, self._right[last_rank])
            right = np.where(split_right, self._left[last_rank], right)
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _reachable_ids(self) -> list[int]:
        """Return the only ids that can occur: special tokens and those BPE encodes as themselves."""
        reachable = {*self._byte_ids.tolist(), *self.specials.values()}
        is_valid = self.compatible(self._left, self._right, np.arange(len(self._left)))
        merges = np.stack([self._left, self._right, self._merged], axis=1)
        for left, right, merged in merges[is_valid].tolist():
            if left in reachable and right in reachable:
                reachable.add(merged)
        return sorted(reachable)

    def _longest_matches(
        self, data: np.ndarray, word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token starting at each byte within its word, and its end offset."""
        match, match_end = np.zeros((2, len(data)), np.int64)
        start = cursor = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(start):
            node = self._edges.get_indexer(node << 8 | data[cursor]) + 1
            cursor = cursor + 1
            token = self._node_tokens[node]
            hits = np.flatnonzero(token != _NO_TOKEN)
            match[start[hits]], match_end[start[hits]] = token[hits], cursor[hits]
            active = np.flatnonzero((node > 0) & (cursor < word_end[start]))
            start = start[active]
            cursor = cursor[active]
            node = node[active]
        return match, match_end

    def _merge_exactly(self, data: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Run standard BPE on segments marked by `is_start`; return the token starting at each byte."""
        token_at = np.full(len(data), _NO_TOKEN, np.int32)
        symbols = self._byte_ids[data]
        positions = np.arange(len(data))
        while len(symbols):
            pair_ranks = np.where(
                is_start[1:], _NO_MERGE_RANK, self._ranks(symbols[:-1], symbols[1:])
            )
            ranks = np.append(pair_ranks, _NO_MERGE_RANK)
            min_rank = np.minimum.reduceat(ranks, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
            active = min_rank != _NO_MERGE_RANK
            token_at[positions[~active]] = symbols[~active]
            merge_idx = np.flatnonzero(active & (ranks == min_rank))
            # Pairs overlap in a run such as `aaa`, so only alternate pairs are merged.
            run_start = np.maximum.accumulate(
                merge_idx * run_start_mask(merge_idx - np.arange(len(merge_idx)))
            )
            merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            active[merge_idx + 1] = False
            symbols = symbols[active]
            positions = positions[active]
            is_start = is_start[active]
        return token_at


def _build_trie(token_to_id: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return trie edges (`node << 8 | byte`) and each node's token. Edge n leads to node n + 1."""
    edges: dict[int, int] = {}
    node_to_token = {}
    for token, token_id in token_to_id.items():
        node = 0
        for byte in token:
            node = edges.setdefault(node << 8 | byte, len(edges) + 1)
        node_to_token[node] = token_id
    tokens = np.full(len(edges) + 1, _NO_TOKEN)
    tokens[list(node_to_token)] = list(node_to_token.values())
    return pd.Index(np.fromiter(edges, np.int64)), tokens


def _build_char_to_byte_map() -> dict[int, int]:
    """Map escaped characters (U+0100 onwards) to bytes. Visible Latin-1 bytes aren't escaped."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 0x100))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or other options is supported"
        )
