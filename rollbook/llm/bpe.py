"""Byte-level BPE encoding and decoding of whole corpora, without a shuffle.

Ids travel packed: a binary of little-endian unsigned 32-bit integers, as training shards hold them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from rollbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from rollbook.llm.corpus import select_texts
from rollbook.llm.pretokenizer import Pretokenizer
from rollbook.llm.tasks import Batches, Columns, iter_blocks, map_batches, map_texts
from rollbook.llm.vocabulary import Vocabulary

ID_TYPE = np.dtype("<u4")

# Each distinct word of a block is encoded once, so larger blocks save work.
ENCODING_BLOCK_BYTES = 4 << 20


class Encoder:
    """Encodes blocks of texts inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pretokenizer = Pretokenizer(vocabulary.specials)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets of the texts among them."""
        data, offsets = flatten_bytes(texts)
        word_offsets = self._pretokenizer.word_offsets(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._vocabulary.encode_words(
            *flatten_bytes(words.dictionary)
        )
        by_word = to_binary_array(ids.astype(ID_TYPE), id_offsets)
        ids, id_offsets = _flatten_ids(by_word.take(words.indices))
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`doc_id` and packed `ids` of every row, as the `tokenizers` library encodes it.

    No special token is added, but one that is spelled out in a text gets its id. A null or empty
    text has no ids, no text is truncated, and invalid UTF-8 reads as U+FFFD. Rows are encoded one
    by one, so null and repeated ids pass through, and no documents give no rows.
    """
    encoder = Encoder(vocabulary)
    texts = select_texts(documents)
    return map_texts(
        texts,
        lambda block: [to_binary_array(*encoder(block))],
        "ids binary",
        ENCODING_BLOCK_BYTES,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`doc_id`, packed `ids` and their `text`, special tokens included.

    Null ids give an empty text. An id outside the vocabulary is skipped, and bytes that aren't
    valid UTF-8, as at a cut between two tokens of one character, become U+FFFD.
    """
    tokens = vocabulary.tokens

    def task(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches, "ids"):
            ids, offsets = _flatten_ids(block["ids"])
            known = ids < len(tokens)
            data, token_offsets = flatten_bytes(tokens.take(ids[known]))
            texts = to_binary_array(
                data, token_offsets[lengths_to_offsets(known)[offsets]]
            ).to_pylist()
            yield *block.columns, [text.decode(errors="replace") for text in texts]

    rows = encoded.select(col("doc_id").cast("long"), col("ids").cast("binary"))
    return map_batches(rows, task, "doc_id long, ids binary, text string")


def count_ids(ids: Column | str) -> Column:
    """The number of packed ids."""
    return (length(ids) / ID_TYPE.itemsize).cast("long")


def unpack_ids(ids: Column | str) -> Column:
    """Packed ids as an array of integers; an empty one for null."""

    @arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        values, offsets = _flatten_ids(packed)
        return to_list_array(values.astype(np.int32), offsets)

    return unpack(ids)


def _flatten_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed.fill_null(b""))
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize
