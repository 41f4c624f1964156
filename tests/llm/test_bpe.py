import hashlib
import os
import random
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.bpe import Encoder, decode, encode, unpack_ids
from rollbook.llm.queries import bpe_round_trip
from rollbook.llm.vocabulary import Vocabulary
from rollbook.sources.literals import literal_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    collect_by_key,
    read_sample_column,
)
from tests.support.tables import assert_same_rows, collect_column_by_key, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"'std aé1²!\n\0\x1c\x85\xa0 😀",
    "re",
    "ll",
    "  ",
    "aaa",
    "<|",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
)


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_as_batch(vocabulary, texts):
    ids, offsets = Encoder(vocabulary)(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=150, deadline=None)
@given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=20))
def test_encode_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    assert encode_as_batch(vocabulary, texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_encodes_very_long_words(vocabulary, tokenizer):
    rng = random.Random(1)
    alphabets = ("a", "acgt", string.ascii_lowercase, "-=", " \n", "0123456789")
    texts = ["".join(rng.choices(alphabet, k=30_001)) for alphabet in alphabets]
    assert encode_as_batch(vocabulary, texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_tokens_are_compatible_if_concatenation_encodes_to_same_pair(
    vocabulary, tokenizer
):
    pairs = np.random.default_rng(1).integers(0, 3000, (5000, 2))
    words = ("".join(map(tokenizer.id_to_token, pair)) for pair in pairs)
    retokenized = [
        [token.id for token in tokenizer.model.tokenize(word)] for word in words
    ]
    expected = [ids == pair for ids, pair in zip(retokenized, pairs.tolist())]
    assert vocabulary.compatible(*pairs.T).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_never_emits_token_unreachable_by_merges():
    a, b, c = b"abc"
    tokens = [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"abc"]
    merges = np.array([(b, c, 256), (a, b, 257), (257, c, 258)])
    assert encode_as_batch(Vocabulary(tokens, merges, {}), ["abc", "ab"]) == [
        [a, 256],
        [257],
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_sample_data_round_trip_matches_reference(spark, sample_data, tokenizer):
    expected = {}
    for doc_id, text in read_sample_column(sample_data, "documents", "text").items():
        ids = tokenizer.encode(text).ids
        expected[doc_id] = {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(packed(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
    assert collect_by_key(bpe_round_trip(spark, sample_data)) == expected


def test_edge_case_documents_round_trip(spark, vocabulary, tokenizer):
    decoded = decode(
        encode(make_documents_df(spark, make_edge_case_documents()), vocabulary),
        vocabulary,
    )
    expected = [
        {"doc_id": doc_id, "ids": tokenizer.encode(text or "").ids, "text": text or ""}
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(decoded.withColumn("ids", unpack_ids("ids")), expected)


def test_decode_matches_reference_tokenizer(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 60000], k=8) for _ in range(300)
    ]
    rows = [*enumerate(map(packed, id_sequences)), (-1, None)]
    decoded = decode(literal_rows(spark, "doc_id long, ids binary", rows), vocabulary)
    expected = dict(
        enumerate(tokenizer.decode_batch(id_sequences, skip_special_tokens=False))
    )
    assert collect_column_by_key(decoded, "doc_id", "text") == expected | {-1: ""}


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # The text intentionally contains invalid UTF-8.
    documents = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert decode(encode(documents, vocabulary), vocabulary).first().text == "a�b"


def test_empty_input(spark, vocabulary):
    assert (
        collect_rows(
            decode(encode(make_documents_df(spark, []), vocabulary), vocabulary)
        )
        == []
    )
