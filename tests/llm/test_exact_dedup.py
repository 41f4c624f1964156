import hashlib

from pyspark.sql.functions import md5

from rollbook.llm.exact_dedup import content_defined_chunks, find_exact_duplicates
from rollbook.llm.queries import exact_dedup
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    make_edge_case_documents,
    prose,
    collect_by_key,
    run_reference_sql,
)
from tests.support.tables import assert_same_rows, collect_column_by_key, collect_rows


def reference_exact_dedup(documents):
    texts = {
        doc_id: text.encode().lower() for doc_id, text in texts_by_id(documents).items()
    }
    expected = {}
    for doc_id, text in texts.items():
        group = [other_id for other_id in texts if texts[other_id] == text]
        expected[doc_id] = {
            "keep_id": max(group),
            "group_size": len(group),
            "kept": doc_id == max(group),
            "text_sha256": hashlib.sha256(text).hexdigest(),
        }
    return expected


def test_sample_data_matches_reference_sql(spark, sample_data):
    assert_same_rows(
        exact_dedup(spark, sample_data), run_reference_sql(exact_dedup, sample_data)
    )


def test_edge_case_documents(spark):
    actual = collect_by_key(
        find_exact_duplicates(
            make_documents_df(spark, make_edge_case_documents())
        ).drop("recipe")
    )
    assert actual == reference_exact_dedup(make_edge_case_documents())
    assert [actual[doc_id]["keep_id"] for doc_id in (1, 4, 7, -(2**63))] == [
        2,
        5,
        8,
        -(2**63),
    ]


def test_fingerprint_collisions_and_reordered_chunks_are_not_duplicates(spark):
    lines = prose(1, 3000).splitlines(keepends=True)
    texts = [
        "".join(lines),
        "".join(lines),
        "".join(lines[40:] + lines[:40]),
        "".join(lines) + ".",
    ]
    documents = [*make_edge_case_documents(), *enumerate(texts, 100)]
    result = find_exact_duplicates(
        make_documents_df(spark, documents),
        fingerprint=lambda chunk: md5(chunk)[1:1].cast("binary"),
    )
    assert collect_by_key(result.drop("recipe")) == reference_exact_dedup(documents)


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = prose(2, 5000)
    documents = make_documents_df(
        spark, [(1, text), (2, "A new first line.\n" + text), (3, "😀" * 300_000)]
    )
    chunks = collect_column_by_key(
        documents.withColumn("chunks", content_defined_chunks("text")),
        "doc_id",
        "chunks",
    )
    assert "".join(chunks[1]) == text
    assert len(chunks[1]) > 10 and len(set(chunks[1]) - set(chunks[2])) <= 1
    assert (
        "".join(chunks[3]) == "😀" * 300_000 and max(map(len, chunks[3])) <= 256 * 512
    )


def test_empty_input(spark):
    assert collect_rows(find_exact_duplicates(make_documents_df(spark, []))) == []
