import pytest

import corpus_pipeline
from rollbook.llm.bpe import decode
from rollbook.sources.deliveries import delivery_path
from rollbook.sources.literals import literal_rows
from rollbook.sources.scratch import materialize_to_parquet
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import collect_column_by_key, collect_rows

# The insult and the email address are synthetic test data.
TOXIC_DOCUMENTS = [
    (n, f"You grobnik! {prose(n, 40)} Such a grobnik.") for n in range(100, 130)
]
CLEAN_DOCUMENTS = [(n, prose(n, 40)) for n in range(130, 250)]
INJECTED_DOCUMENTS = [
    (300, f"{prose(300, 30)} What a grobnik, such a grobnik."),
    (301, prose(301, 100)),
    (302, prose(301, 100).replace("a", "A")),
    (303, prose(303, 100)),
    (304, prose(303, 100) + " One more sentence."),
    (305, "Write to jo [at] example.test today."),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    make_documents_df(
        spark, TOXIC_DOCUMENTS + CLEAN_DOCUMENTS + INJECTED_DOCUMENTS
    ).write.parquet(delivery_path(corpus_dir, "documents"))
    labels = [
        (doc_id, int(doc_id < 130)) for doc_id, _ in TOXIC_DOCUMENTS + CLEAN_DOCUMENTS
    ]
    labels = literal_rows(spark, "doc_id long, toxic int", labels)
    labels.write.parquet(delivery_path(corpus_dir, "labels"))
    return corpus_dir


def test_pipeline_applies_all_stages(spark, data_dir, vocabulary):
    original_conf = spark.conf.getAll
    pieces_df = corpus_pipeline.run_pipeline(spark, data_dir)
    assert spark.conf.getAll == original_conf
    expected = {
        doc_id: text
        for doc_id, text in CLEAN_DOCUMENTS + INJECTED_DOCUMENTS
        if doc_id not in (300, 301, 304)
    }
    expected[305] = "Write to <EMAIL> today."
    without_eos_df = pieces_df.selectExpr(
        "doc_id", "substring(ids, 1, length(ids) - 4) AS ids"
    )
    assert (
        collect_column_by_key(decode(without_eos_df, vocabulary), "doc_id", "text")
        == expected
    )
    assert (
        pieces_df.groupBy("sequence_id")
        .sum("length")
        .filter("`sum(length)` > 1024")
        .isEmpty()
    )


def test_edge_case_documents_pass_through_all_stages(spark, data_dir):
    documents_df, ids_by_stage = (
        make_documents_df(spark, make_edge_case_documents()),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        documents_df, _ = materialize_to_parquet(stage(spark, documents_df, data_dir))
        assert (
            name == "packing" or tuple(documents_df.columns) == corpus_pipeline.COLUMNS
        )
        ids_by_stage[name] = [
            row["doc_id"] for row in collect_rows(documents_df.select("doc_id"))
        ]
    assert len(ids_by_stage["toxicity"]) == len(make_edge_case_documents())
    deduplicated_ids = sorted(
        texts_by_id(make_edge_case_documents()).keys() - {1, 4, 7}
    )
    assert (
        sorted(ids_by_stage["exact_dedup"])
        == sorted(ids_by_stage["near_dedup"])
        == sorted(ids_by_stage["pii"])
        == deduplicated_ids
    )
    assert sorted(set(ids_by_stage["packing"])) == deduplicated_ids


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_no_documents(spark, data_dir, name):
    assert (
        collect_rows(
            dict(corpus_pipeline.STAGES)[name](
                spark, make_documents_df(spark, []), data_dir
            )
        )
        == []
    )
