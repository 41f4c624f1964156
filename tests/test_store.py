"""Tests for store commits, table layers and scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rollbook.changes.users import rename_users
from rollbook.sources import store as store_module
from rollbook.sources.deliveries import (
    SchemaMismatch,
    delivery_path,
    validate_delivery_schema,
)
from rollbook.sources.literals import literal_rows
from rollbook.sources.scratch import get_scratch_dir
from rollbook.sources.spec import Table
from rollbook.sources.store import Store
from rollbook.sources.tables import KEY_CHANGES, NAME_LIST, USERS
from tests.support.tables import (
    collect_column_by_key,
    write_delivery,
    make_key_change,
    read_stored_table,
    user,
)

NOTES = Table.internal("notes", id="bigint", text="string")
TAGS = Table.internal("tags", id="bigint", text="string")


@pytest.fixture
def notes(spark):
    return lambda text_by_id: literal_rows(spark, NOTES.ddl, text_by_id.items())


@pytest.fixture
def contents(spark, store_dir):
    return lambda table=NOTES: collect_column_by_key(
        read_stored_table(spark, store_dir, table), "id", "text"
    )


def test_multi_table_commit_is_atomic_on_write_failure(
    spark, store_dir, notes, contents
):
    store = Store(spark, None, store_dir)
    with store.commit("first") as txn:
        txn.replace(NOTES, notes({1: "old"}))
        txn.replace(TAGS, notes({1: "old"}))
    with pytest.raises(Exception, match="disk full"), store.commit("second") as txn:
        txn.replace(NOTES, notes({1: "new"}))
        txn.replace(
            TAGS, spark.range(1).selectExpr("id", "raise_error('disk full') AS text")
        )
        txn.marks["progress"] = 1
    assert contents(NOTES) == contents(TAGS) == {1: "old"}
    assert store.current.marks == {}


def test_appends_and_patches_are_applied_and_compacted(
    spark, store_dir, notes, contents, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_WIDTH", 2)
    store = Store(spark, None, store_dir)
    steps = [
        (lambda txn: txn.append(NOTES, notes({1: "a", 2: "b"})), {1: "a", 2: "b"}),
        (
            lambda txn: txn.patch(NOTES, notes({2: None, 3: "c"})),
            {1: "a", 2: None, 3: "c"},
        ),
        (
            lambda txn: txn.patch(NOTES, notes({}), drops=notes({1: None})),
            {2: None, 3: "c"},
        ),
        (
            lambda txn: txn.append(NOTES, notes({1: "again"})),
            {1: "again", 2: None, 3: "c"},
        ),
        (lambda txn: txn.patch(NOTES, notes({3: "C"})), {1: "again", 2: None, 3: "C"}),
    ]
    for write, expected in steps:
        with store.commit("edit") as txn:
            write(txn)
        assert contents() == expected
    base_layer, compacted_layer = store.current.manifest["tables"]["notes"]["layers"]
    assert [base_layer] == store.snapshot(1).manifest["tables"]["notes"]["layers"]
    assert compacted_layer["level"] == 2


def test_commit_is_idempotent_per_delivery(
    spark, delivered, store_dir, notes, contents
):
    data_dir = delivered(key_changes=[make_key_change(1, "delete", 1)])

    def run_job() -> int:
        with Store(spark, data_dir, store_dir).commit("count", KEY_CHANGES) as txn:
            row_count = txn.read(NOTES).count()
            txn.append(NOTES, notes({row_count: "run"}))
        return row_count

    assert (run_job(), run_job()) == (0, 0)
    write_delivery(data_dir, KEY_CHANGES, [make_key_change(2, "delete", 2)])
    assert run_job() == 1
    assert contents() == {0: "run", 1: "run"}


def test_concurrent_writer_fails_without_overwriting_commit(
    spark, store_dir, notes, contents
):
    first_writer = Store(spark, None, store_dir)
    second_writer = Store(spark, None, store_dir)
    with first_writer.commit("first") as txn:
        txn.replace(NOTES, notes({1: "first"}))
    with pytest.raises(FileExistsError), second_writer.commit("second") as txn:
        txn.replace(NOTES, notes({1: "second"}))
    assert contents() == {1: "first"}


def test_copy_is_invalidated_when_source_table_is_rewritten(spark, store_dir, notes):
    store = Store(spark, None, store_dir)
    with store.commit("copy") as txn:
        txn.replace("sorted_notes", notes({}), copy_of=NOTES)
    assert store.current.holds("sorted_notes")
    with store.commit("edit") as txn:
        txn.append(NOTES, notes({1: "a"}))
    assert not store.current.holds("sorted_notes")


def test_summary_is_invalidated_by_any_source_change(spark, store_dir, notes):
    store = Store(spark, None, store_dir)
    with store.commit("summarise") as txn:
        txn.replace(NOTES, notes({1: "a"}))
        txn.replace("note_ids", notes({1: "a"}).select("id"), copy_of=NOTES)
    assert store.current.holds("note_ids")
    with store.commit("edit") as txn:
        txn.append(NOTES, notes({2: "b"}))
    assert not store.current.holds("note_ids")


def test_read_through_copy_includes_later_source_changes(
    spark, store_dir, notes, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_WIDTH", 2)
    store = Store(spark, None, store_dir)
    predicate = col("text") == "x"
    for write in (
        lambda txn: txn.append(NOTES, notes({1: "x", 2: "y"})),
        lambda txn: txn.append(NOTES, notes({3: "x", 4: "x"})),
        lambda txn: txn.replace("sorted_notes", txn.read(NOTES), copy_of=NOTES),
        lambda txn: txn.patch(NOTES, notes({2: "x", 3: "y"})),
        lambda txn: txn.append(NOTES, notes({5: "x"})),
    ):
        with store.commit("edit") as txn:
            write(txn)
    matched_df = store.current.read_through(NOTES, "sorted_notes", predicate).filter(
        predicate
    )
    assert store.current.holds("sorted_notes")
    assert set(collect_column_by_key(matched_df, "id", "text")) == {1, 2, 4, 5}


def test_job_preserves_session_config_except_time_zone(spark, delivered):
    session = spark.newSession()
    original_conf = session.conf.getAll
    rename_users(session, delivered(usuario=[user(1)])).collect()
    assert session.conf.getAll == original_conf | {"spark.sql.session.timeZone": "UTC"}


def test_first_append_initializes_table_from_delivery(spark, delivered, store_dir):
    data_dir = delivered(usuario=[user(1)])
    input_files = sorted(Path(data_dir).rglob("*"))
    with Store(spark, data_dir, store_dir).commit("add") as txn:
        txn.append(USERS, Store(spark, delivered(usuario=[user(2)])).read(USERS))
    users_df = read_stored_table(spark, store_dir, USERS)
    assert collect_column_by_key(users_df, "id_usuario", "username") == {
        1: "user1",
        2: "user2",
    }
    assert sorted(Path(data_dir).rglob("*")) == input_files


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    names = pa.table({"list_pos": ["1"], "nombre": ["Olvo"]})
    pq.write_table(names, delivery_path(str(tmp_path), NAME_LIST))
    with pytest.raises(
        SchemaMismatch, match="list_pos .* is string; apellido .* is missing"
    ):
        validate_delivery_schema(spark, str(tmp_path), NAME_LIST)


def test_write_job_fails_on_missing_column_instead_of_filling_nulls(spark, tmp_path):
    pq.write_table(pa.table({"id_usuario": [1]}), delivery_path(str(tmp_path), USERS))
    with pytest.raises(SchemaMismatch), Store(spark, str(tmp_path)).commit(
        "copy"
    ) as txn:
        txn.replace(USERS, txn.read(USERS))


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_scratch_dir_uses_configured_checkpoint_dir():
    assert get_scratch_dir(mock_cluster_session("hdfs:///shared/")) == "hdfs:///shared"


def test_cluster_scratch_dir_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_cluster_session(None))
