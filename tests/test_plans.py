"""Tests for the query plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rollbook.changes.history import user_status_history
from rollbook.jobs import get_reference_sql
from rollbook.operators.joins import lookup_join
from rollbook.reports.accounts import latest_password_changes
from rollbook.reports.logins import sessions_between
from rollbook.reports.views import (
    SAFE_CREDENTIALS,
    reset_status_lookup,
    safe_credentials_view,
)
from rollbook.session import GROUP_ROWS_SETTING
from rollbook.transactions.conflicts import opposite_order_transactions
from tests.support.tables import NOON, assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(
    spark, set_conf, plan_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16KB")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) x"
    )
    joined = lookup_join(df, df.groupBy("key").count(), "key")
    result = (
        joined.groupBy("key")
        .agg(F.max("x"), F.max("count").alias("count"))
        .filter("count > 1")
    )
    assert [(row.key, row["count"]) for row in result.collect()] == [(0, 20_000)]
    assert "skew=true" in plan_of(result)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            spark.range(1), spark.range(1).selectExpr("CAST(id AS int) AS id"), "id"
        )


def test_view_lookup_pushes_filter_down_to_both_scans(spark, sample_data, plan_of):
    plan = plan_of(reset_status_lookup(spark, sample_data))
    assert "EqualTo(id_usuario,2)" in plan and "EqualTo(usuario_id,2)" in plan


def test_login_range_filter_is_pushed_down(spark, sample_data, plan_of):
    assert "GreaterThanOrEqual(ultima_sesion" in plan_of(
        sessions_between(spark, sample_data)
    )


def test_safe_view_prunes_secret_columns(spark, sample_data, plan_of):
    safe_credentials_view(spark, sample_data)
    assert not re.search("hash_password|salt", plan_of(spark.table(SAFE_CREDENTIALS)))


def test_top_n_query_avoids_full_sort(spark, sample_data, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        latest_password_changes(spark, sample_data)
    )


def test_chunked_history_scans_feed_once(
    spark, odd_data, set_conf, plan_of, monkeypatch
):
    def explain_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    set_conf(GROUP_ROWS_SETTING, 25)
    user_status_history(spark, odd_data)
    assert (
        "_carry_" in plans[-1] and "".join(plans).count("account_changes.parquet") == 1
    )


@pytest.mark.parametrize("narrow_users", [0, 3, 100])
def test_transaction_matching_strategies_return_same_pairs(
    spark, odd_data, narrow_users
):
    expected = run_sql(odd_data, get_reference_sql(opposite_order_transactions))
    assert expected
    actual = opposite_order_transactions(spark, odd_data, narrow_users=narrow_users)
    assert_same_rows(actual, expected)


def test_concurrent_transactions_with_same_write_order_are_not_paired(spark, delivered):
    # A pairwise comparison of these transactions would produce five billion pairs.
    txn_count = 100_000
    headers = (
        dict(tx_id=n, began_at=NOON, ended_at=NOON.replace(hour=13))
        for n in range(txn_count)
    )
    statements = (
        dict(
            seq=2 * n + position,
            tx_id=n,
            issued_at=NOON,
            kind="set_active",
            id_usuario=user_id,
        )
        for n in range(txn_count)
        for position, user_id in enumerate((1, 2) if n else (2, 1))
    )
    data_dir = delivered(txn_headers=headers, txn_statements=statements)
    pair_counts = (
        opposite_order_transactions(spark, data_dir)
        .groupBy("tx_a", "shared_users")
        .count()
    )
    assert list(map(tuple, pair_counts.collect())) == [(0, 2, txn_count - 1)]
