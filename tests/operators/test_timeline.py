import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.operators.timeline import (
    ChunkedWindow,
    next_non_null,
    max_before,
    number_rows,
    previous_non_null,
    sum_before,
)
from rollbook.session import GROUP_ROWS_SETTING
from rollbook.sources.literals import literal_rows
from tests.support.tables import assert_same_rows, collect_column_by_key


def make_skewed_rows(count: int) -> list[tuple]:
    """Generate rows with mostly null values; about 1/3 share a hot key and 1/6 have a null key."""
    rng = random.Random(count)
    positions = [None, -(2**63), 2**63 - 1, *rng.sample(range(10**12), count - 3)]
    return [
        (
            rng.choice([7, 7, None, *rng.choices(range(50), k=3)]),
            position,
            rng.randrange(-9, 99) if rng.random() < 0.1 else None,
        )
        for position in positions
    ]


@pytest.mark.parametrize("group_rows", [1, 12, 100_000])
def test_running_aggregates_are_independent_of_chunk_boundaries(
    spark, set_conf, group_rows
):
    set_conf(GROUP_ROWS_SETTING, group_rows)
    rows = make_skewed_rows(600)
    df = literal_rows(spark, "key bigint, seq bigint, value bigint", rows)
    result_df = ChunkedWindow(df, ["key"], ["seq"]).scan(
        df,
        last=previous_non_null("value"),
        next=next_non_null("value"),
        highest=max_before("value"),
        total=sum_before("value"),
    )

    expected = []
    sorted_rows = sorted(rows, key=lambda row: (row[1] is not None, row[1]))
    for index, (key, seq, value) in enumerate(sorted_rows):
        preceding, following = (
            [row[2] for row in window_rows if row[0] == key and row[2] is not None]
            for window_rows in (sorted_rows[:index], sorted_rows[index + 1 :])
        )
        expected.append(
            {"key": key, "seq": seq, "value": value}
            | {
                "last": preceding[-1] if preceding else None,
                "next": following[0] if following else None,
            }
            | {"highest": max(preceding, default=None), "total": sum(preceding)}
        )
    assert_same_rows(result_df.drop("_chunk"), expected)


def test_hot_key_is_split_into_chunks_near_configured_size(spark, set_conf):
    set_conf(GROUP_ROWS_SETTING, 1_000)
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id * id AS seq"
    )
    result_df = ChunkedWindow(df, ["key"], ["seq"]).scan(df, earlier=sum_before(lit(1)))
    max_chunk_rows = (
        result_df.groupBy("key", "_chunk").count().agg(F.max("count")).first()[0]
    )
    assert max_chunk_rows < 2_500
    assert result_df.agg(F.max("earlier")).first()[0] == 29_999


def test_query_plan_stays_small_with_thousands_of_chunks(spark, set_conf, capsys):
    set_conf(GROUP_ROWS_SETTING, 10)
    numbered_df = number_rows(spark.range(50_000), ["id"], "number")
    assert numbered_df.filter("number != id + 1").isEmpty()
    numbered_df.explain()
    assert len(capsys.readouterr().out) < 200_000


def test_chunk_boundaries_can_come_from_another_dataframe(spark, set_conf):
    set_conf(GROUP_ROWS_SETTING, 10)
    full_df = spark.range(1_000).selectExpr("0 AS key", "id AS seq")
    sparse_df = full_df.filter("seq IN (3, 500, 999)")
    result_df = ChunkedWindow(full_df, ["key"], ["seq"]).scan(
        sparse_df, last=previous_non_null("seq")
    )
    assert collect_column_by_key(result_df, "seq", "last") == {
        3: None,
        500: 3,
        999: 500,
    }


def test_row_numbers_are_consecutive_and_follow_sort_order(spark, set_conf):
    set_conf(GROUP_ROWS_SETTING, 40)
    df = spark.range(1_000).selectExpr("-id AS seq").repartition(7)
    numbered_df = number_rows(
        df, ["seq"], "number", after=2**40, only=col("seq") % 2 == 0
    )
    expected = dict.fromkeys(range(-999, 1))
    expected |= {
        seq: 2**40 + rank for rank, seq in enumerate(range(-998, 1, 2), start=1)
    }
    assert collect_column_by_key(numbered_df, "seq", "number") == expected
