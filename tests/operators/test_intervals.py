import random

import pytest

from rollbook.operators.intervals import join_points_to_intervals
from rollbook.session import GROUP_ROWS_SETTING
from rollbook.sources.literals import literal_rows
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("group_rows", [5, 100_000])
def test_range_join_handles_ties_and_empty_or_reversed_intervals(
    spark, set_conf, group_rows
):
    set_conf(GROUP_ROWS_SETTING, group_rows)
    rng = random.Random(0)
    intervals = [
        (rng.choice("aaabc"), n, *rng.choices(range(20), k=2)) for n in range(100)
    ]
    points = [(rng.choice("aaabd"), n, rng.randrange(20)) for n in range(100)]

    matches_df = join_points_to_intervals(
        literal_rows(
            spark, "key string, interval_id bigint, start bigint, end bigint", intervals
        ),
        literal_rows(spark, "key string, point_id bigint, at bigint", points),
        ["key"],
    )
    expected = [
        {"interval_id": interval_id, "point_id": point_id}
        for key, interval_id, start, end in intervals
        for point_key, point_id, position in points
        if key == point_key and start <= position < end
    ]
    assert_same_rows(matches_df, expected)
