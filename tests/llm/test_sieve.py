import pytest

from rollbook.llm.sieve import sieve


# Five IDs per filter word give a false positive rate of about 1.4%.
@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (200, 1_170)])
def test_sieve_preserves_all_rows_regardless_of_filter_size(spark, words, most):
    df = spark.range(10_000).selectExpr("int(id) AS id")
    split_dfs = sieve(df, spark.range(0, 10_000, 10), words)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert (
        set(range(0, 10_000, 10)) <= set(candidate_ids) and len(candidate_ids) <= most
    )
