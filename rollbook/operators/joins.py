"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution broadcasts the lookup table if its runtime size allows, and otherwise
    splits skewed partitions of `df`. It only splits when both inputs come directly from a shuffle
    and nothing downstream relies on the join's partitioning. Adding the key's hash to the join
    keys ensures both, even when the lookup table is an aggregate over the same key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in join_keys):
        raise TypeError(
            f"{join_keys} must have the same types on both sides, or their hashes differ"
        )
    key_hash = xxhash64(*join_keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), ["_route", *join_keys], how
    )
    return joined.drop("_route")


def filter_to_key_range(
    history: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Filter `history` to the key range of `reference_df`, so the scan can skip other data."""
    return history.filter(
        col(key).between(*reference_df.agg(F.min(key), F.max(key)).first())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
