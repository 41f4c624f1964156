"""Plain string keys that are equal if and only if their texts are equal under the collation."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, explode, lit, when

from rollbook.functions.text import collated, fold_text, needs_collation
from rollbook.operators.joins import lookup_join, union_all
from rollbook.sources.scratch import materialize_to_parquet

# Up to this many uncommon values, comparing each text to them is cheaper than collated hashing.
_FEW_UNCOMMON = 8


def can_compare_folded(*dfs: DataFrame) -> bool:
    """Check in one scan whether folded comparison is exact for every value in the DataFrames."""
    return _explode_texts(dfs).agg(count_if(needs_collation("text"))).first()[0] == 0


class TextKeys:
    """Builds join keys for the text values in all columns of the given DataFrames.

    If every value uses a common alphabet, the key is the folded text. This takes one scan to check
    unless the caller passes `common`. Otherwise, distinct spellings are matched once under the
    collation, and any that equals an uncommon spelling uses it as its canonical key. Keys from
    different instances are not comparable.
    """

    def __init__(self, *dfs: DataFrame, common: bool | None = None):
        self._frames = dfs
        self._folds_suffice = can_compare_folded(*dfs) if common is None else common

    def attach(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add `<column>_key` for each column. Null text gets a null key."""
        if self._folds_suffice:
            return rows.withColumns(
                {f"{column}_key": fold_text(column) for column in columns}
            )
        for column in columns:
            rows = lookup_join(
                rows.withColumn("_spelling", _spelling(column)),
                self._twins,
                "_spelling",
            )
            rows = rows.withColumn(f"{column}_key", coalesce("_twin", "_spelling"))
            rows = rows.drop("_twin", "_spelling")
        return rows

    def comparable(self, column: str) -> Column:
        """Return the cheapest join-free expression that a sketch can count in place of the text."""
        return fold_text(column) if self._folds_suffice else collated(column)

    @cached_property
    def _twins(self) -> DataFrame:
        spellings = _explode_texts(self._frames).select(
            _spelling("text").alias("_spelling")
        )
        uncommon, count = materialize_to_parquet(
            _explode_texts(self._frames).filter(needs_collation("text")).distinct()
        )
        if count <= _FEW_UNCOMMON:
            uncommon_values = [text for (text,) in uncommon.collect()]
            spellings = spellings.filter(collated("_spelling").isin(uncommon_values))
        spellings = spellings.distinct().withColumn("text", collated("_spelling"))
        canonical = uncommon.groupBy(collated("text").alias("text")).agg(
            F.min("text").alias("_twin")
        )
        # Use a hash join: a sort-merge join would compute two collation keys per sort comparison.
        key_mapping = spellings.join(canonical.hint("shuffle_hash"), "text").filter(
            "_spelling != _twin"
        )
        return materialize_to_parquet(key_mapping.select("_spelling", "_twin"))[0]


def _explode_texts(dfs: Sequence[DataFrame]) -> DataFrame:
    return union_all(df.select(explode(array(*df.columns)).alias("text")) for df in dfs)


def _spelling(column: str) -> Column:
    return when(needs_collation(column), col(column)).otherwise(fold_text(column))


def with_text_keys(
    columns: Sequence[str], *dfs: DataFrame, common: bool | None = None
) -> list[DataFrame]:
    """Add `<column>_key` to each DataFrame for the given shared text columns."""
    keys = TextKeys(*(df.select(*columns) for df in dfs), common=common)
    return [keys.attach(df, *columns) for df in dfs]


def filter_candidate_matches(
    rows: DataFrame, columns: Sequence[str], search_df: DataFrame
) -> DataFrame:
    """Return a superset of the rows in which any of `columns` equals a value in `search_df`.

    A row with several matches is returned once. If `search_df` is small, `rows` is scanned once
    and only the matches are shuffled.
    """
    if not can_compare_folded(search_df):
        return rows
    search_keys, _ = materialize_to_parquet(
        _explode_texts([search_df]).select(fold_text("text").alias("_fold")).distinct()
    )
    exploded = rows.withColumn("_text", explode(array(*columns)))
    exploded = exploded.withColumn("_fold", fold_text("_text"))
    joined = lookup_join(
        exploded, search_keys.withColumn("_wanted", lit(True)), "_fold"
    )
    matches = joined.filter(col("_wanted") | needs_collation("_text"))
    return materialize_to_parquet(matches.select(*rows.columns).distinct())[0]


def merge_spellings(
    spelling_stats: DataFrame,
    column: str,
    group_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Merge per-spelling aggregates into one row per collated value, using its minimum spelling.

    Intended for low-cardinality columns: only the distinct values are collated, not every row.
    """
    merged = spelling_stats.groupBy(*group_by, collated(column).alias("_text")).agg(
        F.min(column).alias(column),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    return merged.drop("_text")
