"""Key cardinality and distribution statistics, for choosing layouts and detecting skew."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.times import to_wall_clock
from rollbook.operators.joins import union_all
from rollbook.operators.text_keys import TextKeys
from rollbook.sources.spec import Table
from rollbook.sources.store import Store
from rollbook.sources.tables import ACCOUNT_CHANGES, CREDENTIALS, USERS

# Columns used in lookups, joins and filters.
_KEY_COLUMNS = {
    USERS: ("id_usuario", "username", "email", "activo", "estado", "apellido"),
    CREDENTIALS: ("id_credencial", "usuario_id", "estado", "ultima_sesion"),
}

# HLL sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# Per-task frequency sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 256


def key_cardinality(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return exact row, null and distinct counts for each key column."""
    store = Store(spark, data_dir, store_dir)
    text_keys = _build_text_keys(store)
    table_stats = []
    for table, columns in _KEY_COLUMNS.items():
        text_columns = _text_columns(table)
        aggs = {
            column: struct(
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
                count_distinct(
                    f"{column}_key" if column in text_columns else column
                ).alias("distinct_count"),
            )
            for column in columns
        }
        table_stats.append(
            _aggregate_per_column(
                table, text_keys.attach(store.read(table), *text_columns), aggs
            )
        )
    return union_all(table_stats)


def key_cardinality_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return approximate distinct counts for each key column. Only sketches are shuffled."""
    store = Store(spark, data_dir, store_dir)
    text_keys = _build_text_keys(store)
    table_stats = []
    for table, columns in _KEY_COLUMNS.items():
        aggs = {}
        for column in columns:
            if column in _text_columns(table):
                # The sketch ignores empty strings, so prefix every value to have them counted.
                value = concat(lit("#"), text_keys.comparable(column))
            else:
                value = when(isnotnull(column), xxhash64(column))
            estimate = hll_sketch_estimate(hll_sketch_agg(value, _SKETCH_BITS))
            aggs[column] = struct(
                count_if(isnull(column)).alias("null_count"),
                estimate.alias("distinct_estimate"),
            )
        table_stats.append(_aggregate_per_column(table, store.read(table), aggs))
    return union_all(table_stats)


def _text_columns(table: Table) -> list[str]:
    return [
        column for column in _KEY_COLUMNS[table] if table.field(column).type == "string"
    ]


def _build_text_keys(store: Store) -> TextKeys:
    return TextKeys(
        *(store.read(table).select(*_text_columns(table)) for table in _KEY_COLUMNS)
    )


def _aggregate_per_column(
    table: Table, df: DataFrame, aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate all columns in one scan, then unpivot to one row per column."""
    wide_df = df.agg(*(expr.alias(column) for column, expr in aggs.items()))
    long_df = wide_df.unpivot([], list(aggs), "column_name", "figures")
    return long_df.select(
        lit(table.name).alias("table_name"), "column_name", "figures.*"
    )


def last_login_range_bounds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    ranges: int = 16,
) -> DataFrame:
    """Return approximate last-login quantiles that split credentials into equal-sized ranges."""
    credentials = Store(spark, data_dir, store_dir).read(CREDENTIALS)
    quantiles = [k / ranges for k in range(1, ranges)]
    summary = credentials.agg(
        percentile_approx(
            to_wall_clock("ultima_sesion"), quantiles, _RANK_ACCURACY
        ).alias("bounds"),
        count("ultima_sesion").alias("logins"),
    )
    bounds = summary.selectExpr("posexplode(bounds) AS (index, upper_bound)", "logins")
    return bounds.selectExpr("index + 1 AS k", "upper_bound", "logins")


def hot_accounts_approx(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    share: float = 0.002,
) -> DataFrame:
    """Estimate which accounts make up at least `share` of the raw change feed.

    A single scan builds a frequent-items sketch whose frequency error is below `share / 4`.
    Filtering at `0.75 * share` therefore returns every hot account, and none with a frequency
    below `share / 2`.
    """
    changes = Store(spark, data_dir, store_dir).read(ACCOUNT_CHANGES)
    max_items_tracked = math.ceil(16 / share)
    num_candidates = math.ceil(2 / share)
    sketches = (
        changes.filter("id_usuario IS NOT NULL")
        .select(
            "id_usuario", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(id_usuario, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("changes"),
        )
    )
    # Group by a constant so that an empty feed, which has no sketches to combine, yields no row.
    top_k = sketches.groupBy(lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch), {num_candidates}) AS top"
        ),
        F.sum("changes").alias("changes"),
    )
    return (
        top_k.selectExpr("inline(top) AS (id_usuario, changes_estimate)", "changes")
        .filter(col("changes_estimate") >= col("changes") * (0.75 * share))
        .drop("changes")
    )
