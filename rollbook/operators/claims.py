"""Allocate unique keys in request order. A request acquires all of its keys or none of them.

A claim is a (`position`, `holder`, `key`) row, where `holder` and `key` are plain strings. Claims
with the same position form one request by one holder. The request is rejected if another holder
has any of its keys at that point. A rejected request never blocks other requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, nullif, struct

from rollbook.operators import kernels
from rollbook.operators.contention import resolve_conflicts
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.sieve import sieve
from rollbook.operators.timeline import (
    ChunkedWindow,
    next_non_null,
    previous_non_null,
    sum_before,
)
from rollbook.sources.scratch import materialize, materialize_to_parquet

_MAX_POSITION = 2**63 - 1
_CLAIM_COLUMNS = ("position", "holder", "key")


def find_rejected_inserts(claims_df: DataFrame) -> DataFrame:
    """Return the rejected `position`s when each request is a new holder that never releases keys.

    The claims don't need a `holder` column, and claims on uncontended keys may be omitted.
    """
    claims_df = claims_df.selectExpr(
        "position", "CAST(position AS string) AS holder", "key"
    )
    return _find_rejected_positions(claims_df, claims_df.drop("position").limit(0))


def find_rejected_updates(claims_df: DataFrame, held_keys_df: DataFrame) -> DataFrame:
    """Return the rejected `position`s when a granted request releases its holder's previous key.

    `held_keys_df` contains the initial (`holder`, `key`) pairs. A claim with a null key only
    releases the previous one. A holder with several keys at once must make no further requests.
    Both DataFrames are read more than once.
    """
    # Most held keys are never claimed, so filter them out to avoid shuffling them.
    key_hash_sql = "xxhash64(key) AS digest"
    held_keys_df, _ = sieve(
        held_keys_df.selectExpr("*", key_hash_sql), claims_df.selectExpr(key_hash_sql)
    )
    contended_df = materialize(
        _find_contended_claims(union_all([claims_df, held_keys_df.drop("digest")]))
    )
    releases_df = contended_df.selectExpr("ends AS position", "holder").distinct()
    return _find_rejected_positions(
        union_all([contended_df.select(*_CLAIM_COLUMNS), releases_df]).filter(
            "position IS NOT NULL"
        ),
        contended_df.filter("position IS NULL").select("holder", "key"),
    )


def _find_contended_claims(df: DataFrame) -> DataFrame:
    """Return contended claims and held keys, each with its latest release position (`ends`).

    A request for uncontended keys always succeeds and releases its holder's previous keys. The
    segments between such requests count as separate holders, so a hot holder links few claims.
    """
    contended_keys_df = (
        df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(expr("min(holder) != max(holder) AND count(position) > 0 AS contested"))
        .filter("contested")
    )
    df = lookup_join(df, contended_keys_df, "key")
    df = materialize(df.filter("contested OR position IS NOT NULL"))
    requests_df = df.groupBy("holder", "position").agg(
        expr("count(contested) = 0 AS certain")
    )
    segments_df = ChunkedWindow(df, ["holder"], ["position"]).scan(
        requests_df, ends=next_non_null(expr("IF(certain, position, NULL)"))
    )
    # Initially held keys have a null position, so wrap it in a struct for a null-safe join.
    null_safe_position = struct("position")
    segments_df = segments_df.filter("NOT certain").select(
        "holder", null_safe_position.alias("moment"), "ends"
    )
    contended_df = df.filter("contested").withColumn("moment", null_safe_position)
    return lookup_join(
        contended_df, segments_df, ["holder", "moment"], "inner"
    ).selectExpr("position", "concat_ws('@', holder, ends) AS holder", "key", "ends")


def _find_rejected_positions(
    claims_df: DataFrame, held_keys_df: DataFrame
) -> DataFrame:
    granted_df = (
        resolve_conflicts(_UniqueKeyResolver(), claims_df, held_keys_df)
        .select("position")
        .distinct()
    )
    return (
        claims_df.select("position")
        .distinct()
        .join(granted_df, "position", "left_anti")
    )


class _UniqueKeyResolver:
    """Conflict resolver for unique keys. The state is the current (`holder`, `key`) pairs."""

    def drop_hopeless(self, pending: DataFrame, state: DataFrame) -> DataFrame:
        # A holder keeps its keys at least until its own next request.
        held_keys_df = lookup_join(state, _get_next_requests(pending), "holder")
        held_until = expr(f"max(coalesce(position - 1, {_MAX_POSITION})) AS held_until")
        blocked_df = lookup_join(
            pending, held_keys_df.groupBy("key").agg(held_until), "key", "inner"
        )
        blocked_df = (
            blocked_df.filter("position <= held_until").select("position").distinct()
        )
        return lookup_join(pending, blocked_df, "position", "left_anti")

    def links(self, pending: DataFrame, state: DataFrame) -> DataFrame:
        releasable_df = lookup_join(
            state, _get_next_requests(pending), "holder", "inner"
        )
        return union_all([pending, releasable_df]).selectExpr(
            "position",
            "'holder ' || holder AS a",
            "coalesce('key ' || key, 'holder ' || holder) AS b",
        )

    def accept(self, requests: DataFrame, state: DataFrame) -> DataFrame:
        return self.drop_hopeless(requests, state)

    def at_best(self, pending: DataFrame) -> DataFrame:
        return pending

    def replay(
        self, requests: DataFrame, state: DataFrame, assumed: DataFrame | None
    ) -> DataFrame:
        if assumed is None:
            group_cols = []
            held_keys_df = state.withColumnRenamed("key", "held_key")
            holder_counts_df = state.groupBy("key").agg(count("*").alias("holders"))
        else:
            group_cols = ["group"]
            held_keys_df, holder_counts_df = _get_group_start_state(
                requests, union_all([state, assumed])
            )
        enriched_df = lookup_join(requests, held_keys_df, [*group_cols, "holder"])
        enriched_df = lookup_join(
            enriched_df, holder_counts_df, [*group_cols, "key"]
        ).fillna(0, ["holders"])
        schema = requests.select(*_CLAIM_COLUMNS).schema
        return kernels.run_per_group(
            enriched_df, ["position"], kernels.grant_in_order, schema
        )

    def advance(self, state: DataFrame, accepted: DataFrame) -> DataFrame:
        latest_df = accepted.groupBy("holder").agg(F.max("position").alias("position"))
        unchanged_df = lookup_join(
            state, latest_df.select("holder"), "holder", "left_anti"
        )
        acquired_df = lookup_join(
            accepted, latest_df, ["holder", "position"], "left_semi"
        )
        return union_all(
            [unchanged_df, acquired_df.filter("key IS NOT NULL").drop("position")]
        )


def _get_next_requests(pending: DataFrame) -> DataFrame:
    return pending.groupBy("holder").agg(F.min("position").alias("position"))


def _get_group_start_state(
    requests_df: DataFrame, grants_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each holder's `held_key` and each key's `holders` count as of each group's start.

    Grants with a null position are the initial state. Any other grant implies that the key was
    free, so only the latest one counts, and an incorrectly assumed grant has no lasting effect.
    """

    def build_lookup_rows(column: str) -> DataFrame:
        lookup_df = requests_df.selectExpr(
            "group", column, "group AS position", "false AS is_grant"
        )
        return lookup_df.distinct()

    order_cols = ["position", "is_grant"]
    events_df = union_all(
        [grants_df.withColumn("is_grant", lit(True)), build_lookup_rows("holder")]
    )
    by_holder_df, _ = materialize_to_parquet(
        ChunkedWindow(events_df, ["holder"], [*order_cols, "key"]).scan(
            events_df,
            had=previous_non_null(expr("IF(is_grant, struct(key), NULL)")),
            next_grant=next_non_null(expr("IF(is_grant, position, NULL)")),
        )
    )
    intervals_df = by_holder_df.filter("is_grant").withColumn(
        "ends", nullif("next_grant", "position")
    )
    initial_holder_deltas_df = (
        intervals_df.filter("position IS NULL")
        .selectExpr(
            "key", "is_grant", "stack(2, position, 1, ends, -1) AS (position, step)"
        )
        .filter("step = 1 OR position IS NOT NULL")
        .groupBy("key", *order_cols)
        .agg(F.sum("step").alias("step"))
    )
    later_grants_df = intervals_df.filter("position IS NOT NULL")
    later_grants_df = later_grants_df.selectExpr(
        "key", *order_cols, "struct(ends) AS tenure"
    )
    events_df = union_all(
        [initial_holder_deltas_df, later_grants_df, build_lookup_rows("key")]
    ).filter("key IS NOT NULL")
    by_key_df = ChunkedWindow(events_df, ["key"], order_cols).scan(
        events_df, remaining=sum_before("step"), latest=previous_non_null("tenure")
    )
    holder_count_sql = "IF(latest IS NULL, remaining, IF(latest.ends < position, 0, 1))"
    return (
        by_holder_df.filter("NOT is_grant").selectExpr(
            "group", "holder", "had.key AS held_key"
        ),
        by_key_df.filter("NOT is_grant").selectExpr(
            "group", "key", f"{holder_count_sql} AS holders"
        ),
    )
