"""Detect write contention and potential deadlocks between transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from rollbook.functions.times import to_epoch_micros
from rollbook.operators.intervals import join_points_to_intervals
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.timeline import ChunkedWindow, previous_non_null, sum_before
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import TXN_HEADERS, TXN_STATEMENTS
from rollbook.transactions.statements import get_row_locks

# A transaction that writes more users than this is matched on single users instead of user pairs.
MAX_NARROW_TXN_USERS = 8


def write_contention_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, peak concurrent and contended row lock requests for each user.

    A request spans from a transaction's first write to the user until it ends (exclusive).
    """
    store = Store(spark, data_dir)
    locks = lookup_join(
        get_row_locks(store.read(TXN_STATEMENTS)),
        _get_transaction_intervals(store),
        "tx_id",
        "inner",
    )
    lock_events = materialize(
        locks.withColumn("start", to_epoch_micros("issued_at"))
        .filter("start < end")
        .selectExpr("id_usuario", "stack(2, start, 1, end, -1) AS (at, step)")
        .groupBy("id_usuario", "at")
        .agg(expr("count_if(step = 1) AS starting"), F.sum("step").alias("net"))
    )
    running_totals = ChunkedWindow(lock_events, ["id_usuario"], ["at"]).scan(
        lock_events, before=sum_before("net")
    )
    return running_totals.groupBy("id_usuario").agg(
        F.sum("starting").alias("claims"),
        expr("max(before + net) AS peak_claims"),
        expr("sum(IF(before + net > 1, starting, 0)) AS contended"),
    )


def opposite_order_transactions(
    spark: SparkSession, data_dir: str, *, narrow_users: int = MAX_NARROW_TXN_USERS
) -> DataFrame:
    """Return the pairs of overlapping transactions that wrote two users in opposite order.

    Such lock order inversions cause deadlocks. Transactions that share only one hot key are never
    paired in intermediate results. `narrow_users` affects only performance.
    """
    store = Store(spark, data_dir)
    locks = get_row_locks(store.read(TXN_STATEMENTS)).select(
        "tx_id", "id_usuario", "seq"
    )
    lock_counts = (
        locks.groupBy("tx_id").agg(count("*").alias("width")).filter("width > 1")
    )
    transactions = (
        _get_transaction_intervals(store)
        .join(lock_counts, "tx_id")
        .selectExpr("tx_id", "struct(width, tx_id, start, end) AS tx")
    )
    locks = materialize(lookup_join(locks, transactions, "tx_id", "inner"))

    # Expand each pair by the narrower transaction's users, then join to the wider one's locks.
    candidates = _find_overlapping_pairs(_build_lock_signatures(locks, narrow_users))
    narrower_locks = locks.selectExpr("tx_id AS narrower", "id_usuario", "seq")
    wider_locks = locks.selectExpr("tx_id AS wider", "id_usuario", "seq AS other_seq")
    candidate_locks = lookup_join(candidates, narrower_locks, "narrower", "inner")
    shared_users = materialize(
        lookup_join(candidate_locks, wider_locks, ["wider", "id_usuario"], "inner")
    )
    shared_users = ChunkedWindow(shared_users, ["narrower", "wider"], ["seq"]).scan(
        shared_users, other_before=previous_non_null("other_seq")
    )
    return (
        shared_users.groupBy(
            least("narrower", "wider").alias("tx_a"),
            greatest("narrower", "wider").alias("tx_b"),
        )
        .agg(
            count("*").alias("shared_users"),
            expr("any(other_seq < other_before) AS crossed"),
        )
        .filter("crossed")
        .drop("crossed")
    )


def _get_transaction_intervals(store: Store) -> DataFrame:
    """Return the `start` and `end` of each completed transaction, in epoch microseconds."""
    completed = store.read(TXN_HEADERS).filter("ended_at IS NOT NULL")
    return completed.select(
        "tx_id",
        to_epoch_micros("began_at").alias("start"),
        to_epoch_micros("ended_at").alias("end"),
    )


def _build_lock_signatures(locks: DataFrame, narrow_users: int) -> DataFrame:
    """Build the signatures (`low`, `high`, `side`, `tx`) used to generate candidate pairs.

    Conflicting transactions share a (`low`, `high`) join key with opposite `side` values.

    A narrow transaction emits each pair of its users, with `side` encoding the write order. A wide
    one would have too many pairs, so it emits single users, matched against every transaction's
    locks. Any conflict involves two users, so it can omit its hottest key.
    """
    is_narrow = col("tx.width") <= narrow_users
    pair_signatures = (
        locks.filter(is_narrow)
        .groupBy("tx")
        .agg(
            expr(
                "sort_array(collect_list(struct(seq, id_usuario))).id_usuario AS users"
            )
        )
        .selectExpr("tx", "users", "posexplode(users) AS (rank, later)")
        .selectExpr("tx", "later", "explode(slice(users, 1, rank)) AS earlier")
        .selectExpr(
            "least(earlier, later) AS low",
            "greatest(earlier, later) AS high",
            "earlier < later AS side",
            "tx",
        )
    )
    wide_locks = locks.filter(~is_narrow)
    hottest_keys = (
        lookup_join(
            wide_locks, locks.groupBy("id_usuario").count(), "id_usuario", "inner"
        )
        .groupBy("tx_id")
        .agg(expr("max(struct(count, id_usuario)).id_usuario AS id_usuario"))
    )
    probe_locks = wide_locks.join(hottest_keys, ["tx_id", "id_usuario"], "left_anti")
    single_user_exprs = ("id_usuario AS low", "id_usuario AS high", "tx")
    return union_all(
        [
            pair_signatures,
            probe_locks.selectExpr(*single_user_exprs, "true AS side"),
            locks.selectExpr(*single_user_exprs, "false AS side"),
        ]
    )


def _find_overlapping_pairs(signatures: DataFrame) -> DataFrame:
    """Return the `narrower` and `wider` ids of overlapping transactions with opposite signatures."""
    join_keys = ["low", "high"]
    signatures = materialize(signatures)
    sides_by_key = signatures.groupBy(*join_keys).agg(
        expr("min(side) != max(side) AS both")
    )
    signatures = materialize(
        lookup_join(signatures, sides_by_key.filter("both"), join_keys, "left_semi")
    )
    # If two transactions overlap, the start of one falls within the interval of the other.
    matches = join_points_to_intervals(
        signatures.selectExpr(
            *join_keys, "side", "tx AS interval_id", "tx.start", "tx.end"
        ),
        signatures.selectExpr(
            *join_keys, "NOT side AS side", "tx AS point_id", "tx.start AS at"
        ),
        [*join_keys, "side"],
    )
    overlapping = matches.filter(
        "interval_id != point_id AND interval_id.start < point_id.end"
    )
    return overlapping.selectExpr(
        "least(interval_id, point_id).tx_id AS narrower",
        "greatest(interval_id, point_id).tx_id AS wider",
    ).distinct()
