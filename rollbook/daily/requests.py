"""Merge all feeds into one ordered sequence of requests.

Within a day, feeds apply in this order: new users, new credentials, account changes, activation
calls, transactions, and finally deletions and id changes. Each feed's own order is preserved.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, to_date, when

from rollbook.changes.rules import CREDENTIAL_KINDS, is_kind
from rollbook.functions.times import to_epoch_micros
from rollbook.operators.joins import filter_to_key_range, lookup_join, union_all
from rollbook.operators.timeline import deduplicate_and_number
from rollbook.operators.updates import first_per_key
from rollbook.sources import tables
from rollbook.sources.deliveries import list_delivered_files, read_files
from rollbook.sources.literals import literal_rows
from rollbook.sources.scratch import materialize_to_parquet
from rollbook.sources.spec import Table
from rollbook.sources.store import Draft, Store

# The outcome of every processed request.
LEDGER = Table.internal(
    "feed_ledger", feed="string", feed_seq="bigint", day="date", outcome="string"
)
# Requests that are not yet due, and writes of open transactions, which have a null `day`.
PENDING_REQUESTS = Table.internal(
    "waiting_requests",
    day="date",
    feed="string",
    feed_seq="bigint",
    turn="int",
    changed_at="timestamp_ntz",
    kind="string",
    nuevo_activo="boolean",
    attempt_states="array<string>",
    **dict.fromkeys(
        ("id_usuario", "new_id", "group_id", "tx_id", "committed_at"), "bigint"
    ),
    **dict.fromkeys(("new_value", "new_salt", "estado"), "string"),
    **dict.fromkeys(("username", "nombre", "apellido", "email"), "string"),
)
_PROCESSED_FILES = Table.internal(
    "feed_files", feed="string", path="string", size="bigint", modified="bigint"
)
_ENDED_TRANSACTIONS = Table.internal(
    "ended_transactions", tx_id="bigint", ended_at="timestamp_ntz", outcome="string"
)

# Sorting by these columns gives the order in which requests apply.
REQUEST_ORDER = ("day", "turn", "committed_at", "tx_id", "feed_seq")
REQUEST_KEY = ["feed", "feed_seq"]


class Inbox:
    """Incremental reader for unprocessed feed files and requests left pending by earlier runs."""

    def __init__(self, store: Store):
        self._store = store
        self.unread = [
            (table.name, *file)
            for table in (*_FEED_NORMALISERS, tables.TXN_HEADERS)
            for file in list_delivered_files(store.spark, store.data_dir, table)
        ]
        if store.current.holds(_PROCESSED_FILES):
            processed_files = store.read(_PROCESSED_FILES)
            self.unread = (
                self._unread_files()
                .join(processed_files, processed_files.columns, "left_anti")
                .collect()
            )
        self._ended = _ENDED_TRANSACTIONS.conform(
            self._read(tables.TXN_HEADERS).filter("ended_at IS NOT NULL")
        )

    def pending(self, first_open_day: date | None, today: date) -> DataFrame:
        """Return deduplicated requests not yet in the ledger, with the `day` on which each applies.

        A no-op request, such as a rolled-back write, has a null `kind`. `seq` increases in the
        order in which the requests apply.
        """
        feed_dfs = {feed: self._read(feed) for feed in _FEED_NORMALISERS}
        incoming = union_all(
            _normalise_feed(feed, rows) for feed, rows in feed_dfs.items()
        )
        new_requests = [
            _normalise_feed(feed, self._new(feed, rows))
            for feed, rows in feed_dfs.items()
        ]
        backlog = self._store.read(PENDING_REQUESTS).drop("day")
        watermark_day = expr(
            _build_watermark_day_sql(union_all([incoming, backlog]), today)
        )
        # If a pending request is redelivered, keep the newer copy.
        backlog = backlog.join(
            incoming.select(*REQUEST_KEY).distinct(), REQUEST_KEY, "left_anti"
        )
        requests = union_all([*new_requests, backlog])
        if self._store.current.holds(PENDING_REQUESTS):
            # After the first run the plan contains joins, which numbering would keep recomputing.
            requests, _ = materialize_to_parquet(requests, compact=True)
        requests = self._with_transaction_ends(requests)
        effective_day = greatest(
            to_date("changed_at"), watermark_day, lit(first_open_day)
        )
        requests = requests.withColumn(
            "day", when(isnotnull("changed_at"), effective_day)
        )
        return materialize_to_parquet(
            deduplicate_and_number(requests, REQUEST_ORDER, "seq"), compact=True
        )[0]

    def mark_read(self, commit: Draft) -> None:
        """Record the files as processed.

        The same commit must store their requests, either as applied or as pending.
        """
        if self.unread:
            commit.append(_PROCESSED_FILES, self._unread_files())
            commit.append(_ENDED_TRANSACTIONS, self._ended)

    def _unread_files(self) -> DataFrame:
        return literal_rows(self._store.spark, _PROCESSED_FILES.ddl, self.unread)

    def _read(self, table: Table) -> DataFrame:
        paths = [path for feed, path, *_ in self.unread if feed == table.name]
        return read_files(self._store.spark, table, paths)

    def _new(self, feed: Table, rows: DataFrame) -> DataFrame:
        if not self._store.current.holds(LEDGER):
            return rows
        processed = self._store.read(LEDGER).filter(col("feed") == feed.name)
        processed = filter_to_key_range(
            processed.selectExpr(f"feed_seq AS {feed.key}"), rows, feed.key
        )
        return rows.join(processed, feed.key, "left_anti")

    def _with_transaction_ends(self, requests: DataFrame) -> DataFrame:
        """Set each write's timestamp to its transaction's end time, null until a header has one."""
        is_write = col("feed") == tables.TXN_STATEMENTS.name
        writes = requests.filter(is_write)
        ended_txns = self._ended
        if self._store.current.holds(_ENDED_TRANSACTIONS):
            ended_txns = ended_txns.union(
                filter_to_key_range(
                    self._store.read(_ENDED_TRANSACTIONS), writes, "tx_id"
                )
            )
        writes = lookup_join(
            writes, first_per_key(ended_txns, "tx_id", "ended_at"), "tx_id"
        ).withColumns(
            {
                "changed_at": col("ended_at"),
                "committed_at": to_epoch_micros("ended_at"),
                "kind": expr("IF(ended_at IS NULL OR outcome = 'COMMIT', kind, NULL)"),
            }
        )
        writes, _ = materialize_to_parquet(
            writes.drop("ended_at", "outcome"), compact=True
        )
        return union_all([requests.filter(~is_write), writes])


def _build_watermark_day_sql(requests: DataFrame, today: date) -> str:
    """Build SQL for each request's watermark: the latest day seen so far in its feed.

    Source clocks may lag, so a request never applies on an earlier day than a preceding request in
    its feed or another member of its group. Future timestamps are invalid and don't advance the
    watermark, so they can't delay other requests.
    """
    dated_requests = requests.withColumn("day", to_date("changed_at")).filter(
        "tx_id IS NULL"
    )
    groups = dated_requests.filter(col("day") <= today).groupBy(
        "feed", "group_id", expr("IF(group_id IS NULL, day, NULL)")
    )
    day_starts = groups.agg(
        F.max("day").alias("day"), F.min("feed_seq").alias("feed_seq")
    )
    day_starts = (
        day_starts.groupBy("feed", "day")
        .agg(F.min("feed_seq").alias("feed_seq"))
        .collect()
    )
    boundaries = {feed.name: [(0, date.min)] for feed in _FEED_NORMALISERS}
    for feed, day, feed_seq in sorted(
        day_starts, key=lambda row: (row.feed_seq, row.day)
    ):
        if day > boundaries[feed][-1][1]:
            boundaries[feed].append((feed_seq, day))
    cases = " ".join(
        f"WHEN '{feed}' THEN {_build_binary_search_sql(feed_boundaries)}"
        for feed, feed_boundaries in boundaries.items()
    )
    return f"CASE feed {cases} END"


def _build_binary_search_sql(boundaries: Sequence[tuple[int, date]]) -> str:
    """Build a SQL binary search for the day of the last boundary at or before `feed_seq`."""
    if len(boundaries) == 1:
        return f"DATE '{boundaries[0][1]}'"
    mid = len(boundaries) // 2
    return f"IF(feed_seq < {boundaries[mid][0]}, {_build_binary_search_sql(boundaries[:mid])}, {_build_binary_search_sql(boundaries[mid:])})"


def _normalise_feed(feed: Table, rows: DataFrame) -> DataFrame:
    requests = _FEED_NORMALISERS[feed](rows.withColumnRenamed(feed.key, "feed_seq"))
    return requests.withColumns(
        {"feed": lit(feed.name), "turn": lit(list(_FEED_NORMALISERS).index(feed))}
    )


def _normalise_new_users(rows: DataFrame) -> DataFrame:
    user_columns = ("username", "nombre", "apellido", "email", "estado")
    return rows.selectExpr(
        "feed_seq", "received_at AS changed_at", "'new_user' AS kind", *user_columns
    )


def _normalise_new_credentials(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "feed_seq",
        "received_at AS changed_at",
        "'new_credential' AS kind",
        "usuario_id AS id_usuario",
        "estado",
        "hash_password AS new_value",
        "salt AS new_salt",
    )


def _normalise_account_changes(rows: DataFrame) -> DataFrame:
    is_known_kind = is_kind("first_name", "user_status", "email", *CREDENTIAL_KINDS)
    return rows.withColumn("kind", when(is_known_kind, col("kind")))


def _normalise_activation_calls(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "feed_seq",
        "called_at AS changed_at",
        "'set_active' AS kind",
        "id_usuario",
        "CAST(nuevo_activo AS string) AS new_value",
        "nuevo_activo",
        "attempt_states",
    )


def _normalise_transaction_writes(rows: DataFrame) -> DataFrame:
    return rows.filter(is_kind("set_name", "set_active")).selectExpr(
        "feed_seq",
        "IF(kind = 'set_name', 'first_name', kind) AS kind",
        "id_usuario",
        "IF(kind = 'set_name', nombre, CAST(activo AS string)) AS new_value",
        "tx_id",
    )


def _normalise_key_changes(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("kind", when(is_kind("delete", "rekey"), col("kind")))
    return rows.withColumnRenamed("requested_at", "changed_at")


# The feeds in processing order, each mapped to the function that converts its rows to requests.
_FEED_NORMALISERS = {
    tables.USER_BATCH: _normalise_new_users,
    tables.CREDENTIAL_BATCH: _normalise_new_credentials,
    tables.ACCOUNT_CHANGES: _normalise_account_changes,
    tables.ACTIVATION_CALLS: _normalise_activation_calls,
    tables.TXN_STATEMENTS: _normalise_transaction_writes,
    tables.KEY_CHANGES: _normalise_key_changes,
}
