"""Read visibility under transaction isolation levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by

from rollbook.functions.times import to_epoch_micros
from rollbook.operators.constraints import is_accepted
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.timeline import ChunkedWindow, next_non_null, previous_non_null
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import TXN_HEADERS, TXN_STATEMENTS, USERS
from rollbook.transactions.statements import IS_COMMITTED, validate_writes


def reads_by_isolation_level(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the first name visible to each read and its source write (null for a stored name).

    A read sees its own transaction's latest prior write. Otherwise it sees what others had
    committed as of the read under READ COMMITTED, or as of its transaction's first read under
    other isolation levels.
    """
    store = Store(spark, data_dir, store_dir)
    statements = _with_own_writes(store.read(TXN_STATEMENTS), store.read(TXN_HEADERS))
    own_write_reads = statements.filter(
        "kind = 'read' AND own IS NOT NULL"
    ).withColumnRenamed("own", "seen")
    return _resolve_visible_names(
        union_all([own_write_reads, _join_committed_writes(statements)]),
        store.read(USERS),
    )


def non_repeatable_reads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find repeated reads of a user where another transaction's commit changed the first name.

    This can only happen under READ COMMITTED. Returns the later read along with the preceding one.
    """
    store = Store(spark, data_dir, store_dir)
    statements = _with_own_writes(store.read(TXN_STATEMENTS), store.read(TXN_HEADERS))
    reads = materialize(
        _resolve_visible_names(_join_committed_writes(statements), store.read(USERS))
    )
    reads_with_previous = ChunkedWindow(reads, ["tx_id", "id_usuario"], ["seq"]).scan(
        reads,
        cheap=True,
        earlier_seq=previous_non_null("seq"),
        earlier_nombre=previous_non_null("nombre"),
    )
    changed = reads_with_previous.filter("nombre != earlier_nombre")
    return changed.select(*reads.columns, "earlier_seq", "earlier_nombre")


def _resolve_visible_names(reads: DataFrame, users: DataFrame) -> DataFrame:
    """Return reads of stored users with the `seen` write's name, falling back to the stored one."""
    return lookup_join(
        reads, users.select("id_usuario", "nombre"), "id_usuario", "inner"
    ).selectExpr(
        "seq",
        "tx_id",
        "id_usuario",
        "coalesce(seen.nombre, nombre) AS nombre",
        "seen.seq AS source_seq",
    )


def _with_own_writes(statements: DataFrame, headers: DataFrame) -> DataFrame:
    """Return reads and valid name writes, annotated with their own transaction's adjacent writes.

    `own` is the transaction's previous write to the user and `overwritten` is the `seq` of its next
    one. `at` is the snapshot time of a read, or the time at which a write becomes visible.
    """
    first_reads = (
        statements.filter("kind = 'read'")
        .groupBy("tx_id")
        .agg(min_by("issued_at", "seq").alias("first_read_at"))
    )
    valid_statements = validate_writes(statements).filter(is_accepted())
    valid_statements = valid_statements.filter(
        "kind IN ('read', 'set_name') AND id_usuario IS NOT NULL"
    )
    write_struct = expr("IF(kind = 'set_name', struct(tx_id, seq, nombre), NULL)")
    annotated = ChunkedWindow(valid_statements, ["tx_id", "id_usuario"], ["seq"]).scan(
        valid_statements.distinct().withColumn("write", write_struct),
        own=previous_non_null("write"),
        overwritten=next_non_null("write.seq"),
    )
    effective_at = expr("""CASE WHEN kind = 'set_name' THEN ended_at
                WHEN isolation_level = 'READ COMMITTED' THEN issued_at
                ELSE first_read_at END""")
    with_headers = lookup_join(
        annotated, headers.join(first_reads, "tx_id", "left"), "tx_id", "inner"
    )
    statement_columns = (
        "seq",
        "tx_id",
        "id_usuario",
        "kind",
        "write",
        "own",
        "overwritten",
    )
    return materialize(
        with_headers.select(
            *statement_columns,
            "outcome",
            "ended_at",
            to_epoch_micros(effective_at).alias("at"),
        )
    )


def _join_committed_writes(statements: DataFrame) -> DataFrame:
    """As-of join reads with no `own` write to the latest write committed by another transaction."""
    reads = statements.filter("kind = 'read' AND own IS NULL")
    # Only a transaction's last write to a user is ever visible to other transactions.
    committed_writes = statements.filter(
        f"kind = 'set_name' AND overwritten IS NULL AND {IS_COMMITTED}"
    )
    events = union_all([reads, committed_writes]).selectExpr(
        "id_usuario", "at", "kind = 'read' AS is_read", "tx_id", "seq", "write"
    )
    window = ChunkedWindow(events, ["id_usuario"], ["at", "is_read", "tx_id", "seq"])
    events = window.scan(events, latest=previous_non_null("write"))
    # A read timestamped after its own transaction's commit must fall back to the previous commit.
    events = window.scan(
        events, earlier=previous_non_null(expr("IF(is_read, NULL, struct(latest))"))
    )
    return events.filter("is_read").selectExpr(
        "seq",
        "tx_id",
        "id_usuario",
        "IF(latest.tx_id = tx_id, earlier.latest, latest) AS seen",
    )
