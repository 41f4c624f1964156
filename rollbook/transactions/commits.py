"""Apply committed transactions to the user table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, struct

from rollbook.operators.constraints import is_accepted
from rollbook.operators.intake import filter_new_updates
from rollbook.operators.joins import lookup_join
from rollbook.operators.updates import last_write, update_by_key
from rollbook.operators.writes import quarantine, write_changes
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import TXN_HEADERS, TXN_STATEMENTS, USERS
from rollbook.transactions.statements import IS_COMMITTED, IS_WRITE, validate_writes

_COMMIT_ORDER = ("ended_at", "tx_id", "seq")


def apply_committed_transactions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the valid writes of committed transactions in commit order, and discard all others.

    Invalid writes and statements without a header are quarantined. Returns every user's first name
    and active flag, and the last transaction that wrote either.
    """
    store = Store(spark, data_dir, store_dir)
    with store.commit(
        "apply_committed_transactions", TXN_HEADERS, TXN_STATEMENTS
    ) as draft:
        statements = lookup_join(
            draft.read(TXN_STATEMENTS), draft.read(TXN_HEADERS), "tx_id"
        )
        reason = expr("IF(began_at IS NULL, 'tx_id:foreign_key', reason)")
        validated = validate_writes(statements).withColumn("reason", reason)
        validated = materialize(
            validated.filter(f"reason IS NOT NULL OR {IS_WRITE} AND {IS_COMMITTED}")
        )
        # A statement counts as new when its header arrives or is updated to committed.
        validated = filter_new_updates(draft, validated, _COMMIT_ORDER)

        commit_order = struct(*_COMMIT_ORDER)
        kind = col("kind")
        updates = (
            validated.filter(is_accepted())
            .groupBy("id_usuario")
            .agg(
                last_write(kind == "set_name", commit_order, nombre="nombre").alias(
                    "name"
                ),
                last_write(kind == "set_active", commit_order, activo="activo").alias(
                    "flag"
                ),
                max_by("tx_id", commit_order).alias("last_tx_id"),
            )
        )
        users = update_by_key(draft.read(USERS), updates, "id_usuario")
        write_changes(draft, USERS, users)
        quarantine(
            draft, validated.select(*TXN_STATEMENTS.columns, "reason").distinct()
        )
    return users.select("id_usuario", "nombre", "activo", "last_tx_id")
