"""Write validation and row locks for transaction statements on the user table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rollbook.operators.constraints import build_checks, build_rejection_reason
from rollbook.sources.tables import USERS

IS_WRITE = "kind IN ('set_name', 'set_active')"
IS_COMMITTED = "outcome = 'COMMIT' AND ended_at IS NOT NULL"


def validate_writes(statements: DataFrame) -> DataFrame:
    """Add a rejection `reason` to invalid writes. A failed write does not abort its transaction."""
    kind = col("kind")
    reason = when(
        kind == "set_name", build_rejection_reason(build_checks(USERS, "nombre"))
    )
    reason = reason.when(
        kind == "set_active", build_rejection_reason(build_checks(USERS, "activo"))
    )
    return statements.withColumn("reason", reason)


def get_row_locks(statements: DataFrame) -> DataFrame:
    """Return the earliest `seq` and `issued_at` of writes, valid or not, per transaction and user."""
    return (
        statements.filter(f"{IS_WRITE} AND id_usuario IS NOT NULL")
        .groupBy("tx_id", "id_usuario")
        .agg(F.min("seq").alias("seq"), F.min("issued_at").alias("issued_at"))
    )
