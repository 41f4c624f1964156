"""Load the status catalog lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rollbook.functions.status import STATUSES, status_of
from rollbook.sources.literals import literal_rows
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import CREDENTIALS, STATUS_CATALOG, USERS


def load_catalog(commit: Draft) -> None:
    """Create or overwrite the status catalog."""
    entries = literal_rows(
        commit.spark, STATUS_CATALOG.ddl, enumerate(STATUSES, start=1)
    )
    commit.replace(STATUS_CATALOG, entries)


def status_catalog_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the status catalog and return user and credential counts per status."""
    store = Store(spark, data_dir, store_dir)
    with store.commit("status_catalog_load") as commit:
        load_catalog(commit)
    counts = store.read(STATUS_CATALOG)
    for name, table in (("users", USERS), ("credentials", CREDENTIALS)):
        by_status = store.read(table).groupBy(
            status_of("estado").alias("nombre_estado")
        )
        counts = counts.join(
            by_status.agg(count("*").alias(name)), "nombre_estado", "left"
        )
    return counts.select(*STATUS_CATALOG.columns, "users", "credentials").fillna(0)
