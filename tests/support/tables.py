"""Helpers for writing, reading and comparing small test tables."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.writes import quarantine_table_name
from rollbook.sources.deliveries import delivery_path
from rollbook.sources.spec import Table
from rollbook.sources.store import Store
from rollbook.sources.tables import DELIVERED_TABLES

NOON = datetime(2025, 10, 17, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def write_delivery(data_dir: str, table: Table, rows: Iterable[dict]) -> None:
    """Write rows to a new Parquet file in the table's directory. Omitted columns are null."""
    table_dir = Path(delivery_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema((field.name, _ARROW_TYPES[field.type]) for field in table.fields)
    file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), file)


def write_all_deliveries(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table in DELIVERED_TABLES:
        write_delivery(str(data_dir), table, tables.pop(table.name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def load_all(data_dir: str) -> dict[str, list[dict]]:
    return {
        table.name: pq.read_table(delivery_path(data_dir, table)).to_pylist()
        for table in DELIVERED_TABLES
    }


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir` and return the rows."""
    with duckdb.connect() as connection:
        for table in DELIVERED_TABLES:
            connection.register(
                table.name, pq.read_table(delivery_path(data_dir, table))
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column_by_key(df: DataFrame, key: str, column: str) -> dict:
    """Collect a mapping from `key` to `column`, asserting that the keys are unique."""
    rows = collect_rows(df.select(key, column))
    values = {row[key]: row[column] for row in rows}
    assert len(values) == len(rows), f"{key} repeats"
    return values


def read_stored_table(
    spark: SparkSession, store_dir: str, table: Table | str
) -> DataFrame:
    """Read a table from a new `Store` instance without falling back to the input data."""
    return Store(spark, None, store_dir).read(table)


def get_quarantine_reasons(
    spark: SparkSession, store_dir: str, job_name: str, key: str = "seq"
) -> dict:
    """Return the rejection reason for each row the job quarantined, indexed by `key`."""
    return collect_column_by_key(
        read_stored_table(spark, store_dir, quarantine_table_name(job_name)),
        key,
        "reason",
    )


def count_rows_written(store_dir: str, table: str) -> int:
    """Count the rows in all Parquet files written for a table, including earlier versions."""
    files = Path(store_dir, table).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in columns, values and duplicate counts, ignoring order."""

    def count_occurrences(rows: DataFrame | list[dict]) -> Counter:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        return Counter(
            tuple(
                (name, tuple(value) if isinstance(value, list) else value)
                for name, value in fields
            )
            for fields in (sorted(row.items()) for row in rows)
        )

    actual_counts = count_occurrences(actual)
    expected_counts = count_occurrences(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]};"
        f" {len(missing)} missing, such as {missing[:3]}"
    )


# The builders below return valid rows by default. All names, addresses and hashes are synthetic.


def user(id_usuario: int, **columns) -> dict:
    return {
        "id_usuario": id_usuario,
        "eliminado": False,
        "username": f"user{id_usuario}",
        "nombre": "Nomi",
        "apellido": "Apel",
        "email": f"user{id_usuario}@example.test",
        "fecha_registro": NOON,
        "activo": True,
        "estado": "ACTIVO",
    } | columns


def credential(usuario_id: int, **columns) -> dict:
    return {
        "id_credencial": usuario_id + 100,
        "eliminado": False,
        "usuario_id": usuario_id,
        "estado": "ACTIVO",
        "ultima_sesion": None,
        "hash_password": f"hash{usuario_id}",
        "salt": f"salt{usuario_id}",
        "ultimo_cambio": None,
        "requiere_reset": False,
    } | columns


def make_signup(seq: int, **columns) -> dict:
    return {
        "seq": seq,
        "statement_id": seq,
        "received_at": NOON,
        "wanted_id": None,
        "username": f"new{seq}",
        "nombre": "Nomi",
        "apellido": "Apel",
        "email": f"new{seq}@example.test",
        "estado": "ACTIVO",
    } | columns


def new_credential(seq: int, usuario_id: int | None, **columns) -> dict:
    return {
        "seq": seq,
        "received_at": NOON,
        "usuario_id": usuario_id,
        "estado": "ACTIVO",
        "hash_password": f"sent{seq}",
        "salt": None,
    } | columns


def change(
    seq: int, kind: str, id_usuario: int | None, new_value=None, **columns
) -> dict:
    return {
        "seq": seq,
        "group_id": seq,
        "changed_at": NOON,
        "kind": kind,
        "id_usuario": id_usuario,
        "new_value": new_value,
        "new_salt": None,
    } | columns


def make_activation_call(
    call_id: int, id_usuario: int | None, attempt_states: list | None, **columns
) -> dict:
    return {
        "call_id": call_id,
        "called_at": NOON,
        "id_usuario": id_usuario,
        "nuevo_activo": False,
        "attempt_states": attempt_states,
    } | columns


def make_key_change(
    seq: int, kind: str, id_usuario: int | None, new_id=None, **columns
) -> dict:
    return {
        "seq": seq,
        "requested_at": NOON,
        "kind": kind,
        "id_usuario": id_usuario,
        "new_id": new_id,
    } | columns


def make_txn_header(tx_id: int, ended: int, **columns) -> dict:
    """Build a header for a transaction that begins at noon and ends `ended` seconds later."""
    ended_at = NOON + timedelta(seconds=ended)
    return {
        "tx_id": tx_id,
        "began_at": NOON,
        "ended_at": ended_at,
        "outcome": "COMMIT",
    } | columns


def make_txn_statement(
    seq: int, tx_id: int, kind: str, id_usuario: int, nombre=None, **columns
) -> dict:
    """Build a transaction statement issued `seq` seconds after noon."""
    return {
        "seq": seq,
        "tx_id": tx_id,
        "issued_at": NOON + timedelta(seconds=seq),
        "kind": kind,
        "id_usuario": id_usuario,
        "nombre": nombre,
    } | columns
