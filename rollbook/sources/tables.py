"""Schemas for the account tables and their request feeds.

A feed's first column defines the order of its requests. Rows may arrive late or more than once;
rows with the same value in that column are exact duplicates.
"""

from rollbook.functions.status import ACTIVE, STATUSES
from rollbook.sources.spec import DynamicDefault, Field, Table

USERS = Table(
    "usuario",
    (
        Field("id_usuario", "bigint", required=True),
        Field("eliminado", "boolean", required=True, default=False),
        Field("username", "string", required=True, max_length=60),
        Field("nombre", "string", required=True, max_length=100),
        Field("apellido", "string", required=True, max_length=100),
        Field("email", "string", required=True, max_length=120),
        Field(
            "fecha_registro", "timestamp_ntz", required=True, default=DynamicDefault.NOW
        ),
        Field("activo", "boolean", required=True, default=True),
        Field(
            "estado",
            "string",
            required=True,
            max_length=15,
            allowed=STATUSES,
            default=ACTIVE,
        ),
    ),
    unique=("username", "email"),
)

CREDENTIALS = Table(
    "credencial_acceso",
    (
        Field("id_credencial", "bigint", required=True),
        Field("eliminado", "boolean", required=True, default=False),
        Field("usuario_id", "bigint", required=True),
        Field("estado", "string", required=True, max_length=15, allowed=STATUSES),
        Field("ultima_sesion", "timestamp"),
        Field("hash_password", "string", required=True, max_length=255),
        Field("salt", "string", max_length=64),
        Field("ultimo_cambio", "timestamp_ntz"),
        Field("requiere_reset", "boolean", required=True, default=False),
    ),
    unique=("usuario_id",),
)

STATUS_CATALOG = Table(
    "estado",
    (
        Field("id_estado", "bigint", required=True),
        Field("nombre_estado", "string", required=True, max_length=20),
    ),
    unique=("nombre_estado",),
    delivered=False,
)

ERROR_LOG = Table(
    "log_errores",
    (
        Field("id_log", "bigint", required=True),
        Field("fecha_hora", "timestamp_ntz", required=True, default=DynamicDefault.NOW),
        Field("procedimiento", "string", required=True, max_length=100),
        Field("nivel", "string", required=True, max_length=10),
        Field("codigo_sql", "int"),
        Field("estado_sql", "string", max_length=5),
        Field("mensaje_error", "string", required=True),
        Field("intentos", "int"),
    ),
)

NAME_LIST = Table(
    "name_list",
    (
        Field("list_pos", "bigint"),
        Field("nombre", "string"),
        Field("apellido", "string"),
    ),
)

USER_BATCH = Table(
    "user_batch",
    (
        Field("seq", "bigint"),
        Field("statement_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("wanted_id", "bigint"),
        Field("username", "string"),
        Field("nombre", "string"),
        Field("apellido", "string"),
        Field("email", "string"),
        Field("estado", "string"),
    ),
)

CREDENTIAL_BATCH = Table(
    "credential_batch",
    (
        Field("seq", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("usuario_id", "bigint"),
        Field("estado", "string"),
        Field("hash_password", "string"),
        Field("salt", "string"),
    ),
)

SIGNUP_LINES = Table(
    "signup_lines",
    (
        Field("line_id", "bigint"),
        Field("file_name", "string"),
        Field("payload", "string"),
    ),
)

ACCOUNT_CHANGES = Table(
    "account_changes",
    (
        Field("seq", "bigint"),
        Field("group_id", "bigint"),
        Field("changed_at", "timestamp_ntz"),
        Field("kind", "string"),
        Field("id_usuario", "bigint"),
        Field("new_value", "string"),
        Field("new_salt", "string"),
    ),
)

ACTIVATION_CALLS = Table(
    "activation_calls",
    (
        Field("call_id", "bigint"),
        Field("called_at", "timestamp_ntz"),
        Field("id_usuario", "bigint"),
        Field("nuevo_activo", "boolean"),
        Field("attempt_states", "array<string>"),
    ),
)

KEY_CHANGES = Table(
    "key_changes",
    (
        Field("seq", "bigint"),
        Field("requested_at", "timestamp_ntz"),
        Field("kind", "string"),
        Field("id_usuario", "bigint"),
        Field("new_id", "bigint"),
    ),
)

TXN_HEADERS = Table(
    "txn_headers",
    (
        Field("tx_id", "bigint"),
        Field("isolation_level", "string"),
        Field("began_at", "timestamp_ntz"),
        Field("ended_at", "timestamp_ntz"),
        Field("outcome", "string"),
    ),
)

TXN_STATEMENTS = Table(
    "txn_statements",
    (
        Field("seq", "bigint"),
        Field("tx_id", "bigint"),
        Field("issued_at", "timestamp_ntz"),
        Field("kind", "string"),
        Field("id_usuario", "bigint"),
        Field("nombre", "string"),
        Field("activo", "boolean"),
    ),
)

ACCOUNT_TABLES = (USERS, CREDENTIALS, STATUS_CATALOG, ERROR_LOG)

DELIVERED_TABLES = (
    USERS,
    CREDENTIALS,
    ERROR_LOG,
    NAME_LIST,
    USER_BATCH,
    CREDENTIAL_BATCH,
    SIGNUP_LINES,
    ACCOUNT_CHANGES,
    ACTIVATION_CALLS,
    KEY_CHANGES,
    TXN_HEADERS,
    TXN_STATEMENTS,
)
