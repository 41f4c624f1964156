"""Views that exclude administrative and sensitive columns.

Each view selects an explicit column list, so new table columns are hidden by default. The views
are session-scoped and provided for convenience; they are not a substitute for file permissions.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.text import collated
from rollbook.functions.times import to_wall_clock
from rollbook.operators.accounts import join_accounts
from rollbook.sources.store import Store
from rollbook.sources.tables import ACCOUNT_TABLES, CREDENTIALS, USERS

PUBLIC_USERS = "v_usuarios_publico"
SAFE_CREDENTIALS = "v_credenciales_no_sensible"
RESET_STATUS = "vista_usuarios_requiere_reset"


def public_users_view(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register a temp view of all users without administrative columns."""
    users = Store(spark, data_dir, store_dir).read(USERS)
    view_df = users.select(
        "id_usuario", "username", "nombre", "apellido", "email", "activo"
    )
    return _register_view(PUBLIC_USERS, view_df)


def safe_credentials_view(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register a temp view of all credentials without the password hash or salt."""
    credentials = Store(spark, data_dir, store_dir).read(CREDENTIALS)
    last_login = to_wall_clock("ultima_sesion").alias("ultima_sesion")
    return _register_view(
        SAFE_CREDENTIALS,
        credentials.select(
            "usuario_id", "estado", last_login, "ultimo_cambio", "requiere_reset"
        ),
    )


def reset_status_view(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register a temp view of each account's contact details and reset flag, whether set or not."""
    store = Store(spark, data_dir, store_dir)
    accounts = join_accounts(store.read(USERS), store.read(CREDENTIALS))
    view_df = accounts.select(
        "id_usuario", "nombre", "apellido", "email", "requiere_reset"
    )
    return _register_view(RESET_STATUS, view_df)


def reset_status_lookup(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    user_id: int = 2,
) -> DataFrame:
    """Query the view for a user's reset flag. The id filter is pushed down to both table scans."""
    reset_status_view(spark, data_dir, store_dir)
    return spark.sql(
        f"SELECT id_usuario, requiere_reset FROM {RESET_STATUS} WHERE id_usuario = :user_id",
        args={"user_id": user_id},
    )


def register_all_views(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> None:
    """Register the four tables and three views as temp views for `spark.sql`.

    String columns are collated so that `WHERE apellido = 'pena'` matches `Peña`.
    """
    store = Store(spark, data_dir, store_dir)
    relations = {table.name: store.read(table) for table in ACCOUNT_TABLES}
    relations[PUBLIC_USERS] = public_users_view(spark, data_dir, store_dir)
    relations[SAFE_CREDENTIALS] = safe_credentials_view(spark, data_dir, store_dir)
    relations[RESET_STATUS] = reset_status_view(spark, data_dir, store_dir)
    for name, df in relations.items():
        collated_columns = {
            column: collated(column) for column, dtype in df.dtypes if dtype == "string"
        }
        _register_view(name, df.withColumns(collated_columns))


def _register_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
