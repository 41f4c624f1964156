"""The 1:1 join of users and credentials."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_accounts(
    users_df: DataFrame, credentials_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join users to credentials. Inner by default, since an account is a user with a credential.

    The credential's `estado` and `eliminado` are renamed to `credential_estado` and
    `credential_eliminado`; all other columns keep their names.
    """
    credentials_df = credentials_df.withColumnsRenamed(
        {"estado": "credential_estado", "eliminado": "credential_eliminado"}
    )
    return users_df.join(credentials_df, expr("id_usuario = usuario_id"), how)


def find_orphan_credentials(
    users_df: DataFrame, credentials_df: DataFrame
) -> DataFrame:
    """Return the credentials that have no matching user."""
    return credentials_df.join(users_df, expr("id_usuario = usuario_id"), "left_anti")
