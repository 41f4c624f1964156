"""Deterministic synthetic accounts, with every value derived from the account number.

The password hashes are correctly formatted placeholders. They ignore the salt and are not secure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    sha2,
    substring,
    timestamp_add,
    to_date,
    upper,
    when,
)

from rollbook.functions.status import ACTIVE, INACTIVE, coerced_status
from rollbook.functions.times import (
    days_before,
    to_instant,
    time_literal,
    to_wall_clock,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.timeline import number_rows


def generate_users(names: DataFrame, count: int, now: str) -> DataFrame:
    """Generate users numbered `n` = 1 to `count`, without ids, cycling through the name list.

    Registration dates span two years. Every fifth user has `activo` set to false, and every
    seventh has an inactive status.
    """
    name_count = names.count()
    if count and not name_count:
        raise ValueError("the name list is empty")
    n = col("n")
    numbers = names.sparkSession.range(1, count + 1).toDF("n")
    name_lookup = number_rows(names, ["list_pos"], "slot")
    username = lower(concat_ws(".", "nombre", "apellido", "n"))
    return lookup_join(
        numbers.withColumn("slot", (n - 1) % name_count + 1), name_lookup, "slot"
    ).select(
        "n",
        lit(False).alias("eliminado"),
        username.alias("username"),
        "nombre",
        "apellido",
        concat(username, lit("@example.com")).alias("email"),
        days_before(time_literal(now), n % 730).alias("fecha_registro"),
        (n % 5 != 0).alias("activo"),
        _inactive_if(n % 7 == 0).alias("estado"),
    )


def generate_credentials(users: DataFrame, now: str) -> DataFrame:
    """Generate one credential per user, without an id. Inactive users get inactive credentials.

    Logins span a year and password changes six months. Every fifth credential is inactive, and
    every twentieth requires a reset.
    """
    user_id = col("id_usuario")
    login_day = days_before(to_wall_clock(to_date(time_literal(now))), user_id % 365)
    return users.select(
        lit(False).alias("eliminado"),
        user_id.alias("usuario_id"),
        coerced_status("estado", _inactive_if(user_id % 5 == 0)).alias("estado"),
        to_instant(timestamp_add("SECOND", user_id % 86400, login_day)).alias(
            "ultima_sesion"
        ),
        _digest("pw:", user_id).alias("hash_password"),
        substring(_digest("salt:", user_id), 1, 32).alias("salt"),
        days_before(time_literal(now), user_id % 180).alias("ultimo_cambio"),
        (user_id % 20 == 0).alias("requiere_reset"),
    )


def _inactive_if(condition: Column) -> Column:
    return when(condition, INACTIVE).otherwise(ACTIVE)


def _digest(prefix: str, user_id: Column) -> Column:
    return upper(sha2(concat(lit(prefix), user_id), 256))
