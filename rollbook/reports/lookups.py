"""Lookups by unique key. Running `key_layout_rebuild` lets them skip most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from rollbook.functions.times import to_wall_clock
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.text_keys import TextKeys
from rollbook.plans.access import read_credentials_by_ids, read_candidate_users
from rollbook.sources.literals import literal_rows
from rollbook.sources.store import Store
from rollbook.sources.tables import USER_BATCH, USERS


def credentials_by_key(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    credential_ids: Sequence[int] = (1,),
    user_ids: Sequence[int] = (1,),
) -> DataFrame:
    """Return full credential rows, including secrets, by credential id or user id.

    The `lookup_key` column identifies which key matched.
    """
    store = Store(spark, data_dir, store_dir)
    matched_df = union_all(
        read_credentials_by_ids(store, column, ids).select(
            lit(column).alias("lookup_key"), "*"
        )
        for column, ids in (("id_credencial", credential_ids), ("usuario_id", user_ids))
    )
    return matched_df.withColumn("ultima_sesion", to_wall_clock("ultima_sesion"))


def users_by_username_or_email(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    texts: Sequence[str] | None = None,
) -> DataFrame:
    """Return users whose username or email matches any of `texts`, ignoring case and accents.

    `texts` defaults to all usernames and emails in the incoming user batch.
    """
    store = Store(spark, data_dir, store_dir)
    if texts is None:
        search_terms = store.read(USER_BATCH).select(explode(array(*USERS.unique)))
        return find_users_by_username_or_email(store.read(USERS), search_terms)
    candidates = union_all(
        read_candidate_users(store, column, texts) for column in USERS.unique
    )
    return find_users_by_username_or_email(
        candidates.distinct(), literal_rows(spark, "text string", zip(texts))
    )


def find_users_by_username_or_email(users: DataFrame, texts: DataFrame) -> DataFrame:
    """Return users matching `texts`, with `by_username` and `by_email` match flags.

    `texts` is a single-column DataFrame of any size.
    """
    text_keys = TextKeys(users.select(*USERS.unique), texts)
    lookup_keys = (
        text_keys.attach(texts.toDF("text"), "text")
        .select("text_key", lit(True))
        .distinct()
    )
    df = text_keys.attach(users, *USERS.unique)
    for column in USERS.unique:
        df = lookup_join(
            df, lookup_keys.toDF(f"{column}_key", f"by_{column}"), f"{column}_key"
        )
    flags = [f"by_{column}" for column in USERS.unique]
    return (
        df.filter(" OR ".join(flags))
        .select(*users.columns, *flags)
        .fillna(False, flags)
    )
