"""User deletions and id changes, which always cascade to the user's credential.

Orphan credentials are never modified. A user can't be rekeyed to an id that an orphan references,
since the user would then own that credential.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.operators.accounts import join_accounts, find_orphan_credentials
from rollbook.operators.cascades import cascade_key_changes
from rollbook.operators.constraints import is_accepted
from rollbook.operators.intake import filter_new_requests
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.moves import resolve_moves, get_final_ids, with_origin
from rollbook.operators.updates import first_per_key
from rollbook.operators.writes import get_max_id, quarantine, retire_ids, write_changes
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import CREDENTIALS, KEY_CHANGES, USERS


def delete_users_cascade(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested users and their credentials; return the ids that remain in use."""
    with Store(spark, data_dir, store_dir).commit(
        "delete_users_cascade", KEY_CHANGES
    ) as commit:
        requests = filter_new_requests(
            commit, commit.read(KEY_CHANGES).filter("kind = 'delete'")
        )
        requested_ids = requests.select("id_usuario").distinct()
        ids_to_delete = requested_ids.join(
            commit.read(USERS), "id_usuario", "left_semi"
        )
        id_mapping = ids_to_delete.selectExpr(
            "id_usuario AS origin", "CAST(NULL AS bigint) AS final_id"
        )
        users, credentials = _cascade_key_changes(commit, materialize(id_mapping))
    return join_accounts(users, credentials, "full").selectExpr(
        "coalesce(id_usuario, usuario_id) AS id_usuario", "username", "id_credencial"
    )


def rekey_users_cascade(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rekey users in bulk; return every user's old and new id with the credential's keys.

    A new id must not already exist in either table. Eligible requests are deduplicated to the
    first per user, then the first per new id. Chained rekeys aren't followed, and there is no
    fallback for a user whose request is dropped.
    """
    with Store(spark, data_dir, store_dir).commit(
        "rekey_users_cascade", KEY_CHANGES
    ) as commit:
        users = commit.read(USERS).selectExpr("id_usuario", "true AS has_user")
        owner_ids = commit.read(CREDENTIALS).selectExpr("usuario_id AS id_usuario")
        used_ids = union_all([users, owner_ids]).selectExpr(
            "id_usuario AS new_id", "true AS in_use"
        )
        requests = filter_new_requests(
            commit, commit.read(KEY_CHANGES).filter("kind = 'rekey'")
        ).distinct()
        requests = lookup_join(
            lookup_join(requests, users, "id_usuario"), used_ids.distinct(), "new_id"
        )
        requests = materialize(
            requests.selectExpr(
                *KEY_CHANGES.columns,
                """CASE WHEN has_user IS NULL THEN 'id_usuario:unknown'
                        WHEN new_id IS NULL THEN 'new_id:not_null'
                        WHEN in_use THEN 'new_id:unique' END AS reason""",
            )
        )
        eligible = requests.filter(is_accepted()).select("seq", "id_usuario", "new_id")
        accepted = materialize(
            first_per_key(first_per_key(eligible, "id_usuario"), "new_id")
        )
        id_mapping = accepted.selectExpr("id_usuario AS origin", "new_id AS final_id")
        _cascade_key_changes(commit, id_mapping)
        rejected = requests.join(accepted, "seq", "left_anti")
        quarantine(commit, rejected.fillna("seq:not_first", ["reason"]))
    return _join_accounts_to_id_mapping(commit, id_mapping).selectExpr(
        "origin AS old_id",
        "coalesce(final_id, origin) AS id_usuario",
        "id_credencial",
        "IF(id_credencial IS NULL, NULL, coalesce(final_id, origin)) AS usuario_id",
    )


def replay_key_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply deletions and id changes in order, each to the user holding the id at that point.

    Returns every stored user's final id (null if deleted), move count and credential id.
    """
    with Store(spark, data_dir, store_dir).commit(
        "replay_key_changes", KEY_CHANGES
    ) as commit:
        users = commit.read(USERS)
        requests = materialize(
            filter_new_requests(commit, commit.read(KEY_CHANGES)).distinct()
        )
        applied = get_applied_key_changes(requests, users, commit.read(CREDENTIALS))
        id_mapping = materialize(get_final_ids(applied))
        _cascade_key_changes(commit, id_mapping)
        rekeys = resolve_user_origins(requests.filter("kind = 'rekey'"), applied, users)
        quarantine(commit, validate_key_changes(rekeys, applied))
    return _join_accounts_to_id_mapping(commit, id_mapping).selectExpr(
        "origin AS old_id",
        "IF(moves IS NULL, origin, final_id) AS final_id",
        "coalesce(moves, 0) AS moves",
        "IF(moves IS NULL OR final_id IS NOT NULL, id_credencial, NULL) AS id_credencial",
    )


def get_applied_key_changes(
    requests: DataFrame, users: DataFrame, credentials: DataFrame
) -> DataFrame:
    """Return the requests that succeed in `seq` order, as moves; see `rollbook.operators.moves`."""
    reserved_ids = find_orphan_credentials(users, credentials).selectExpr(
        "usuario_id AS target"
    )
    moves = requests.filter(
        "kind = 'delete' OR kind = 'rekey' AND new_id != id_usuario"
    ).selectExpr(
        "seq AS position",
        "id_usuario AS source",
        "IF(kind = 'rekey', new_id, NULL) AS target",
    )
    moves = lookup_join(
        moves.filter("source IS NOT NULL"), reserved_ids, "target", "left_anti"
    )
    return resolve_moves(materialize(moves), _get_initial_id_mapping(users))


def resolve_user_origins(
    requests: DataFrame, applied: DataFrame, users: DataFrame
) -> DataFrame:
    """Add `origin`: the stored id of the user holding the request's `id_usuario` at its `seq`."""
    lookups = requests.selectExpr("*", "id_usuario AS id", "seq AS position")
    return with_origin(lookups, applied, _get_initial_id_mapping(users)).drop(
        "id", "position"
    )


def validate_key_changes(resolved_requests: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the requests that matched a user, with a `reason` for each rejected id change."""
    applied_seqs = applied.selectExpr("position AS seq", "true AS applied")
    matched = resolved_requests.filter("origin IS NOT NULL").join(
        applied_seqs, "seq", "left"
    )
    reason = "IF(applied, NULL, IF(new_id IS NULL, 'new_id:not_null', 'new_id:unique'))"
    return matched.withColumn("reason", expr(reason)).drop("applied")


def write_cascade(
    commit: Draft, users: DataFrame, credentials: DataFrame, id_mapping: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write and return both tables with each `origin` rekeyed to `final_id`, or deleted if null."""
    deleted_ids = id_mapping.filter("final_id IS NULL").selectExpr(
        "origin AS usuario_id"
    )
    deleted_credentials = lookup_join(
        commit.read(CREDENTIALS), deleted_ids, "usuario_id", "left_semi"
    )
    users = cascade_key_changes(users, "id_usuario", id_mapping)
    credentials = cascade_key_changes(credentials, "usuario_id", id_mapping)
    write_changes(commit, USERS, users, id_mapping.select("origin"))
    write_changes(
        commit, CREDENTIALS, credentials, deleted_credentials.select("id_credencial")
    )
    return users, credentials


def _get_initial_id_mapping(users: DataFrame) -> DataFrame:
    return users.selectExpr("id_usuario AS id", "id_usuario AS origin")


def _cascade_key_changes(
    commit: Draft, id_mapping: DataFrame
) -> tuple[DataFrame, DataFrame]:
    for table in (USERS, CREDENTIALS):
        retire_ids(commit, table, get_max_id(commit, table))
    return write_cascade(
        commit, commit.read(USERS), commit.read(CREDENTIALS), id_mapping
    )


def _join_accounts_to_id_mapping(commit: Draft, id_mapping: DataFrame) -> DataFrame:
    accounts = join_accounts(commit.read(USERS), commit.read(CREDENTIALS), "left")
    accounts = accounts.selectExpr("id_usuario AS origin", "id_credencial")
    return accounts.join(id_mapping, "origin", "left")
