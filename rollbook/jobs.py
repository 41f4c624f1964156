"""Job registry. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from rollbook.changes.activation import set_active_with_retry
from rollbook.changes.credentials import (
    guard_credential_updates,
    rotate_passwords,
    status_invariant_repair,
)
from rollbook.changes.error_log import activation_deadlock_log, refused_change_log
from rollbook.changes.groups import atomic_change_groups
from rollbook.changes.history import (
    user_change_images,
    user_status_history,
    users_as_of,
)
from rollbook.changes.keys import (
    delete_users_cascade,
    rekey_users_cascade,
    replay_key_changes,
)
from rollbook.changes.replay import refused_activations_in_order, replay_account_changes
from rollbook.changes.single import single_account_updates
from rollbook.changes.users import rename_users, set_user_status, update_emails_in_order
from rollbook.daily.run import apply_all_feeds
from rollbook.loads.credentials import insert_credentials, upsert_credentials
from rollbook.loads.duplicates import duplicate_signup_clusters, username_taken_screen
from rollbook.loads.numbering import assign_auto_increment_ids
from rollbook.loads.preflight import (
    batch_field_violations,
    foreign_key_violations,
    primary_key_violations,
    unique_key_violations,
)
from rollbook.loads.signups import import_signup_files, insert_signup_users
from rollbook.loads.users import (
    insert_missing_users,
    insert_users,
    insert_users_all_or_nothing,
    insert_users_row_by_row,
    insert_users_with_ids,
)
from rollbook.models.deadlocks import deadlock_risk_model
from rollbook.models.dormancy import inactive_account_model
from rollbook.plans.comparison import compare_report_layouts
from rollbook.plans.layouts import (
    key_layout_rebuild,
    session_layout_rebuild,
    status_layout_rebuild,
    surname_layout_rebuild,
    user_id_layout_rebuild,
)
from rollbook.plans.statistics import (
    hot_accounts_approx,
    key_cardinality,
    key_cardinality_approx,
    last_login_range_bounds,
)
from rollbook.provisioning.bulk import (
    backfill_credentials,
    bulk_load_accounts,
    bulk_top_up_users,
)
from rollbook.provisioning.catalog import status_catalog_load
from rollbook.provisioning.exports import account_store_import
from rollbook.provisioning.setup import full_setup_run
from rollbook.reports.accounts import (
    accounts_if_any_reset,
    latest_password_changes,
    users_by_id_list,
    users_by_status,
    users_by_surname,
    users_requiring_reset,
)
from rollbook.reports.audits import (
    account_status_matrix,
    consistency_report,
    domain_values,
    orphan_credentials,
    users_with_blank_names,
    users_without_credential,
)
from rollbook.reports.errors import error_log_daily_summary, recent_errors
from rollbook.reports.logins import (
    daily_login_users_approx,
    daily_session_status_counts,
    session_status_counts,
    sessions_between,
)
from rollbook.reports.lookups import credentials_by_key, users_by_username_or_email
from rollbook.reports.views import (
    public_users_view,
    reset_status_lookup,
    reset_status_view,
    safe_credentials_view,
)
from rollbook.streaming.accounts import (
    stream_last_login,
    stream_rotate_passwords,
    stream_status_sync,
)
from rollbook.streaming.activations import (
    stream_activation_outcomes,
    stream_deadlock_bursts,
)
from rollbook.streaming.inserts import stream_coerce_credentials, stream_insert_users
from rollbook.transactions.commits import apply_committed_transactions
from rollbook.transactions.conflicts import (
    opposite_order_transactions,
    write_contention_by_user,
)
from rollbook.transactions.isolation import (
    non_repeatable_reads,
    reads_by_isolation_level,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        bulk_load_accounts,
        bulk_top_up_users,
        backfill_credentials,
        status_catalog_load,
        account_store_import,
        full_setup_run,
        users_by_id_list,
        users_by_surname,
        users_by_status,
        users_by_username_or_email,
        credentials_by_key,
        latest_password_changes,
        users_requiring_reset,
        accounts_if_any_reset,
        consistency_report,
        orphan_credentials,
        users_without_credential,
        users_with_blank_names,
        domain_values,
        account_status_matrix,
        recent_errors,
        error_log_daily_summary,
        sessions_between,
        session_status_counts,
        daily_session_status_counts,
        daily_login_users_approx,
        public_users_view,
        safe_credentials_view,
        reset_status_view,
        reset_status_lookup,
        compare_report_layouts,
        status_layout_rebuild,
        session_layout_rebuild,
        surname_layout_rebuild,
        user_id_layout_rebuild,
        key_layout_rebuild,
        key_cardinality,
        key_cardinality_approx,
        last_login_range_bounds,
        hot_accounts_approx,
        insert_credentials,
        upsert_credentials,
        duplicate_signup_clusters,
        username_taken_screen,
        assign_auto_increment_ids,
        batch_field_violations,
        primary_key_violations,
        unique_key_violations,
        foreign_key_violations,
        import_signup_files,
        insert_signup_users,
        insert_users,
        insert_missing_users,
        insert_users_row_by_row,
        insert_users_with_ids,
        insert_users_all_or_nothing,
        set_active_with_retry,
        single_account_updates,
        rotate_passwords,
        guard_credential_updates,
        status_invariant_repair,
        activation_deadlock_log,
        refused_change_log,
        atomic_change_groups,
        users_as_of,
        user_status_history,
        user_change_images,
        delete_users_cascade,
        rekey_users_cascade,
        replay_key_changes,
        replay_account_changes,
        refused_activations_in_order,
        rename_users,
        set_user_status,
        update_emails_in_order,
        apply_all_feeds,
        apply_committed_transactions,
        write_contention_by_user,
        opposite_order_transactions,
        reads_by_isolation_level,
        non_repeatable_reads,
        stream_status_sync,
        stream_rotate_passwords,
        stream_last_login,
        stream_activation_outcomes,
        stream_deadlock_bursts,
        stream_coerce_credentials,
        stream_insert_users,
        deadlock_risk_model,
        inactive_account_model,
    )
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default arguments, or None if missing.

    Reference queries are stored next to the job modules. They favour readability over scalability,
    and tests validate job output against them.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
