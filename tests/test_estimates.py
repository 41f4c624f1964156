"""Tests for approximate aggregates against exact counts, and models against held-out labels."""

import bisect
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from rollbook.models.deadlocks import deadlock_risk_model, contention_features
from rollbook.models.dormancy import inactive_account_model
from rollbook.models.logistic import LogisticModel
from rollbook.plans.statistics import (
    hot_accounts_approx,
    key_cardinality_approx,
    last_login_range_bounds,
)
from rollbook.reports.logins import daily_login_users_approx
from rollbook.sources.store import Store
from tests.support.odd_data import EdgeCaseDataGenerator
from tests.support.one_by_one import fold, deduplicate_and_sort
from tests.support.tables import (
    assert_same_rows,
    change,
    collect_column_by_key,
    load_all,
    collect_rows,
    user,
)


def close_to(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def roc_auc(rows: list[dict], label_column: str, score_fn) -> float:
    """Return the probability that a positive row outranks a negative one, counting ties as half."""
    negative_scores = sorted(score_fn(row) for row in rows if not row[label_column])
    doubled_ranks = [
        bisect.bisect_left(negative_scores, score_fn(row))
        + bisect.bisect_right(negative_scores, score_fn(row))
        for row in rows
        if row[label_column]
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negative_scores))


def test_distinct_estimates_are_within_tolerance(spark, any_data):
    tables = load_all(any_data)
    estimates = collect_rows(key_cardinality_approx(spark, any_data))
    assert len(estimates) == 10
    for estimate in estimates:
        values = [
            row[estimate["column_name"]] for row in tables[estimate["table_name"]]
        ]
        distinct = {
            fold(value) if isinstance(value, str) else value for value in values
        } - {None}
        assert estimate["null_count"] == values.count(None)
        assert estimate["distinct_estimate"] == close_to(len(distinct))


def test_distinct_estimates_count_empty_strings_and_respect_collation(spark, delivered):
    surnames = ["", " ", "Strauß", "STRAUSS"]
    data_dir = delivered(
        usuario=[user(n, apellido=surname) for n, surname in enumerate(surnames)]
    )
    estimates = key_cardinality_approx(spark, data_dir).filter("table_name = 'usuario'")
    assert (
        collect_column_by_key(estimates, "column_name", "distinct_estimate")["apellido"]
        == 3
    )


def test_login_range_bounds_approximate_quantiles(spark, any_data):
    logins = (row["ultima_sesion"] for row in load_all(any_data)["credencial_acceso"])
    logins = sorted(login.replace(tzinfo=None) for login in logins if login)
    bounds = deduplicate_and_sort(
        collect_rows(last_login_range_bounds(spark, any_data)), "k"
    )
    assert [row["k"] for row in bounds] == list(range(1, 16))
    for row in bounds:
        rank = row["k"] / 16 * len(logins)
        tolerance = 0.005 * len(logins) + 1
        assert row["logins"] == len(logins) and row["upper_bound"] in logins
        assert bisect.bisect_left(logins, row["upper_bound"]) <= rank + tolerance
        assert bisect.bisect_right(logins, row["upper_bound"]) >= rank - tolerance


def assert_hot_accounts_found(spark, data_dir: str) -> None:
    counts = Counter(row["id_usuario"] for row in load_all(data_dir)["account_changes"])
    del counts[None]
    error_bound = counts.total() / 1_000
    estimates = collect_column_by_key(
        hot_accounts_approx(spark, data_dir), "id_usuario", "changes_estimate"
    )
    assert estimates.keys() >= {
        account for account, count in counts.items() if count >= 2 * error_bound
    }
    for account, estimate in estimates.items():
        assert (
            counts[account] >= error_bound
            and abs(estimate - counts[account]) <= error_bound
        )


def test_detects_hot_accounts(spark, any_data):
    assert_hot_accounts_found(spark, any_data)


def test_detects_hot_accounts_when_cardinality_exceeds_sketch_capacity(
    spark, delivered
):
    ids = [*range(-200, 0)] * 401 + [*range(-300, -200)] * 199 + [*range(99_900)]
    changes = (change(seq, "login", account) for seq, account in enumerate(ids))
    assert_hot_accounts_found(spark, delivered(account_changes=changes))


def test_daily_and_weekly_user_estimates_are_within_tolerance(spark, any_data):
    users_by_day = defaultdict(set)
    for row in load_all(any_data)["account_changes"]:
        if row["kind"] == "login" and row["id_usuario"] is not None:
            users_by_day[row["changed_at"].date()].add(row["id_usuario"])
    estimates = daily_login_users_approx(spark, any_data).collect()
    assert sorted(row.login_day for row in estimates) == sorted(users_by_day)
    for day, daily_estimate, weekly_estimate in estimates:
        weekly_users = set().union(
            *(users_by_day[day - timedelta(offset)] for offset in range(7))
        )
        assert (daily_estimate, weekly_estimate) == (
            close_to(len(users_by_day[day])),
            close_to(len(weekly_users)),
        )


def test_deadlock_features_match_reference(spark, any_data):
    calls = [
        row | {"minute": row["called_at"].replace(second=0, microsecond=0)}
        for row in deduplicate_and_sort(
            load_all(any_data)["activation_calls"], "call_id"
        )
        if row["id_usuario"] is not None
        and (row["attempt_states"] or [None])[0] is not None
    ]
    calls_per_minute, calls_per_user = (
        Counter(row[key] for row in calls) for key in ("minute", "id_usuario")
    )
    expected = [
        {
            "call_id": row["call_id"],
            "minute_calls": calls_per_minute[row["minute"]],
            "user_calls": calls_per_user[row["id_usuario"]],
            "deadlocked": row["attempt_states"][0] == "40001",
        }
        for row in calls
        if row["called_at"] >= datetime(2025, 11, 6)
    ]
    assert_same_rows(deadlock_risk_model(spark, any_data).drop("risk"), expected)


def test_deadlock_model_meets_baseline_auc_and_is_saved(spark, sample_data, store_dir):
    scored = deadlock_risk_model(spark, sample_data, store_dir)
    rows = collect_rows(scored)
    model_auc, minute_calls_auc, user_calls_auc = (
        roc_auc(rows, "deadlocked", lambda row, column=column: row[column])
        for column in ("risk", "minute_calls", "user_calls")
    )
    assert model_auc >= max(minute_calls_auc, user_calls_auc) - 0.02
    assert abs(sum(row["risk"] - row["deadlocked"] for row in rows)) / len(rows) <= 0.1

    store = Store(spark, None, store_dir)
    saved_auc = store.read("deadlock_risk_model_quality").first().roc_auc
    assert saved_auc == pytest.approx(model_auc, abs=0.005)
    saved_model_risk = LogisticModel.load(store, "deadlock_risk_model").probability(
        contention_features()
    )
    rescored = collect_column_by_key(
        scored.withColumn("risk", saved_model_risk), "call_id", "risk"
    )
    assert rescored == pytest.approx({row["call_id"]: row["risk"] for row in rows})


def test_dormancy_model_meets_last_login_baseline_auc(spark, sample_data):
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    baseline_scores = {
        row["usuario_id"]: min_timestamp - (row["ultima_sesion"] or min_timestamp)
        for row in load_all(sample_data)["credencial_acceso"]
    }
    rows = collect_rows(inactive_account_model(spark, sample_data))
    assert all(0 <= row["score"] <= 1 for row in rows)
    held_out = [row for row in rows if row["held_out"]]
    baseline_auc = roc_auc(
        held_out, "is_inactive", lambda row: baseline_scores[row["id_usuario"]]
    )
    assert (
        roc_auc(held_out, "is_inactive", lambda row: row["score"])
        >= baseline_auc - 0.02
    )


def test_held_out_labels_do_not_leak_into_dormancy_scores(spark, delivered):
    tables = EdgeCaseDataGenerator(seed=3).tables()
    scores = collect_column_by_key(
        inactive_account_model(spark, delivered(**tables)), "id_usuario", "score"
    )
    for row in tables["usuario"]:
        if row["id_usuario"] % 5 == 0:
            row["estado"] = "INACTIVO"
    retrained_scores = collect_column_by_key(
        inactive_account_model(spark, delivered(**tables)), "id_usuario", "score"
    )
    assert len(scores) == 42 and retrained_scores == pytest.approx(scores)
