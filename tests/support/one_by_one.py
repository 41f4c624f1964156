"""Row-by-row reference implementations of the order-dependent jobs in plain Python.

Each implementation is named after its job and takes the input tables as lists of rows.
"""

import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, datetime

from tests.support.tables import NOON

Tables = dict[str, list[dict]]

_USER_MAX_LENGTHS = {"username": 60, "nombre": 100, "apellido": 100, "email": 120}


def fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).lower()


def deduplicate_and_sort(feed: list[dict], key: str = "seq") -> list[dict]:
    return [row for _, row in sorted({row[key]: row for row in feed}.items())]


def fits_length(text: str | None, max_length: int) -> bool:
    return text is not None and len(text) <= max_length


def is_valid_status(text: str | None) -> bool:
    return fold(text) in ("activo", "inactivo")


def is_valid_user(row: dict) -> bool:
    return is_valid_status(row["estado"]) and all(
        fits_length(row[c], n) for c, n in _USER_MAX_LENGTHS.items()
    )


def is_valid_secret(hash_password: str | None, salt: str | None) -> bool:
    return fits_length(hash_password, 255) and fits_length(salt or "", 64)


def in_breach(user: dict | None, credential_estado: str | None) -> bool:
    return bool(user) and (fold(user["estado"]), fold(credential_estado)) == (
        "inactivo",
        "activo",
    )


def unique_key_values(row: dict) -> list[tuple[str, str]]:
    return [
        (name, fold(row[name]))
        for name in ("username", "email")
        if row[name] is not None
    ]


def deadlocks(call: dict) -> int:
    attempts = [*(call["attempt_states"] or [])[:3], None]
    return next(index for index, state in enumerate(attempts) if state != "40001")


class ReferenceAccountStore:
    """Users and credentials keyed by user ID. Operations return `applied`, `refused` or `ignored`."""

    def __init__(self, tables: Tables):
        self.users = {row["id_usuario"]: dict(row) for row in tables["usuario"]}
        self.credentials = {
            row["usuario_id"]: dict(row) for row in tables["credencial_acceso"]
        }
        self.held = Counter(
            value for row in tables["usuario"] for value in unique_key_values(row)
        )

    def add_user(self, row: dict, id_usuario: int) -> str:
        if not is_valid_user(row) or any(
            self.held[value] for value in unique_key_values(row)
        ):
            return "refused"
        self.held.update(unique_key_values(row))
        self.users[id_usuario] = {
            name: row[name] for name in (*_USER_MAX_LENGTHS, "estado")
        } | {
            "id_usuario": id_usuario,
            "eliminado": False,
            "activo": True,
            "fecha_registro": row["received_at"],
        }
        return "applied"

    def add_credential(self, row: dict, id_credencial: int) -> str:
        user_id, estado = row["usuario_id"], row["estado"]
        is_valid = is_valid_status(estado) and is_valid_secret(
            row["hash_password"], row["salt"]
        )
        if not is_valid or user_id not in self.users or user_id in self.credentials:
            return "refused"
        self.credentials[user_id] = {
            "id_credencial": id_credencial,
            "eliminado": False,
            "usuario_id": user_id,
            "estado": "INACTIVO" if in_breach(self.users[user_id], estado) else estado,
            "ultima_sesion": None,
            "hash_password": row["hash_password"],
            "salt": row["salt"],
            "ultimo_cambio": None,
            "requiere_reset": False,
        }
        return "applied"

    def change(self, row: dict) -> str:
        user = self.users.get(row["id_usuario"])
        credential = self.credentials.get(row["id_usuario"])
        if user and row["kind"] in ("first_name", "user_status", "email"):
            accepted = self._change_user(
                user, credential, row["kind"], row["new_value"]
            )
        elif (
            user
            and credential
            and row["kind"] in ("credential_status", "password", "login")
        ):
            accepted = self._change_credential(user, credential, row)
        else:
            return "ignored"
        return "applied" if accepted else "refused"

    def _change_user(
        self, user: dict, credential: dict | None, kind: str, value: str
    ) -> bool:
        if kind == "first_name" and fits_length(value, 100):
            user["nombre"] = value
        elif kind == "user_status" and is_valid_status(value):
            if credential and fold(value) == "inactivo" != fold(user["estado"]):
                credential["estado"] = "INACTIVO"
            user["estado"] = value
        elif kind == "email" and fits_length(value, 120):
            old_key = ("email", fold(user["email"]))
            new_key = ("email", fold(value))
            if self.held[new_key] > (old_key == new_key):
                return False
            self.held[old_key] -= 1
            self.held[new_key] += 1
            user["email"] = value
        else:
            return False
        return True

    def _change_credential(self, user: dict, credential: dict, row: dict) -> bool:
        value = row["new_value"]
        if row["kind"] == "credential_status":
            is_valid = is_valid_status(value)
            updates = {"estado": value}
        elif row["kind"] == "password":
            is_valid = is_valid_secret(value, row["new_salt"])
            updates = {"hash_password": value, "salt": row["new_salt"]}
            updates |= {"ultimo_cambio": row["changed_at"], "requiere_reset": False}
        else:
            login_at = row["changed_at"].replace(tzinfo=UTC)
            is_valid = True
            updates = {
                "ultima_sesion": max(login_at, credential["ultima_sesion"] or login_at)
            }
        if not is_valid or in_breach(user, (credential | updates)["estado"]):
            return False
        credential.update(updates)
        return True

    def set_active(self, id_usuario: int | None, is_active: bool | None) -> str:
        if id_usuario not in self.users:
            return "ignored"
        if is_active is None:
            return "refused"
        self.users[id_usuario]["activo"] = is_active
        return "applied"

    def change_key(self, row: dict) -> str:
        old_id, new_id = row["id_usuario"], row["new_id"]
        if old_id not in self.users or row["kind"] not in ("delete", "rekey"):
            return "ignored"
        if row["kind"] == "delete":
            self.held.subtract(unique_key_values(self.users.pop(old_id)))
            self.credentials.pop(old_id, None)
            return "applied"
        if new_id is None or new_id in self.users or new_id in self.credentials:
            return "refused"
        self.users[new_id] = self.users.pop(old_id) | {"id_usuario": new_id}
        if old_id in self.credentials:
            self.credentials[new_id] = self.credentials.pop(old_id) | {
                "usuario_id": new_id
            }
        return "applied"


def insert_users_row_by_row(tables: Tables) -> list[dict]:
    seq_by_key = {
        value: None for row in tables["usuario"] for value in unique_key_values(row)
    }
    results = []
    for row in deduplicate_and_sort(tables["user_batch"]):
        conflicts = [value for value in unique_key_values(row) if value in seq_by_key]
        if not is_valid_user(row):
            outcome, blocked_by_seq = "invalid", None
        elif conflicts:
            outcome = f"duplicate_{conflicts[0][0]}"
            blocked_by_seq = seq_by_key[conflicts[0]]
        else:
            outcome, blocked_by_seq = "inserted", None
            seq_by_key |= dict.fromkeys(unique_key_values(row), row["seq"])
        results.append(
            {"seq": row["seq"], "outcome": outcome, "blocked_by_seq": blocked_by_seq}
        )
    return results


def insert_users_all_or_nothing(tables: Tables) -> list[dict]:
    existing_keys = {
        value for row in tables["usuario"] for value in unique_key_values(row)
    }
    rows_by_statement = defaultdict(list)
    for row in deduplicate_and_sort(tables["user_batch"]):
        rows_by_statement[row["statement_id"]].append(row)
    results = []
    for statement_id, rows in rows_by_statement.items():
        keys = [value for row in rows for value in unique_key_values(row)]
        if not all(map(is_valid_user, rows)):
            outcome = "invalid"
        elif len(set(keys) - existing_keys) < len(keys):
            outcome = "duplicate"
        else:
            outcome = "inserted"
            existing_keys.update(keys)
        result = {"statement_id": statement_id, "outcome": outcome}
        results.append(result | {"row_count": len(rows), "first_seq": rows[0]["seq"]})
    return results


def assign_auto_increment_ids(tables: Tables) -> list[dict]:
    max_id = max([0, *(row["id_usuario"] for row in tables["usuario"])])
    results = []
    for row in deduplicate_and_sort(tables["user_batch"]):
        assigned_id = row["wanted_id"] or max_id + 1
        max_id = max(max_id, assigned_id)
        is_generated = not row["wanted_id"]
        results.append(
            {"seq": row["seq"], "id_usuario": assigned_id, "is_generated": is_generated}
        )
    return results


def insert_users_with_ids(tables: Tables) -> list[dict]:
    existing_keys = {
        value for row in tables["usuario"] for value in unique_key_values(row)
    }
    existing_keys |= {("id", row["id_usuario"]) for row in tables["usuario"]}
    existing_keys |= {("id", row["usuario_id"]) for row in tables["credencial_acceso"]}
    results = []
    for row, assignment in zip(
        deduplicate_and_sort(tables["user_batch"]), assign_auto_increment_ids(tables)
    ):
        keys = [("id", assignment["id_usuario"]), *unique_key_values(row)]
        errors = ["invalid"] * (not is_valid_user(row))
        errors += [f"duplicate_{value[0]}" for value in keys if value in existing_keys]
        defaults = {
            "activo": True,
            "eliminado": False,
            "fecha_registro": row["received_at"],
        }
        existing_keys.update([] if errors else keys)
        results.append(
            {name: row[name] for name in ("seq", *_USER_MAX_LENGTHS, "estado")}
            | {
                "outcome": [*errors, "inserted"][0],
                "id_usuario": assignment["id_usuario"],
            }
            | (dict.fromkeys(defaults) if errors else defaults)
        )
    return results


def duplicate_signup_clusters(tables: Tables) -> list[dict]:
    records = deduplicate_and_sort(tables["user_batch"]) + tables["usuario"]
    indices_by_key = defaultdict(list)
    for index, record in enumerate(records):
        for value in unique_key_values(record):
            indices_by_key[value].append(index)
    results, visited = [], set()
    for start in range(len(records)):
        cluster, frontier = [], [start]
        while frontier:
            if (index := frontier.pop()) not in visited:
                visited.add(index)
                cluster.append(records[index])
                for value in unique_key_values(records[index]):
                    frontier += indices_by_key.pop(value, [])
        seqs = [record["seq"] for record in cluster if "seq" in record]
        counts = {"batch_rows": len(seqs), "stored_users": len(cluster) - len(seqs)}
        results += [{"seq": seq, "cluster_seq": seqs[0]} | counts for seq in seqs]
    return results


def import_signup_files(tables: Tables) -> list[dict]:
    defaults = dict.fromkeys(_USER_MAX_LENGTHS)
    defaults |= {
        "estado": "ACTIVO",
        "activo": True,
        "eliminado": False,
        "fecha_registro": NOON,
    }
    results = []
    for line in tables["signup_lines"]:
        try:
            row = defaults | _decode(line["payload"], list(defaults))
            outcome = (
                "ready"
                if None not in row.values() and is_valid_user(row)
                else "invalid"
            )
        except ValueError:
            row, outcome = dict.fromkeys(defaults), "malformed"
        results.append({"line_id": line["line_id"], "outcome": outcome} | row)
    return results


def insert_signup_users(tables: Tables) -> list[dict]:
    seen_keys = {value for row in tables["usuario"] for value in unique_key_values(row)}
    max_id = max([0, *(row["id_usuario"] for row in tables["usuario"])])
    results = []
    for row in deduplicate_and_sort(import_signup_files(tables), "line_id"):
        if row["outcome"] == "ready":
            violations = sorted(
                f"{value[0]}:unique"
                for value in unique_key_values(row)
                if value in seen_keys
            )
            seen_keys.update(unique_key_values(row))
            max_id += not violations
            result = {
                "id_usuario": None if violations else max_id,
                "reason": ",".join(violations) or None,
            }
            results.append(
                {"line_id": row["line_id"], "username": row["username"]} | result
            )
    return results


def _decode(payload: str, field_names: list[str]) -> dict:
    parsed = json.loads(payload, parse_constant=int)
    if not isinstance(parsed, dict):
        raise ValueError("not an object")
    fields = {name: parsed[name] for name in field_names if name in parsed}
    for name, value in fields.items():
        if not isinstance(
            value, (bool if name in ("activo", "eliminado") else str) | None
        ):
            raise ValueError(f"{name} has the wrong type")
    if (timestamp := fields.get("fecha_registro")) is not None:
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", timestamp, re.ASCII):
            raise ValueError("not a time")
        fields["fecha_registro"] = datetime.fromisoformat(timestamp)
    return fields


def update_emails_in_order(tables: Tables) -> list[dict]:
    accounts = ReferenceAccountStore(tables)
    results = []
    for row in deduplicate_and_sort(tables["account_changes"]):
        if row["kind"] == "email":
            rejection_reason = (
                "taken" if fits_length(row["new_value"], 120) else "invalid"
            )
            outcome = accounts.change(row)
            outcome = {"ignored": "no_user", "refused": rejection_reason}.get(
                outcome, outcome
            )
            email = accounts.users.get(row["id_usuario"], {}).get("email")
            result = {"seq": row["seq"], "id_usuario": row["id_usuario"]}
            results.append(result | {"outcome": outcome, "email_after": email})
    return results


def replay_account_changes(tables: Tables) -> list[dict]:
    accounts = ReferenceAccountStore(tables)
    rejection_counts = Counter()
    for row in deduplicate_and_sort(tables["account_changes"]):
        if row["kind"] != "email" and accounts.change(row) == "refused":
            rejection_counts[row["id_usuario"]] += 1
    results = []
    for id_usuario, user in accounts.users.items():
        credential = accounts.credentials.get(id_usuario, {})
        last_login = credential.get("ultima_sesion")
        results.append(
            {name: user[name] for name in ("id_usuario", "nombre", "estado")}
            | {name: credential.get(name) for name in ("hash_password", "salt")}
            | {
                "credential_estado": credential.get("estado"),
                "refused": rejection_counts[id_usuario],
            }
            | {"ultima_sesion": last_login and last_login.replace(tzinfo=None)}
        )
    return results


def replay_key_changes(tables: Tables) -> list[dict]:
    accounts = ReferenceAccountStore(tables)
    id_mappings = {old_id: {"old_id": old_id, "moves": 0} for old_id in accounts.users}
    for old_id, user in accounts.users.items():
        user["fate"] = id_mappings[old_id]
    for row in deduplicate_and_sort(tables["key_changes"]):
        if accounts.change_key(row) == "applied" and row["kind"] == "rekey":
            accounts.users[row["new_id"]]["fate"]["moves"] += 1
    for final_id, user in accounts.users.items():
        id_credencial = accounts.credentials.get(final_id, {}).get("id_credencial")
        user["fate"] |= {"final_id": final_id, "id_credencial": id_credencial}
    return [
        {"final_id": None, "id_credencial": None} | mapping
        for mapping in id_mappings.values()
    ]


def refused_change_codes(tables: Tables) -> list[dict]:
    """Return the `seq` and error codes expected from `refused_change_log`."""
    accounts = ReferenceAccountStore(tables)
    results = []
    for row in deduplicate_and_sort(tables["account_changes"]):
        credential = accounts.credentials.get(row["id_usuario"])
        value = row["new_value"]
        if not credential or row["kind"] not in ("password", "credential_status"):
            continue
        if row["kind"] == "password":
            too_long = len(value or "") > 255 or len(row["new_salt"] or "") > 64
            estado = credential["estado"]
            invalid_status = False
        else:
            too_long = len(value or "") > 15
            estado = value
            invalid_status = not is_valid_status(value)
        checks = [
            (too_long, 1406, "22001"),
            (in_breach(accounts.users.get(row["id_usuario"]), estado), 1644, "45000"),
            (value is None, 1048, "23000"),
            (invalid_status, 3819, "HY000"),
        ]
        results += [
            {"seq": row["seq"], "codigo_sql": error_code, "estado_sql": sqlstate}
            for failed, error_code, sqlstate in checks
            if failed
        ][:1]
    return results
