"""Generate small synthetic test tables with a high density of edge cases.

Feeds are skewed, with one user accounting for a third of the rows. Values have low cardinality to
force collisions, and existing rows violate every constraint that the exports don't guarantee.
"""

import json
import random
import unicodedata
from datetime import UTC, datetime, timedelta

from tests.support import tables
from tests.support.tables import NOON

HOT_USER = 1
# Upper bound on the user IDs referenced by the feeds.
_MAX_ID = 120

_STATUS_SPELLINGS = (
    ["ACTIVO"] * 4
    + ["INACTIVO"] * 4
    + ["activo", "ACTÍVO", "Inactivo", "INACTI\u0301VO"]
)
_INVALID_STATUSES = ["ACTIVO ", "", "BLOQUEADO", "PENDIENTE_DE_REVISION"]
_SURNAMES = [
    "Castro",
    "Velmúñez",
    "Velmúñez ",
    "Castro Vega",
    "",
    " ",
    "Зорин",
    "雲洛",
    "Θελμιρα",
]
_ATTEMPT_STATES = ["00000", "00000", "40001", "40001", "40001", "HY000", None]


class EdgeCaseDataGenerator:
    """Generate reproducible random tables from a seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._ids = [HOT_USER, 2, 0, -7, -20, *self._random.sample(range(3, 100), 60)]

    def tables(self) -> dict[str, list[dict]]:
        return {
            "usuario": [self._user(id_usuario) for id_usuario in self._ids],
            "credencial_acceso": [
                self._credential(user_id) for user_id in [*self._ids[:42], 101, 102]
            ],
            "log_errores": [self._log_entry(id_log) for id_log in range(5, 200, 4)],
            "name_list": [
                {"list_pos": position, "nombre": nombre, "apellido": "Ñandú"}
                for position, nombre in ((9, "Írvela"), (2, "Olvo"), (40, "Zeno"))
            ],
            "user_batch": self._feed(150, self._signup),
            "credential_batch": self._feed(120, self._new_credential),
            "signup_lines": [self._line(line_id) for line_id in range(60)],
            "account_changes": self._feed(900, self._change),
            "activation_calls": self._feed(240, self._call),
            "key_changes": self._feed(90, self._key_change),
            "txn_headers": [self._header(tx_id) for tx_id in range(50)],
            "txn_statements": self._feed(450, self._statement),
        }

    def _feed(self, size: int, row_factory) -> list[dict]:
        rows = [
            row_factory(seq)
            for seq in self._random.sample(range(-(10**6), 10**12, 10**5), size)
        ]
        rows += self._random.choices(rows, k=size // 10) + [rows[0]] * (size // 10)
        self._random.shuffle(rows)
        return rows

    def _pick(self, *options):
        return self._random.choice(options)

    def _mostly(self, default, *edge_cases, rate: float = 0.08):
        return self._pick(*edge_cases) if self._random.random() < rate else default

    def _respelled(self, text: str) -> str:
        return self._pick(text, text, text.upper(), unicodedata.normalize("NFD", text))

    def _text(self, max_length: int, *edge_cases) -> str | None:
        default = f"téxt{self._random.randrange(1000)}"
        return self._mostly(
            default,
            "",
            "𠮷" * max_length,
            "x" * (max_length + 1),
            "'; DROP TABLE t; --",
            *edge_cases,
        )

    def _email(self) -> str:
        return self._respelled(
            f"buzón{self._mostly(self._random.randrange(260), 0)}@example.test"
        )

    def _status(self, *edge_cases) -> str | None:
        return self._mostly(
            self._pick(*_STATUS_SPELLINGS), *_INVALID_STATUSES, *edge_cases
        )

    def _named_user(self) -> int | None:
        random_user_id = self._mostly(
            self._pick(*self._ids), None, 101, 102, 110, 115, rate=0.15
        )
        return self._pick(HOT_USER, random_user_id, random_user_id)

    def _time(self) -> datetime:
        day = NOON + timedelta(days=self._pick(0, 1, 14, 16))
        return day + timedelta(minutes=5 * self._random.randrange(40))

    def _flag(self) -> bool:
        return self._pick(True, False)

    def _user(self, id_usuario: int) -> dict:
        generated_username = f"olvo.ñandú.{id_usuario}"
        return tables.user(
            id_usuario,
            eliminado=self._flag(),
            username=self._respelled(
                self._mostly(f"peña{id_usuario}", generated_username, rate=0.3)
            ),
            nombre=self._text(100, " "),
            apellido=self._respelled(self._pick(*_SURNAMES)),
            email=self._mostly(
                self._email(), f"{generated_username}@example.com", rate=0.3
            ),
            fecha_registro=self._time() - timedelta(days=300),
            activo=self._flag(),
            estado=self._status(),
        )

    def _credential(self, user_id: int) -> dict:
        boundary = self._pick(
            datetime(2025, 5, 15, 4, 24),
            datetime(2025, 5, 15, 6, 25),
            datetime(2025, 5, 20),
        )
        login_at = boundary.replace(tzinfo=UTC) + timedelta(
            microseconds=self._pick(-1, 0, 1)
        )
        return tables.credential(
            user_id,
            estado=self._status(),
            ultima_sesion=self._mostly(
                login_at, None, datetime(2026, 1, 1, tzinfo=UTC), rate=0.3
            ),
            hash_password=self._text(255),
            salt=self._text(64, None),
            ultimo_cambio=self._pick(None, NOON, self._time() - timedelta(days=90)),
            requiere_reset=self._flag(),
        )

    def _log_entry(self, id_log: int) -> dict:
        procedure = self._pick(
            "p_actualizar_estado_activo_usuario", "p_revisión", "p_revisión "
        )
        return {
            "id_log": id_log,
            "fecha_hora": self._time() - timedelta(days=30),
            "procedimiento": self._respelled(procedure),
            "nivel": self._mostly(self._pick("WARN", "warn", "ERROR"), "EXTREMELY_BAD"),
            "codigo_sql": self._pick(None, 1213),
            "estado_sql": self._pick(None, "40001", "40001", "400010"),
            "mensaje_error": "line one\n'line' two",
            "intentos": self._pick(None, None, 2, 3),
        }

    def _signup(self, seq: int) -> dict:
        username = self._respelled(f"peña{self._random.randrange(85, 190)}")
        return tables.make_signup(
            seq,
            statement_id=self._random.randrange(120),
            received_at=self._time(),
            wanted_id=self._mostly(
                None, 0, -3, 2, self._random.randrange(400), rate=0.3
            ),
            username=self._mostly(
                self._mostly(username, "guest", rate=0.3), None, "", "é" * 61
            ),
            nombre=self._text(100, None),
            email=self._mostly(self._email(), None, "", "e" * 121),
            estado=self._status(None),
        )

    def _new_credential(self, seq: int) -> dict:
        return tables.new_credential(
            seq,
            self._named_user(),
            received_at=self._time(),
            estado=self._status(None),
            hash_password=self._text(255, None),
            salt=self._text(64, None),
        )

    def _line(self, line_id: int) -> dict:
        fields = {
            name: self._text(60) for name in ("username", "nombre", "apellido", "email")
        }
        fields |= {
            "estado": self._status(),
            "activo": self._flag(),
            "eliminado": self._flag(),
        }
        fields["fecha_registro"] = self._mostly(
            str(self._time()), "2025-02-30 10:00:00"
        )
        record = {
            name: self._mostly(value, None, 1, [], "true", rate=0.04)
            for name, value in fields.items()
            if self._mostly(True, False)
        }
        payload = json.dumps(record, ensure_ascii=self._flag())
        payload = self._mostly(payload, payload[:-3], payload * 2)
        return {"line_id": line_id, "file_name": "uploads.jsonl", "payload": payload}

    def _change(self, seq: int) -> dict:
        kind, value = self._pick(
            ("login", None),
            ("user_status", self._status(None)),
            ("credential_status", self._status(None)),
            ("password", self._text(255, None)),
            ("first_name", self._text(100, None)),
            ("email", self._mostly(self._email(), None, "e" * 121)),
        )
        return tables.change(
            seq,
            self._mostly(kind, "logout", "PASSWORD", "set_active", rate=0.03),
            self._named_user(),
            value,
            group_id=self._mostly(self._random.randrange(80), 0, rate=0.3),
            changed_at=self._time(),
            new_salt=self._text(64, None),
        )

    def _call(self, call_id: int) -> dict:
        attempts = self._random.choices(_ATTEMPT_STATES, k=self._random.randrange(5))
        return tables.make_activation_call(
            call_id,
            self._named_user(),
            self._mostly(attempts, None),
            called_at=self._time() + timedelta(microseconds=self._pick(0, 0, 1)),
            nuevo_activo=self._mostly(self._flag(), None),
        )

    def _key_change(self, seq: int) -> dict:
        def sample_user_id() -> int | None:
            return self._mostly(
                self._random.randrange(70, 112), None, 2, _MAX_ID, rate=0.2
            )

        kind = self._mostly(self._pick("rekey", "rekey", "rekey", "delete"), "DELETE")
        new_id = self._mostly(sample_user_id(), HOT_USER, rate=0.2)
        return tables.make_key_change(
            seq, kind, sample_user_id(), new_id, requested_at=self._time()
        )

    def _moment(self) -> datetime:
        return NOON + timedelta(
            hours=12, milliseconds=250 * self._random.randrange(-20, 20)
        )

    def _header(self, tx_id: int) -> dict:
        began_at = self._moment()
        ended_at = began_at + timedelta(seconds=self._pick(-1, 0, 1, 2, 3, 9))
        return {
            "tx_id": tx_id,
            "isolation_level": self._pick("READ COMMITTED", "REPEATABLE READ", None),
            "began_at": began_at,
            "ended_at": self._mostly(ended_at, None),
            "outcome": self._mostly("COMMIT", "ROLLBACK", "commit", None, rate=0.25),
        }

    def _statement(self, seq: int) -> dict:
        return {
            "seq": seq,
            "tx_id": self._mostly(self._random.randrange(53), 7, rate=0.3),
            "issued_at": self._moment(),
            "kind": self._mostly(self._pick("read", "set_name", "set_active"), "lock"),
            "id_usuario": self._pick(self._named_user(), self._pick(*self._ids[:5])),
            "nombre": self._text(100, None),
            "activo": self._mostly(self._flag(), None),
        }
