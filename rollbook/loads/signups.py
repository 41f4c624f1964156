"""Parse uploaded JSON Lines sign-up files into typed user rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    is_variant_null,
    schema_of_variant,
    when,
)

from rollbook.functions.times import DEFAULT_NOW, time_literal, resolve_now
from rollbook.loads.users import add_users
from rollbook.operators.constraints import (
    build_checks,
    get_default_value,
    is_accepted,
    build_rejection_reason,
)
from rollbook.operators.intake import filter_new_requests
from rollbook.operators.writes import quarantine
from rollbook.session import temporary_setting
from rollbook.sources.scratch import materialize
from rollbook.sources.spec import Field, Table
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import SIGNUP_LINES, USERS

_TEXT_COLUMNS = ("username", "nombre", "apellido", "email", "estado")
_PAYLOAD_FIELDS = tuple(
    map(USERS.field, (*_TEXT_COLUMNS, "activo", "eliminado", "fecha_registro"))
)
STAGED_SIGNUPS = Table(
    "staged_signups", (Field("line_id", "bigint"), *_PAYLOAD_FIELDS), delivered=False
)

_MALFORMED_REASON = "payload:malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def import_signup_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: str | None = DEFAULT_NOW,
) -> DataFrame:
    """Stage valid sign-up lines, quarantine the rest, and return the outcome of each line.

    Uniqueness isn't checked here; `insert_signup_users` does that.
    """
    with Store(spark, data_dir, store_dir).commit(
        "import_signup_files", SIGNUP_LINES
    ) as commit:
        validated_df = _parse_new_lines(commit, now)
        commit.append(STAGED_SIGNUPS, validated_df.filter(is_accepted()))
        quarantine(commit, validated_df.select(*SIGNUP_LINES.columns, "reason"))
    outcome = when(is_accepted(), "ready").when(
        col("reason") == _MALFORMED_REASON, "malformed"
    )
    field_names = [field.name for field in _PAYLOAD_FIELDS]
    return validated_df.select(
        "line_id", outcome.otherwise("invalid").alias("outcome"), *field_names
    )


def insert_signup_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: str | None = DEFAULT_NOW,
) -> DataFrame:
    """Insert valid sign-up lines as users and return each line's new id or rejection reason.

    A line is rejected if its username or email duplicates that of an existing user or an earlier
    valid line, which also catches lines that were uploaded twice. Duplicates are quarantined, as
    are malformed and invalid lines, with their file name and payload.
    """
    with Store(spark, data_dir, store_dir).commit(
        "insert_signup_users", SIGNUP_LINES
    ) as commit:
        parsed_df = _parse_new_lines(commit, now)
        valid_df = STAGED_SIGNUPS.conform(parsed_df.filter(is_accepted()))
        invalid_df = parsed_df.filter(~is_accepted())
        invalid_df = invalid_df.selectExpr(
            "line_id AS seq", "file_name", "payload", "reason"
        )
        result_df = add_users(
            commit, valid_df.withColumnRenamed("line_id", "seq"), unreadable=invalid_df
        )
    return result_df.selectExpr("seq AS line_id", "username", "id_usuario", "reason")


def _parse_new_lines(commit: Draft, now: str | None) -> DataFrame:
    """Parse the sign-up lines that the job has not processed yet.

    The result is materialized because filter pushdown would otherwise parse once per field.
    """
    lines_df = filter_new_requests(commit, commit.read(SIGNUP_LINES), "line_id")
    # A value overridden by a later duplicate key may be arbitrary JSON.
    with temporary_setting(
        commit.spark, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        return materialize(_parse(lines_df, resolve_now(now)))


def _parse(lines_df: DataFrame, now: str) -> DataFrame:
    """Parse each line's `payload`, adding the user columns and a rejection `reason`.

    A missing field takes its column's default, whereas an explicit null stays null. A line is
    malformed unless it is exactly one JSON object whose known fields have the expected types.
    """
    # Read fields as variants to preserve their JSON type and distinguish null from missing.
    schema = ", ".join(
        [*(f"{field.name} variant" for field in _PAYLOAD_FIELDS), "corrupt string"]
    )
    parsed_df = lines_df.withColumn(
        "sent", from_json("payload", schema, _STRICT_JSON_OPTIONS)
    )
    # The parser ignores trailing content after the first value. A payload is a single value if
    # and only if it parses as one array element, both with and without another element after it.
    is_well_formed = expr("""sent IS NOT NULL AND sent.corrupt IS NULL
           AND json_array_length('[' || payload || ']') = 1
           AND json_array_length('[' || payload || ', 0]') = 2""")
    parsed_df = parsed_df.withColumns(
        {field.name: _extract_typed_value(field) for field in _PAYLOAD_FIELDS}
    )
    values = {}
    for field in _PAYLOAD_FIELDS:
        raw_value = col(f"sent.{field.name}")
        typed_value = col(field.name)
        is_well_formed &= (
            raw_value.isNull() | is_variant_null(raw_value) | typed_value.isNotNull()
        )
        default = get_default_value(field, time_literal(now))
        values[field.name] = when(raw_value.isNull(), default).otherwise(typed_value)

    decoded_df = parsed_df.withColumn("well_formed", is_well_formed).withColumns(
        {name: when(col("well_formed"), value) for name, value in values.items()}
    )
    reason = when(
        col("well_formed"), build_rejection_reason(build_checks(USERS, *values))
    ).otherwise(_MALFORMED_REASON)
    return decoded_df.select(*lines_df.columns, *values, reason.alias("reason"))


def _extract_typed_value(field: Field) -> Column:
    """Return the field's value if its JSON type matches the column, else null. Never coerces."""
    raw_value = col(f"sent.{field.name}")
    json_type = "boolean" if field.type == "boolean" else "string"
    value = when(
        schema_of_variant(raw_value) == json_type.upper(), raw_value.try_cast(json_type)
    )
    if field.type == "timestamp_ntz":
        return when(value.rlike(_TIME_PATTERN), value.try_cast(field.type))
    return value
