"""Apply column defaults, field constraints and unique key checks to a batch of rows.

Validated rows have a `reason` column: null if the row is accepted, otherwise the failed checks,
such as `username:length,email:not_null`.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)

from rollbook.functions.text import as_column, canonicalise
from rollbook.operators.joins import lookup_join, union_all
from rollbook.sources.spec import DynamicDefault, Field, Table


class ErrorCode(NamedTuple):
    number: int
    sqlstate: str


# Error number and SQLSTATE for each rule, in the order the rules are evaluated on write.
RULE_ERROR_CODES = {
    "length": ErrorCode(1406, "22001"),
    "inactive_user": ErrorCode(1644, "45000"),
    "not_null": ErrorCode(1048, "23000"),
    "status": ErrorCode(3819, "HY000"),
    "unique": ErrorCode(1062, "23000"),
    "foreign_key": ErrorCode(1452, "23000"),
    "deadlocks": ErrorCode(50005, "45000"),
}


def get_default_value(field: Field, now: Column | None = None) -> Column:
    """Return the default value to use when the input omits the field."""
    if field.default is not DynamicDefault.NOW:
        return lit(field.default).cast(field.type)
    if now is None:
        raise ValueError(
            f"{field.name} defaults to the current time, but none was given"
        )
    return now


def apply_defaults(df: DataFrame, table: Table, now: Column | None = None) -> DataFrame:
    """Add missing table columns with their default values. Explicit nulls are preserved."""
    input_columns = set(df.columns)
    missing_fields = [
        field for field in table.fields if field.name not in input_columns
    ]
    return df.withColumns(
        {field.name: get_default_value(field, now) for field in missing_fields}
    )


def build_field_rules(field: Field, value: Column | str) -> dict[str, Column]:
    """Map each rule declared on the field to a condition that is true when `value` violates it."""
    value = as_column(value)
    rules = {}
    if field.max_length is not None:
        rules["length"] = length(value) > field.max_length
    if field.required:
        rules["not_null"] = value.isNull()
    if field.allowed:
        rules["status"] = (
            value.isNotNull() & canonicalise(value, field.allowed).isNull()
        )
    return rules


def build_checks(
    table: Table, *columns: str, **values: Column | str
) -> dict[str, Column]:
    """Build violation conditions for `columns` as is, and for `values` keyed by target column.

    The length check is skipped for fields with allowed values, which are accepted in any spelling.
    """
    return {
        f"{name}:{rule}": is_violated
        for name, value in ({column: column for column in columns} | values).items()
        for rule, is_violated in build_field_rules(table.field(name), value).items()
        if not (rule == "length" and table.field(name).allowed)
    }


def build_rejection_reason(checks: Mapping[str, Column]) -> Column:
    """Build `reason` as a comma-separated list of failed checks, in rule evaluation order."""
    names = sorted(
        checks, key=lambda name: list(RULE_ERROR_CODES).index(name.rpartition(":")[2])
    )
    return nullif(
        concat_ws(",", *(when(checks[name], name) for name in names)), lit("")
    )


def is_accepted() -> Column:
    """Return a condition that is true for validated rows with no rejection reason."""
    return isnull("reason")


def reject_rows(validated_df: DataFrame, reason: Column | str) -> DataFrame:
    """Reject rows where the given `reason` is non-null, preserving any existing reason.

    If `reason` is a column name, that column is dropped from the result.
    """
    result_df = validated_df.withColumn("reason", coalesce("reason", reason))
    return result_df.drop(reason) if isinstance(reason, str) else result_df


def build_error_columns() -> dict[str, Column]:
    """Build `codigo_sql` and `estado_sql` from the first failed check; null for other reasons."""
    rule = "substring_index(substring_index(reason, ',', 1), ':', -1)"
    numbers = ", ".join(
        f"'{name}', {code.number}" for name, code in RULE_ERROR_CODES.items()
    )
    sqlstates = ", ".join(
        f"'{name}', '{code.sqlstate}'" for name, code in RULE_ERROR_CODES.items()
    )
    return {
        "codigo_sql": expr(f"map({numbers})[{rule}]"),
        "estado_sql": expr(f"map({sqlstates})[{rule}]"),
    }


def validate(df: DataFrame, table: Table) -> DataFrame:
    """Check the table columns present in `df` against their rules and add a `reason` column."""
    input_columns = [column for column in df.columns if column in table.columns]
    return df.withColumn(
        "reason", build_rejection_reason(build_checks(table, *input_columns))
    )


def find_field_violations(
    df: DataFrame, table: Table, order_column: str = "seq"
) -> DataFrame:
    """Return one row per field rule violation, with `column_name`, `rule` and `value_length`."""
    violations = [
        when(
            is_violated,
            struct(
                lit(column).alias("column_name"),
                lit(rule).alias("rule"),
                length(column).alias("value_length"),
            ),
        )
        for column in df.columns
        if column in table.columns
        for rule, is_violated in build_field_rules(table.field(column), column).items()
    ]
    return df.select(order_column, inline(array(*violations))).filter(
        "rule IS NOT NULL"
    )


def unpivot_keys(
    df: DataFrame, keys: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot the `<key>_key` columns into `key_name` and `value`, dropping null values."""
    stack_args = ", ".join(f"'{key}', {key}_key" for key in keys)
    stacked = expr(f"stack({len(keys)}, {stack_args})").alias("key_name", "value")
    return df.select(*id_columns, stacked).filter("value IS NOT NULL")


def find_shared_keys(
    incoming_df: DataFrame, stored_df: DataFrame | None = None
) -> DataFrame:
    """Return incoming unique key values that are already stored or duplicated within the batch.

    Both inputs come from `unpivot_keys`: `incoming_df` with a distinct `seq` per source row,
    `stored_df` with a `stored_id`. Adds the lowest `stored_id` for each value, and its lowest
    incoming `seq` as `first_seq`.
    """
    keys_df = incoming_df.selectExpr(
        "key_name", "value", "seq", "CAST(NULL AS bigint) AS stored_id"
    )
    if stored_df is not None:
        keys_df = union_all([keys_df, stored_df])
    shared_df = (
        keys_df.groupBy("key_name", "value")
        .agg(
            F.min("stored_id").alias("stored_id"),
            F.min("seq").alias("first_seq"),
            count("*").alias("holders"),
        )
        .filter("holders > 1 AND first_seq IS NOT NULL")
    )
    return lookup_join(
        incoming_df, shared_df.drop("holders"), ["key_name", "value"], "inner"
    )


def find_key_violations(
    incoming_df: DataFrame, stored_df: DataFrame | None = None
) -> DataFrame:
    """Filter `find_shared_keys` to values that are already stored or used by an earlier row."""
    return find_shared_keys(incoming_df, stored_df).filter(
        "stored_id IS NOT NULL OR first_seq < seq"
    )


def reject_duplicates(validated_df: DataFrame, violations_df: DataFrame) -> DataFrame:
    """Append `<key_name>:unique` to the `reason` of rows with key violations, joining on `seq`."""
    failed_checks = expr(
        "array_join(sort_array(collect_set(key_name || ':unique')), ',')"
    )
    duplicates_df = violations_df.groupBy("seq").agg(failed_checks.alias("_duplicate"))
    reason = expr("nullif(concat_ws(',', reason, _duplicate), '')")
    return (
        validated_df.join(duplicates_df, "seq", "left")
        .withColumn("reason", reason)
        .drop("_duplicate")
    )
