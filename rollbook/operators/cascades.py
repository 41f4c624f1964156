"""Cascade deletes and key updates from parent rows to their child rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull


def cascade_key_changes(
    df: DataFrame, key: str, key_mapping_df: DataFrame
) -> DataFrame:
    """Remap `key` from `origin` to `final_id`, dropping rows that map to a null `final_id`.

    To cascade, apply this to both the parent's key and the children's foreign key. Every origin
    must be an existing parent, so that orphan rows stay unchanged. `is_changed` flags the remapped
    rows and any that were already flagged.

    A parent has few children, so a plain join is used. This avoids reshuffling rows that were just
    joined on `key`.
    """
    changes_df = key_mapping_df.selectExpr(
        f"origin AS {key}", "struct(final_id) AS _fate"
    )
    remaining_df = df.join(changes_df, key, "left").filter(
        "_fate IS NULL OR _fate.final_id IS NOT NULL"
    )
    is_changed = isnotnull("_fate")
    if "is_changed" in df.columns:
        is_changed |= col("is_changed")
    remapped_df = remaining_df.withColumns(
        {key: coalesce("_fate.final_id", key), "is_changed": is_changed}
    )
    return remapped_df.drop("_fate")
