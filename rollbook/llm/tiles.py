"""Split hash buckets of any size into task-sized tiles that cover every candidate pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rollbook.operators.joins import lookup_join


def assign_tiles(members: DataFrame, keys: list[str], block_rows: int) -> DataFrame:
    """Assign bucket members (bucket `keys`, `id`, `group`) to tiles for pairwise comparison.

    Each pair of bucket members from different groups appears in exactly one `tile`, one as a
    `left` row and the other as a `right` row. In a tile that compares a block with itself, every
    row is on both sides. Each side has about `block_rows` rows.

    Members of the same group need no comparison, so a single-group bucket produces no tiles.
    Blocks of a bucket's largest group are only paired with the remaining blocks, which keeps the
    cost linear in the size of that group.
    """
    group_counts = members.groupBy(*keys, "group").count()
    buckets = group_counts.groupBy(*keys).agg(
        F.max(struct("count", "group")).alias("largest"), F.sum("count").alias("size")
    )
    main_size = col("largest.count")
    bucket_size = col("size")
    buckets = buckets.filter(bucket_size > main_size).select(
        *keys,
        col("largest.group").alias("main_group"),
        when(bucket_size > block_rows, ceil(main_size / block_rows))
        .otherwise(0)
        .alias("main_blocks"),
        ceil((bucket_size - main_size) / block_rows).alias("other_blocks"),
    )

    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    id_hash = xxhash64("id")
    in_main = (col("group") == col("main_group")) & (main_blocks > 0)
    block_id = when(in_main, other_blocks + pmod(id_hash, main_blocks)).otherwise(
        pmod(id_hash, other_blocks)
    )
    partner_blocks = sequence(
        lit(0), other_blocks + when(in_main, 0).otherwise(main_blocks) - 1
    )
    replicated = lookup_join(members, buckets, keys, "inner").select(
        *keys,
        "id",
        "group",
        block_id.alias("own"),
        explode(partner_blocks).alias("partner"),
    )
    return replicated.selectExpr(
        *keys,
        "shiftleft(least(own, partner), 32) + greatest(own, partner) AS tile",
        "id",
        "group",
        "own <= partner AS left",
        "own >= partner AS right",
    )
