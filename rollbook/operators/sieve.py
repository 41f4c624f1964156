"""Bloom filter that keeps non-matching rows out of a join's shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

# The filter is a table of 64-bit words. This caps its row count regardless of the number of ids.
_MAX_WORDS = 1 << 21
_BITS_PER_ID = 3


def sieve(
    df: DataFrame, ids: DataFrame, num_words: int = _MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match one of the ids and rows that definitely don't.

    `ids` has a single integer column, named like the join key in `df`. The ids are stored in a
    broadcast Bloom filter of bounded size. Beyond roughly 20 million ids the false positive rate
    climbs, and the caller's exact join does more of the work.
    """
    key_expr = f"bigint({ids.columns[0]})"
    word_expr = f"pmod(xxhash64({key_expr}), {num_words}) AS _word"
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64({key_expr}, {salt}) & 63))"
        for salt in range(_BITS_PER_ID)
    )
    mask_expr = f"{' | '.join(bit_exprs)} AS _mark"
    bloom_filter = (
        ids.selectExpr(word_expr, mask_expr)
        .groupBy("_word")
        .agg(bit_or("_mark").alias("_marks"))
    )
    probed = df.selectExpr("*", word_expr, mask_expr).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = expr("(_marks & _mark) <=> _mark")
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)
