"""A Bloom filter over strings, stored as a DataFrame so that it scales with its input.

Each string sets a few bits in one 64-bit word, and each word is a row. A probe is a single
equi-join on the word index. Strings that are equal under the collation set the same bits.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, theta_sketch_agg

from rollbook.functions.text import collated, fold_text
from rollbook.operators.joins import lookup_join

# Three values per word with seven bits each give a false positive rate of about 0.15%.
_VALUES_PER_WORD = 3
_BITS_PER_VALUE = 7


class BloomFilter(NamedTuple):
    """A Bloom filter of `size` words, with the non-zero ones stored as (`word`, `bits`) rows.

    A `folded` filter hashes the output of `fold_text`, which is much faster. It is only correct if
    folding suffices for every inserted or probed string; see `rollbook.operators.text_keys`.
    """

    words: DataFrame
    size: int
    folded: bool

    @classmethod
    def of(cls, df: DataFrame, column: str, folded: bool) -> "BloomFilter":
        """Build a filter from a string column, sized by the row count."""
        num_words = max(1, math.ceil(df.count() / _VALUES_PER_WORD))
        masks_df = _with_bloom_masks(df.select(column), column, num_words, folded)
        return cls(
            masks_df.groupBy("word").agg(bit_or("mark").alias("bits")),
            num_words,
            folded,
        )

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the boolean `output_col`, which is false only if the value is definitely absent."""
        probed_df = lookup_join(
            _with_bloom_masks(df, column, self.size, self.folded), self.words, "word"
        )
        return probed_df.selectExpr(
            *df.columns, f"(bits & mark) <=> mark AS {output_col}"
        )


def _with_bloom_masks(
    df: DataFrame, column: str, num_words: int, folded: bool
) -> DataFrame:
    """Add each value's word index (`word`) and its bitmask within that word (`mark`)."""
    if folded:
        df = df.withColumn("fingerprint", fold_text(column))
    else:
        # Spark's hash functions use a string's raw bytes, whereas its sketches are collation-aware.
        # A sketch of a single string is therefore a fingerprint shared by all equivalent strings.
        sketch = theta_sketch_agg(collated(column), 4).alias("fingerprint")
        df = lookup_join(df, df.groupBy(column).agg(sketch), column)
    mask_sql = " | ".join(
        f"shiftleft(1L, CAST(shiftright(xxhash64(fingerprint, 1), {6 * bit}) & 63 AS int))"
        for bit in range(_BITS_PER_VALUE)
    )
    return df.selectExpr(
        "*", f"pmod(xxhash64(fingerprint), {num_words}L) AS word", f"{mask_sql} AS mark"
    )
