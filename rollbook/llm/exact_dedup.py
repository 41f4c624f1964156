"""Exact duplicates by content-defined chunk recipes, in built-in functions only.

A text is cut into chunks at places that its own content chooses. Each distinct chunk gets a short
identifier, which is verified against the chunk's bytes. A text's recipe is the ordered list of its
chunks' identifiers, so two texts are equal exactly if their recipes are. Chunks are shuffled once,
after each task has dropped its own repeats; whole texts are never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    lit,
    lower,
    md5,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from rollbook.llm.corpus import deduplicate_by_id, select_texts
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize_to_parquet

Transform = Callable[[Column], Column]

# A segment is a line, or 512 characters of a longer one.
_SEGMENT_PATTERN = r"(?s)[^\n]{0,511}."
_MEAN_SEGMENTS = 8
_MAX_SEGMENTS = 256


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Several times faster than `translate`."""
    runs = regexp_extract_all(text, lit(r"\p{ASCII}+|\P{ASCII}+"), 0)
    lowered = transform(
        runs, lambda run: when(F.ascii(run) < 128, lower(run)).otherwise(run)
    )
    return concat_ws("", lowered)


def content_defined_chunks(text: Column) -> Column:
    """The text as an array of chunks. A chunk starts at each segment with a certain hash."""

    def chunks(segments: Column) -> Column:
        def opening(segment: Column, index: Column) -> Column:
            chosen = xxhash64(segment) % _MEAN_SEGMENTS == 0
            return when(chosen | (index % _MAX_SEGMENTS == 0), index)

        def between(starts: Column) -> Column:
            def chunk(start: Column, index: Column) -> Column:
                end = coalesce(get(starts, index + 1), size(segments))
                return concat_ws("", F.slice(segments, start + 1, end - start))

            return transform(starts, chunk)

        return _evaluate_once(array_compact(transform(segments, opening)), between)

    return _evaluate_once(regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0), chunks)


def _md5(chunk: Column) -> Column:
    return unhex(md5(chunk))


def find_exact_duplicates(
    documents: DataFrame,
    *,
    normalise: Transform = lower_ascii,
    fingerprint: Transform = _md5
) -> DataFrame:
    """Group the documents whose normalised texts are identical; the largest `doc_id` stays.

    Returns for each document `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the
    normalised text) and its `recipe`. `fingerprint` gives a chunk a binary of fixed length. The
    result is exact however often these collide.

    A null text counts as empty, and empty texts form one group. A long text only has more chunks.
    Rows without an id are left out, and rows that share one are one document, with the greatest of
    their texts. No documents give no rows.
    """
    texts = deduplicate_by_id(select_texts(documents)).withColumn(
        "text", normalise(col("text"))
    )
    chunked = texts.select(
        "doc_id",
        sha2("text", 256).alias("text_sha256"),
        content_defined_chunks(col("text")).alias("chunks"),
    )
    recipes, _ = materialize_to_parquet(_build_chunk_recipes(chunked, fingerprint))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    kept = (col("doc_id") == col("keep_id")).alias("kept")
    return lookup_join(recipes, groups, "recipe", "inner").select(
        "doc_id", "keep_id", "group_size", kept, "text_sha256", "recipe"
    )


def _build_chunk_recipes(chunked: DataFrame, fingerprint: Transform) -> DataFrame:
    """Replace `chunks` by `recipe`.

    A fingerprint is an identifier once the distinct chunks show that only one of them has it. The
    chunks that do share a fingerprint are told apart by adding their bytes to it.
    """
    numbered = posexplode_outer("chunks").alias("at", "chunk")
    uses = chunked.select("doc_id", "text_sha256", numbered)
    mark = fingerprint(col("chunk")).alias("fingerprint")
    holders = uses.select("chunk").distinct().groupBy(mark).count()
    ambiguous, collisions = materialize_to_parquet(holders.filter("count > 1"))
    if not collisions:
        recipe = transform("chunks", lambda chunk: fingerprint(chunk))
        return chunked.select("doc_id", "text_sha256", recipe.alias("recipe"))

    extended = concat("fingerprint", col("chunk").cast("binary"))
    identifier = when(col("count").isNull(), col("fingerprint")).otherwise(extended)
    entry = when(col("chunk").isNotNull(), struct("at", identifier.alias("identifier")))
    return (
        lookup_join(uses.select("*", mark), ambiguous, "fingerprint")
        .groupBy("doc_id", "text_sha256")
        .agg(sort_array(collect_list(entry))["identifier"].alias("recipe"))
    )


def _evaluate_once(value: Column, body: Transform) -> Column:
    """`body(value)`. Passed in directly, the value would be computed again in each lambda call."""
    return transform(array(value), body)[0]
