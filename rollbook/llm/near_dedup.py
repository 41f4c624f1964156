"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Documents that share a band are candidates, but a bucket is never expanded into all its pairs:

1. Documents with identical shingle sets are collapsed into one representative.
2. Each bucket member is verified against a pivot, the bucket's most typical member. This connects a
   near-duplicate group of any size with a linear number of comparisons.
3. Bucket members still in different components are compared in bounded-size tiles, where a bitmap
   filter with no false negatives selects the few pairs that need verification.

The resulting components are the same as if every candidate pair had been verified.
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, max_by, struct
from xxhash import xxh3_128_digest

from rollbook.llm.arrays import to_list_array
from rollbook.llm.corpus import deduplicate_by_id, select_texts
from rollbook.llm.minhash import (
    Banding,
    CirculantMinHash,
    folded,
    parity_bitmap,
    shingle_hashes,
    shingle_set,
)
from rollbook.llm.sieve import sieve
from rollbook.llm.tasks import (
    Batches,
    Columns,
    iter_blocks,
    map_batches,
    map_groups,
    map_texts,
)
from rollbook.llm.tiles import assign_tiles
from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize_to_parquet

_PARTNERS_PER_TASK = 256
_INITIAL_CANDIDATE_QUOTA = 4


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    coordinates: int = 256,
    miss_rate: float = 1e-5,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `kept` (true for that id). Pairs below the threshold are never linked.
    Banding misses a pair exactly at the threshold with probability at most `miss_rate`, and more
    similar pairs far less often. `coordinates` is the maximum signature length.

    Null, empty or blank texts have no shingles and no links. Long texts are not truncated. Rows
    with a null id are dropped, and duplicate ids resolve to the maximum text. Empty input produces
    an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    banding = Banding.for_threshold(threshold, coordinates, miss_rate)
    texts = deduplicate_by_id(select_texts(documents))
    sketches, _ = materialize_to_parquet(_build_sketches(texts, shingle_words, banding))

    non_empty = sketches.filter("n_shingles > 0")
    representatives = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("id"), count("*").alias("copies")
    )
    representatives = representatives.filter("copies > 1")
    duplicates = lookup_join(
        non_empty.select("doc_id", "digest"), representatives, "digest", "inner"
    )
    duplicates, _ = materialize_to_parquet(
        duplicates.filter("doc_id != id").select("doc_id", "id")
    )

    members, _ = materialize_to_parquet(
        _find_shared_buckets(non_empty.join(duplicates, "doc_id", "left_anti"))
    )
    prefiltered, _ = sieve(texts.toDF("id", "text"), members.select("id"))
    candidates = prefiltered.join(members.select("id").distinct(), "id", "left_semi")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    components = _cluster_similar_documents(
        members,
        materialize_to_parquet(candidates)[0],
        exact_threshold,
        shingle_words,
        block_rows,
    )

    assignments = sketches.select("doc_id", "n_shingles").join(
        duplicates, "doc_id", "left"
    )
    assignments = assignments.withColumn("id", coalesce("id", "doc_id"))
    return lookup_join(assignments, components, "id").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "doc_id = coalesce(component, id) AS kept",
    )


def _build_sketches(texts: DataFrame, width: int, banding: Banding) -> DataFrame:
    """Compute each document's `n_shingles`, shingle set `digest` and LSH `buckets`."""
    minhash = CirculantMinHash(banding.bands * banding.rows)

    def sketch_block(block: pa.Array) -> Columns:
        hash_sets = shingle_hashes(block, width)
        buckets = banding.buckets(
            np.stack([minhash.signature(hashes) for hashes in hash_sets])
        )
        bucket_lists = to_list_array(
            buckets.ravel(), np.arange(len(hash_sets) + 1) * banding.bands
        )
        return (
            list(map(len, hash_sets)),
            list(map(xxh3_128_digest, hash_sets)),
            bucket_lists,
        )

    return map_texts(
        texts, sketch_block, "n_shingles long, digest binary, buckets array<long>"
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `id` and `size` for members of buckets with more than one document."""
    members = sketches.selectExpr("doc_id AS id", "explode(buckets) AS bucket")
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return lookup_join(members, bucket_sizes.filter("size > 1"), "bucket", "inner")


def _cluster_similar_documents(
    members: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    width: int,
    block_rows: int,
) -> DataFrame:
    """Return the `id` and connected `component` of each linked document.

    Within a tile, each member is first verified against only its closest few candidates, so large
    matching groups merge with few comparisons. The quota grows until no candidate list is truncated.
    """

    def build_bitmaps(block: pa.Array) -> Columns:
        hash_sets = shingle_hashes(block, width)
        return list(map(len, hash_sets)), list(map(parity_bitmap, hash_sets))

    bitmaps, _ = materialize_to_parquet(
        map_texts(texts, build_bitmaps, "n_shingles long, bitmap binary")
    )
    checked_pairs, _ = materialize_to_parquet(_pairs_with_pivots(members))
    links, _ = materialize_to_parquet(_verified(checked_pairs, texts, threshold, width))
    components = connected_components(links).toDF("id", "component")
    quota = _INITIAL_CANDIDATE_QUOTA
    while True:
        grouped = lookup_join(members, components, "id")
        grouped = grouped.withColumn("group", coalesce("component", "id"))
        tiled = lookup_join(
            assign_tiles(grouped, ["bucket"], block_rows), bitmaps, "id", "inner"
        )
        candidates, _ = materialize_to_parquet(
            _find_candidate_pairs(tiled, threshold, quota).subtract(checked_pairs)
        )
        pairs = candidates.dropna()
        if not pairs.isEmpty():
            new_links, num_new_links = materialize_to_parquet(
                _verified(pairs, texts, threshold, width)
            )
            checked_pairs = checked_pairs.union(pairs)
            links = links.union(new_links)
            if num_new_links:
                components = connected_components(links).toDF("id", "component")
        if candidates.filter("a IS NULL").isEmpty():
            return components
        quota **= 3


def _pairs_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each bucket's pivot `a` with every other member `b`.

    The pivot is the member whose buckets have the largest total size. It is usually the original
    document in a near-duplicate group, and the same document in every band.
    """
    bucket_size_totals = members.groupBy("id").agg(F.sum("size").alias("company"))
    pivot = max_by("id", struct("company", "id")).alias("a")
    pivots = members.join(bucket_size_totals, "id").groupBy("bucket").agg(pivot)
    pairs = lookup_join(members, pivots, "bucket", "inner").selectExpr("a", "id AS b")
    return pairs.filter("a != b").distinct()


def _find_candidate_pairs(
    tiled: DataFrame, threshold: Fraction, quota: int
) -> DataFrame:
    """Return cross-group pairs that pass the bitmap filter, up to `quota` per member and tile.

    A null sentinel row indicates that a candidate list was truncated.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def filter_tile_pairs(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        names = ("id", "group", "n_shingles", "left", "right", "bitmap")
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in names]
        for start, end in itertools.pairwise(offsets):
            ids, groups, sizes, left, right, bitmaps = (
                column[start:end] for column in columns
            )
            bitmaps, pairs = folded(list(bitmaps)), []
            for row in np.flatnonzero(left):
                eligible = (
                    groups > groups[row]
                    if right[row]
                    else right & (groups != groups[row])
                )
                others = np.flatnonzero(eligible)
                min_distance = np.bitwise_count(bitmaps[others] ^ bitmaps[row]).sum(
                    1, np.int64
                )
                min_distance = np.maximum(min_distance, abs(sizes[others] - sizes[row]))
                slack = (denominator - numerator) * (sizes[others] + sizes[row]) - (
                    denominator + numerator
                ) * min_distance
                closest = others[slack >= 0][np.argsort(-slack[slack >= 0])]
                pairs += [(ids[row], other) for other in ids[closest[:quota]]]
                pairs += [(None, None)] * (len(closest) > quota)
            if pairs:
                yield list(zip(*pairs))

    return map_groups(tiled, ["bucket", "tile"], filter_tile_pairs, "a long, b long")


def _verified(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity on unhashed shingles meets the threshold.

    The candidates of each anchor document `a` are split into salted groups. The anchor's text is
    shuffled once per group and sorted ahead of the candidates' texts.
    """

    def verify_partition(batches: Batches) -> Iterator[Columns]:
        anchor_shingles = set()
        for block in iter_blocks(batches):
            is_match = []
            for a, b, text in zip(*(column.to_pylist() for column in block.columns)):
                shingles = shingle_set(text, width)
                if a == b:
                    anchor_shingles = shingles
                intersection_size = len(anchor_shingles & shingles)
                union_size = len(anchor_shingles) + len(shingles) - intersection_size
                is_match.append(a != b and intersection_size >= threshold * union_size)
            yield block.drop_columns("text").filter(is_match).columns

    salt_counts = pairs.groupBy("a").agg(
        ceil(count("*") / _PARTNERS_PER_TASK).alias("portions")
    )
    candidates = lookup_join(pairs, salt_counts, "a").selectExpr(
        "a", "pmod(xxhash64(b), portions)", "b"
    )
    anchors = salt_counts.selectExpr("a", "explode(sequence(0L, portions - 1))", "a")
    salted = lookup_join(
        candidates.union(anchors).toDF("a", "portion", "id"), texts, "id", "inner"
    )
    salted = salted.repartition("a", "portion").sortWithinPartitions(
        "a", "portion", expr("id != a")
    )
    return map_batches(
        salted.select("a", "id", col("text").cast("binary")),
        verify_partition,
        "a long, b long",
    )
