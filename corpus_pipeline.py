"""Pipeline that converts raw documents into packed training sequences.

Removes toxic documents, then exact and near duplicates, masks PII, and tokenizes and packs the
text. Each stage takes the session, the previous stage's output and the data directory. All stages
but the last return the columns in `COLUMNS` and ignore any others. Null text is treated as empty
but stays null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from rollbook.llm.corpus import deduplicate_by_id, read_table
from rollbook.llm.exact_dedup import find_exact_duplicates
from rollbook.llm.near_dedup import find_near_duplicates
from rollbook.llm.packing import Packer
from rollbook.llm.pii import mask_personal_data
from rollbook.llm.queries import read_training_labels
from rollbook.llm.sieve import sieve
from rollbook.llm.toxicity import drop_toxic, fit_toxicity
from rollbook.llm.vocabulary import Vocabulary
from rollbook.session import temporary_setting
from rollbook.sources.scratch import materialize_to_parquet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    _limit_arrow_batch_size(spark)
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs.select(*COLUMNS), model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id.

    Rows with a null id are dropped. If several rows share an id, the greatest row is kept.
    """
    return _filter_kept_documents(docs, find_exact_duplicates(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Rows with a null id are dropped. If several rows share an id, the greatest row is kept.
    """
    _limit_arrow_batch_size(spark)
    return _filter_kept_documents(
        docs, find_near_duplicates(docs, 0.8, shingle_words=5)
    )


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. No rows are dropped."""
    _limit_arrow_batch_size(spark)
    masked = mask_personal_data(docs.select(*COLUMNS))
    return masked.withColumn(
        "n_chars", coalesce(length("text"), "n_chars").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 1024-token sequence."""
    _limit_arrow_batch_size(spark)
    chunks = Packer(capacity=1024, end_id=2).pack(docs, Vocabulary.load())
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_identifiers),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output to Parquet.

    The session configuration is restored afterwards.
    """
    docs = read_table(spark, sf_dir, "documents")
    with temporary_setting(spark, _BATCH_BYTES_SETTING, _get_batch_bytes(spark)):
        for _, stage in STAGES:
            docs, _ = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _get_batch_bytes(spark: SparkSession) -> str:
    """Return the configured batch size or a small default, as tasks hold several off-heap copies."""
    return spark.conf.get(_BATCH_BYTES_SETTING, None) or "8m"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit. It must stay set because stages are evaluated lazily."""
    spark.conf.set(_BATCH_BYTES_SETTING, _get_batch_bytes(spark))


def _filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    dropped_ids, _ = materialize_to_parquet(
        dedup_results.filter("NOT kept").select("doc_id")
    )
    candidates, non_candidates = sieve(
        deduplicate_by_id(docs.select(*COLUMNS)), dropped_ids
    )
    return non_candidates.union(candidates.join(dropped_ids, "doc_id", "left_anti"))
