"""Queries that run each operator on the full corpus in a data directory, with auditable output.

The directory contains `documents` (`doc_id`, `text`), `labels` (`doc_id`, `quality`, `toxic`) and
`embeddings` (`vec_id`, `embedding`, `label`). Texts and token ids are reported as digests; the
underlying operators return them in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from rollbook.llm.bpe import count_ids, decode, encode
from rollbook.llm.context_mixing import fit_context_model, score_texts
from rollbook.llm.corpus import is_held_out, deduplicate_by_id, read_table, select_texts
from rollbook.llm.embedding_dedup import find_embedding_duplicates
from rollbook.llm.exact_dedup import find_exact_duplicates
from rollbook.llm.near_dedup import find_near_duplicates
from rollbook.llm.packing import Packer
from rollbook.llm.pii import KINDS, find_personal_data
from rollbook.llm.quality import fit_quality, score_quality
from rollbook.llm.substring_dedup import remove_repeated_substrings
from rollbook.llm.toxicity import fit_toxicity, score_toxicity
from rollbook.llm.unigram import count_words, score_words
from rollbook.llm.vocabulary import Vocabulary

_LABEL_FOLDS = 5


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "recipe"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences; return each piece's position and token CRC-32."""
    packer = Packer(capacity=1024, end_id=2)
    pieces = packer.cut(
        read_table(spark, data_dir, "documents"), Vocabulary.load(tokenizer_file)
    )
    return packer.place(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), 0.85, shingle_words=5
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte windows; return per-document counts and a digest of what remains."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remaining")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality (pass threshold 0.3), holding out 20% of labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_training_labels(spark, data_dir))
    return _with_predictions(score_quality(documents, model), 0.3)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with context-mixing and unigram models, holding out 10% from training."""
    documents = deduplicate_by_id(
        select_texts(read_table(spark, data_dir, "documents"))
    )
    training_docs = documents.filter(~is_held_out(10))
    baseline = score_words(documents, count_words(training_docs))
    scores = baseline.join(
        score_texts(documents, fit_context_model(training_docs)), "doc_id"
    )
    return scores.select(
        "doc_id", is_held_out(10).alias("held_out"), *scores.columns[1:]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity (threshold 0.5), holding out 20% of labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_training_labels(spark, data_dir))
    return _with_predictions(score_toxicity(documents, model), 0.5)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer_file)
    encoded = encode(read_table(spark, data_dir, "documents"), vocabulary)
    return decode(encoded, vocabulary).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group per label (cosine threshold 0.98)."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"), 0.98)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(_LABEL_FOLDS))


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out(_LABEL_FOLDS).alias("held_out"), "score", predicted
    )
