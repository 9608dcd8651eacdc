"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. Every stage
except the last returns only the columns of the ``documents`` schema. Rows with null or empty text, or
with nulls in other columns, pass through every stage. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size, struct, when

from tideledger.llm import bpe, decontamination, near_duplicates, pii, toxicity
from tideledger.llm.corpus import BENCHMARK, DOCUMENTS, toxicity_training_labels
from tideledger.operators.joins import size_aware_lookup_join
from tideledger.sources.datasets import spread
from tideledger.workspace import materialize, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and their stored labels, then drop those classified as toxic."""
    docs = _select_documents(docs)
    model = toxicity.fit(docs, toxicity_training_labels(spark, sf_dir))
    return (
        model.score(docs)
        .filter(col("score") < toxicity.TOXICITY_THRESHOLD)
        .select(docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate group, breaking ties by the smallest row."""
    docs = _select_documents(docs)
    groups = near_duplicates.near_duplicate_groups(docs).dropna(subset="doc_id")
    duplicate_ids = materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = size_aware_lookup_join(
        docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    tied_docs = size_aware_lookup_join(
        docs, duplicate_ids.filter("kept").select("doc_id"), ["doc_id"], "left_semi"
    )
    return unique_docs.unionByName(
        tied_docs.groupBy("doc_id").agg(F.min(struct("*")).alias("row")).select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _select_documents(docs)
    docs_with_leaks = decontamination.find_leaks(docs, BENCHMARK.read(spark, sf_dir))
    return docs_with_leaks.filter(size("leaks") == 0).select(docs.columns)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for redacted documents."""
    docs = _select_documents(docs)
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return pii.redact(docs).withColumn("n_chars", n_chars).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, token count and decoded text for each document."""
    encoded_docs = bpe.encode_and_decode(_select_documents(docs))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_docs.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each stage's output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_folder(spark, "corpus-pipeline") as scratch_dir:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def _select_documents(docs: DataFrame) -> DataFrame:
    return spread(docs.select(DOCUMENTS.schema.names))
