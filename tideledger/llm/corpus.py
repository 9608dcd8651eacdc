"""Dataset definitions for a text corpus, and helpers for the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tideledger.sources.datasets import Dataset, spread

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Binary (0/1) labels for a subset of the documents.
LABELS = Dataset("labels", "doc_id bigint, quality int, toxic int")

# Evaluation items, which must not appear in training data.
BENCHMARK = Dataset("benchmark", "item_id bigint, text string")

# The (fold, number of folds) whose toxicity labels are held out from training.
TOXICITY_HOLDOUT = (0, 5)


def read_texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and any extra columns of all documents, with enough partitions to use all cores."""
    return spread(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "text", *extra_columns
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return LABELS.read(spark, data_dir).filter(~in_fold(*TOXICITY_HOLDOUT))
