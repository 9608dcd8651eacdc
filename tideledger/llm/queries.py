"""Predefined queries over a stored corpus. Each takes a SparkSession and the dataset directory.

When an operator's output is as large as the corpus, the query returns checksums instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tideledger.llm import (
    bpe,
    decontamination,
    language_id,
    lm_scoring,
    near_duplicates,
    pii,
    repeated_passages,
    token_shards,
    toxicity,
)
from tideledger.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    TOXICITY_HOLDOUT,
    in_fold,
    read_texts,
    toxicity_training_labels,
)
from tideledger.llm.pii_rules import BASE_KINDS, DISCOVERED_KIND
from tideledger.llm.tokenization import encode_with_tokenizers
from tideledger.workspace import make_scratch_path

END_OF_DOCUMENT_ID = 2


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its ids and decoded text."""
    return bpe.encode_and_decode(read_texts(spark, data_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and matches as ``item:edit distance``."""
    leaks_df = decontamination.find_leaks(
        read_texts(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    formatted_leaks = transform(
        "leaks", lambda leak: concat_ws(":", leak["item_id"], leak["distance"])
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        array_join(formatted_leaks, ",").alias("items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_texts(spark, data_dir)
    model = toxicity.fit(docs, toxicity_training_labels(spark, data_dir))
    return model.score(docs).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_token_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, token count and CRC-32."""
    folder = folder or make_scratch_path(spark, "tokens")
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    token_shards.write_shards(
        docs, encode_with_tokenizers(), folder, END_OF_DOCUMENT_ID
    )
    tokens_df = token_shards.read_shards(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, linking pairs with word-bigram Jaccard similarity >= 0.8."""
    return near_duplicates.near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words=2, threshold=0.8
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one of seven folds held out."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(2, 7)
    model = lm_scoring.fit(docs.filter(~held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on labelled documents with one of four folds held out."""
    held_out = in_fold(2, 4)
    model = language_id.fit(DOCUMENTS.read(spark, data_dir).filter(~held_out))
    predictions_df = model.predict(read_texts(spark, data_dir))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and its spans as comma-separated ``kind:start:end``.

    ``base_sha256`` is the digest of the spans detected by pattern matching alone.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find_personal_data(read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and the remainder's SHA-256."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeated_passages.remove_repeats(
        read_texts(spark, data_dir), length=50
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
