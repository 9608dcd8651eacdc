"""Document scoring with a language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The log-bilinear
model predicts the frequent words and one shared token for all rare words. That token's probability is
divided among the rare words according to their corpus counts, so the probabilities of all words, plus one
unseen word, sum to 1.

Neither counting nor training is sampled: each task trains a model replica on its partition, and the
replicas are averaged after each pass. A size-limited table of the most frequent words' counts is shipped to
the tasks, so hot keys are never shuffled; only occurrences of the other words are joined with their counts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from tideledger.llm.batches import (
    apply_batched_udf,
    list_array,
    offsets_to_parent_indices,
    slice_batches,
    struct_array,
    sanitized_text,
    with_struct_fields,
)
from tideledger.llm.log_bilinear import BOUNDARY_ID, LogBilinear, ModelConfig
from tideledger.llm.text import TokenizedTexts, split_words
from tideledger.operators.joins import lookup_join
from tideledger.workspace import materialize

_RARE_WORD_ID = 1
_FIRST_WORD_ID = 2
_MAX_LISTED_BYTES = 64
_WEIGHTS_PER_BLOCK = 1024
_TOKENS_PER_REPLICA = 2**21


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, sorted by descending count. The first ``modelled`` have their own token ids."""

    words: pa.Array
    counts: np.ndarray
    modelled: int
    texts: int
    tokens: int
    distinct: int

    @property
    def smoothed_total(self) -> int:
        return self.tokens + self.distinct + 1

    @property
    def frequencies(self) -> np.ndarray:
        """Add-one smoothed word counts, summed per token id."""
        smoothed = self.counts[: self.modelled] + 1
        return np.append(
            [
                self.texts + 1,
                max(self.smoothed_total - self.texts - 1 - smoothed.sum(), 1),
            ],
            smoothed,
        )

    def look_up(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokenized texts, each word's vocabulary rank (-1 if absent), and token ids with end tokens."""
        words = split_words(pc.ascii_lower(texts))
        ranks = (
            pc.index_in(words.distinct, self.words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        ids = np.where(
            (ranks >= 0) & (ranks < self.modelled),
            ranks + _FIRST_WORD_ID,
            _RARE_WORD_ID,
        )
        return words, ranks, np.insert(ids, words.offsets[1:], BOUNDARY_ID)


@dataclass(frozen=True)
class CorpusModel:
    """A trained model and the materialized table of every ``word`` and its ``count``."""

    vocabulary: Vocabulary
    shape: ModelConfig
    weights: np.ndarray
    word_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the model's log10 probability of the full ``text``, and ``base_score`` is the add-one
        smoothed unigram baseline. Known tokens are those seen in training. A null or empty text has only the
        end token. Rows are scored independently, regardless of their ids; other columns are ignored.
        """
        fields = "n_tokens long, n_known long, base_score double, score double, unlisted array<string>"
        scorer_factory = partial(
            _build_scorer, self.vocabulary, self.shape, self.weights
        )
        scored = with_struct_fields(
            docs.select("doc_id", "text"),
            apply_batched_udf(sanitized_text(), f"struct<{fields}>", scorer_factory),
        )
        scored = materialize(
            scored.drop("text").withColumn("row", monotonically_increasing_id())
        )

        # Out-of-vocabulary words were scored as unseen, so correct both scores using their actual counts.
        oov_counts = lookup_join(
            scored.select("row", explode("unlisted").alias("word")),
            self.word_counts,
            ["word"],
        )
        corrections = oov_counts.groupBy("row").agg(
            count("*").alias("seen"), F.sum(log10(col("count") + 1)).alias("gain")
        )
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("seen")).alias("n_known"),
            *[
                (col(name) + zeroifnull("gain")).alias(name)
                for name in ("base_score", "score")
            ],
        )


def fit(
    docs: DataFrame,
    shape: ModelConfig = ModelConfig(),
    model_words: int = 2**14 - _FIRST_WORD_ID,
    listed_words: int = 2**18,
    num_passes: int = 4,
    min_pass_tokens: int = 2**20,
) -> CorpusModel:
    """Train on every ``text`` without deduplicating; nulls are treated as empty strings.

    The corpus is sharded across ``num_passes`` passes, so each token is trained on once. A corpus too small to
    give each pass ``min_pass_tokens`` has its shards reused. If there are no rows, all words are unseen.
    """
    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(
        word_counts, texts.count(), listed_words, model_words
    )

    weights = LogBilinear(vocabulary.frequencies, shape).weights
    num_shards = min(max(vocabulary.tokens // min_pass_tokens, 1), num_passes)
    # Each replica must train on enough tokens to justify the cost of shuffling its weights.
    num_replicas = max(
        vocabulary.tokens // (num_shards * _TOKENS_PER_REPLICA),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    for pass_index in range(num_passes):
        shard = texts.filter(
            pmod(xxhash64("text"), num_shards) == pass_index % num_shards
        ).coalesce(num_replicas)
        weights = _train_averaged_pass(shard, vocabulary, shape, weights, pass_index)
    return CorpusModel(vocabulary, shape, weights, word_counts)


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _build_vocabulary(
    word_counts: DataFrame, num_texts: int, listed_words: int, model_words: int
) -> Vocabulary:
    """Build a vocabulary of at most ``listed_words`` words, choosing the frequency cutoff from a histogram."""
    binned = word_counts.withColumn("level", floor(8 * log2("count")))
    histogram = (
        binned.groupBy("level")
        .agg(count("*").alias("words"), F.sum("count").alias("tokens"))
        .collect()
    )
    histogram.sort(reverse=True)
    cutoff_index = np.cumsum([bucket.words for bucket in histogram]).searchsorted(
        listed_words, "right"
    )
    cutoff_level = (
        histogram[cutoff_index].level if cutoff_index < len(histogram) else -1
    )
    top_words = binned.filter(
        (col("level") > cutoff_level) & (octet_length("word") <= _MAX_LISTED_BYTES)
    )
    top_words = (
        top_words.select("word", "count")
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    counts = top_words["count"].to_numpy()
    return Vocabulary(
        top_words["word"].combine_chunks(),
        counts,
        modelled=min(model_words, np.count_nonzero(counts > 2)),
        texts=num_texts,
        tokens=num_texts + sum(bucket.tokens for bucket in histogram),
        distinct=(num_texts > 0) + sum(bucket.words for bucket in histogram),
    )


def _train_averaged_pass(
    texts: DataFrame,
    vocabulary: Vocabulary,
    shape: ModelConfig,
    weights: np.ndarray,
    pass_index: int,
):
    """Train one replica per partition and return the average of their parameters, weighted by token count."""

    def train_partition(batches) -> Iterator[pa.RecordBatch]:
        model = LogBilinear(vocabulary.frequencies, shape, weights)
        rng = np.random.default_rng(pass_index)
        num_tokens = 0
        for batch in slice_batches(batches, "text"):
            ids = vocabulary.look_up(batch["text"])[2]
            model.train(ids, rng, pace=1 / math.sqrt(pass_index + 1))
            num_tokens += len(ids)
        if num_tokens:
            starts = np.arange(0, len(weights), _WEIGHTS_PER_BLOCK)
            blocks = list_array(model.weights, np.append(starts, len(weights)))
            yield pa.record_batch(
                {
                    "start": starts,
                    "tokens": np.full(len(starts), num_tokens),
                    "block": blocks,
                }
            )

    replica_blocks = texts.mapInArrow(
        train_partition, "start long, tokens long, block array<float>"
    )
    blocks = (
        replica_blocks.repartition("start")
        .mapInArrow(_average_blocks, "start long, block array<float>")
        .toArrow()
    )
    return (
        pc.list_flatten(blocks.sort_by("start")["block"]).to_numpy()
        if blocks.num_rows
        else weights
    )


def _average_blocks(batches) -> Iterator[pa.RecordBatch]:
    weighted_sums = defaultdict(float)
    token_totals = defaultdict(int)
    for batch in batches:
        for start, num_tokens, block in zip(
            *(column.to_numpy(False) for column in batch.columns), strict=True
        ):
            weighted_sums[start] += block.astype(float) * num_tokens
            token_totals[start] += num_tokens
    if weighted_sums:
        blocks = [
            (weighted_sums[start] / token_totals[start]).astype(np.float32)
            for start in weighted_sums
        ]
        yield pa.record_batch({"start": list(weighted_sums), "block": blocks})


def _build_scorer(vocabulary: Vocabulary, shape: ModelConfig, weights: np.ndarray):
    model = LogBilinear(vocabulary.frequencies, shape, weights)
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)
    log_total, log_rare_total = np.log10(
        [vocabulary.smoothed_total, vocabulary.frequencies[_RARE_WORD_ID]]
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        words, ranks, ids = vocabulary.look_up(texts)
        text_indices = offsets_to_parent_indices(words.offsets)
        num_tokens = np.diff(words.offsets) + 1
        oov_indices = np.flatnonzero(ranks < 0)
        oov_offsets = oov_indices.searchsorted(words.offsets)
        log_count_sums = np.bincount(
            text_indices, log_counts[ranks], len(texts)
        ) + math.log10(vocabulary.texts + 1)
        rare_log_probs = np.where(
            ids[ids != BOUNDARY_ID] == _RARE_WORD_ID,
            log_counts[ranks] - log_rare_total,
            0,
        )
        model_log_probs = np.add.reduceat(
            model.log10_probabilities(ids), words.offsets[:-1] + np.arange(len(texts))
        )
        return struct_array(
            n_tokens=num_tokens,
            n_known=num_tokens - np.diff(oov_offsets) - (vocabulary.texts == 0),
            base_score=log_count_sums - num_tokens * log_total,
            score=model_log_probs
            + np.bincount(text_indices, rare_log_probs, len(texts)),
            unlisted=list_array(
                words.distinct.take(words.codes[oov_indices]), oov_offsets
            ),
        )

    return score_batch
