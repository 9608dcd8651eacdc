"""A toxicity classifier trained by weak supervision (Ratner et al., "Data programming", 2016).

Lexicon and regex voters (labeling functions) vote on every document. A generative label model estimates
their accuracies and correlations from their agreement and any available labels. A linear classifier over
hashed words and voter signals is then trained on that model's posterior labels and scores the corpus.

Additional lexicons are induced in two steps: first from labeled texts, then from unlabeled texts
pseudo-labeled by the current voters, which adds words that co-occur with known abusive terms. Both steps
drop near-duplicates; otherwise every rare word in a heavily duplicated text would look abusive.

Votes are aggregated into counts per vote pattern before fitting the label model. Only the training sample
is shuffled, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    substring,
    xxhash64,
)

from tideledger.llm.batches import (
    apply_batched_udf,
    flatten_lists,
    list_array,
    offsets_to_parent_indices,
    slice_batches,
    sanitized_text,
)
from tideledger.llm.label_model import LabelModel, fit_label_model, sigmoid
from tideledger.llm.logistic import SparseMatrix, fit_logistic
from tideledger.llm.minhash import SYMBOL_BYTES, sketch
from tideledger.llm.text import hash_strings
from tideledger.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    Lexicon,
    Pattern,
    WordCounts,
    build_induced_lexicons,
    hit_density_score,
    select_discriminative_cues,
)
from tideledger.operators.joins import size_aware_lookup_join
from tideledger.workspace import materialize, scratch_folder

TOXICITY_THRESHOLD = 0.5

_WORD_BUCKETS = 2**18
_WORD_PENALTY = 10.0
_SIGNAL_PENALTY = 0.1
_VOTE_THRESHOLD = 0.5
_SHINGLE_WORDS = 5
_LSH_BANDS = 8
_HASHES_PER_BAND = 2


@dataclass(frozen=True)
class VoterEnsemble:
    """An ensemble of voters. Each emits a signal in [0, 1] and fires when it is at least 0.5."""

    lexicons: tuple[Lexicon, ...] = LEXICONS
    patterns: tuple[Pattern, ...] = PATTERNS

    @property
    def is_hostile(self) -> np.ndarray:
        return np.array(
            [voter.is_hostile for voter in (*self.lexicons, *self.patterns)]
        )

    @property
    def feature_count(self) -> int:
        return _WORD_BUCKETS + len(self.is_hostile) + 2

    def with_cues(self, cues: Iterable[str]) -> VoterEnsemble:
        return VoterEnsemble(
            self.lexicons + build_induced_lexicons(cues), self.patterns
        )

    def signals(self, texts: pa.Array, words: WordCounts) -> np.ndarray:
        columns = [words.signal(lexicon) for lexicon in self.lexicons]
        for pattern in self.patterns:
            columns.append(
                pc.match_substring_regex(texts, pattern.regex).to_numpy(
                    zero_copy_only=False
                )
            )
        return np.stack(columns, axis=1, dtype=float)

    def suspect(self, texts: pa.Array, words: WordCounts) -> np.ndarray:
        """Return a mask of the texts for which any hostile voter fires."""
        return (self.signals(texts, words) >= _VOTE_THRESHOLD)[:, self.is_hostile].any(
            axis=1
        )

    def vote_bits(self, texts: pa.Array) -> pa.Array:
        votes = self.signals(texts, WordCounts.of(texts)) >= _VOTE_THRESHOLD
        return pa.array(votes @ (1 << np.arange(votes.shape[1])))

    def features(self, texts: pa.Array) -> tuple[SparseMatrix, np.ndarray]:
        """Return the feature matrix (hashed words, voter signals, max hostile signal, intercept) and the votes."""
        words = WordCounts.of(texts)
        signals = self.signals(texts, words)
        # Take square roots so that abuse signals decay sublinearly when diluted in long texts.
        dense = np.sqrt(
            np.column_stack(
                [signals, (signals * self.is_hostile).max(axis=1), np.ones(len(texts))]
            )
        )
        rows, columns = dense.nonzero()
        buckets = (hash_strings(words.distinct) % _WORD_BUCKETS).astype(np.int64)
        features = SparseMatrix(
            np.concatenate([words.rows, rows]),
            np.concatenate([buckets[words.codes], _WORD_BUCKETS + columns]),
            np.concatenate(
                [
                    hit_density_score(words.counts, words.lengths[words.rows]),
                    dense[rows, columns],
                ]
            ),
            (len(texts), self.feature_count),
        )
        return features, signals >= _VOTE_THRESHOLD


@dataclass(frozen=True)
class ToxicityModel:
    voters: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that the full ``text`` is toxic.

        No other column is read, so duplicate texts get the same score. A null or empty text is scored
        using only the intercept.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(self.voters.features(texts)[0].times(self.weights).round(9))
            )

        return docs.withColumn(
            output_col,
            apply_batched_udf(sanitized_text(), "double", lambda: score_batch),
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    voters: VoterEnsemble = VoterEnsemble(),
    max_labels: int = 50_000,
    training_bytes: int = 24 * 2**20,
    max_cues: int = 4_096,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and a possibly empty ``labels`` table (``doc_id``, ``toxic``).

    Up to ``max_labels`` labels, sampled by ID hash, are used to induce additional lexicons and anchor the
    label model. A document sample of about ``training_bytes`` extends those lexicons, and the classifier is
    trained on its posterior labels. Each induction step adds at most ``max_cues`` entries.
    Labels with a null in either column are ignored, and conflicting labels resolve to toxic.
    """
    spark = docs.sparkSession
    known_labels = (
        labels.select("doc_id", col("toxic").cast("int")).dropna().groupBy("doc_id")
    )
    known_labels = (
        known_labels.agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
        .toArrow()
    )
    toxic_prior = (np.count_nonzero(known_labels["toxic"]) + 1) / (
        known_labels.num_rows + 2
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    is_sampled = pmod(xxhash64("text"), total_bytes + 1) <= training_bytes
    texts = texts.join(
        broadcast(spark.createDataFrame(known_labels)), "doc_id", "left"
    ).drop("doc_id")

    with scratch_folder(spark, "toxicity") as scratch:
        examples = materialize(
            texts.filter(is_sampled | isnotnull("toxic")).distinct(), scratch
        )
        sample, deduped = examples.filter(is_sampled), _drop_near_duplicates(
            examples, scratch
        )
        cues = select_discriminative_cues(
            deduped.dropna(), toxic_prior, max_cues, voters.suspect
        )
        cues |= select_discriminative_cues(
            deduped.filter(is_sampled),
            toxic_prior,
            max_cues,
            voters.with_cues(cues).suspect,
        )
        voters = voters.with_cues(cues)
        label_model = _fit_label_model_from_votes(texts, voters)
        # Always add the empty text as a negative example, so a model with no evidence flags nothing.
        sample = sample.unionByName(
            spark.range(0, 1, 1, 1).select(lit("").alias("text"), lit(0).alias("toxic"))
        )
        return ToxicityModel(
            voters, label_model, _fit_classifier(sample, voters, label_model)
        )


def _drop_near_duplicates(examples: DataFrame, scratch: str) -> DataFrame:
    """Deduplicate within each label, keeping examples that have the lowest key in all their MinHash LSH buckets."""
    keyed = examples.withColumn("key", xxhash64("text", "toxic"))
    band_bytes = _HASHES_PER_BAND * SYMBOL_BYTES
    signatures = keyed.select(
        "key",
        "toxic",
        sketch(_SHINGLE_WORDS, _LSH_BANDS * _HASHES_PER_BAND).alias("sketch"),
    )
    bands = array(
        *[
            substring("sketch.signature", band * band_bytes + 1, band_bytes)
            for band in range(_LSH_BANDS)
        ]
    )
    banded = signatures.select(
        "key", "toxic", posexplode(bands).alias("band", "hashes")
    )
    min_key_counts = (
        banded.groupBy("toxic", "band", "hashes")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
    )
    retained_keys = materialize(
        min_key_counts.filter(col("count") == _LSH_BANDS).select("key"), scratch
    )
    return size_aware_lookup_join(keyed, retained_keys, ["key"], "left_semi").drop(
        "key"
    )


def _fit_label_model_from_votes(texts: DataFrame, voters: VoterEnsemble) -> LabelModel:
    if len(voters.is_hostile) > 63:
        raise ValueError("a pattern of votes holds at most 63 voters")
    with_votes = texts.withColumn(
        "votes", apply_batched_udf(col("text"), "long", lambda: voters.vote_bits)
    )
    pattern_counts = (
        with_votes.groupBy("votes", col("toxic").cast("double").alias("label"))
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    bitmasks, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    votes = (bitmasks[:, None] >> np.arange(len(voters.is_hostile))) & 1 == 1
    initial_posterior = np.where((votes & voters.is_hostile).any(axis=1), 0.95, 0.01)
    return fit_label_model(votes, counts, labels, initial_posterior)


def _fit_classifier(
    sample: DataFrame, voters: VoterEnsemble, label_model: LabelModel
) -> np.ndarray:
    def featurize_batches(batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            (rows, columns, values, _), votes = voters.features(batch["text"])
            order = rows.argsort(kind="stable")
            offsets = rows[order].searchsorted(np.arange(len(votes) + 1))
            posterior = label_model.posterior_given_labels(votes)
            yield pa.record_batch(
                {
                    "target": pc.coalesce(batch["toxic"].cast(pa.float64()), posterior),
                    "columns": list_array(columns[order].astype(np.int32), offsets),
                    "values": list_array(values[order].astype(np.float32), offsets),
                }
            )

    train_data = sample.mapInArrow(
        featurize_batches, "target double, columns array<int>, values array<float>"
    ).toArrow()
    (columns, offsets), (values, _) = (
        flatten_lists(train_data[name].combine_chunks())
        for name in ("columns", "values")
    )
    shape = (train_data.num_rows, voters.feature_count)
    features = SparseMatrix(
        offsets_to_parent_indices(offsets),
        columns.to_numpy().astype(np.intp),
        values.to_numpy(),
        shape,
    )
    penalties = np.where(
        np.arange(voters.feature_count) < _WORD_BUCKETS, _WORD_PENALTY, _SIGNAL_PENALTY
    )
    return fit_logistic(features, train_data["target"].to_numpy(), penalties)
