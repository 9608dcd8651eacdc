"""Language identification by cross-parsing entropy.

Each language has a suffix automaton built from labelled reference text. An input is parsed into longest
matches (phrases) against each automaton. A phrase costs the bits needed to encode a pointer into the reference,
which makes references of different sizes comparable. The language with the lowest total cost is predicted.

Fitting shuffles only a sample of passages, and prediction needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tideledger.llm.batches import (
    apply_batched_udf,
    binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    struct_array,
    sanitized_text,
    with_struct_fields,
)
from tideledger.llm.suffix_automaton import build_edges, count_phrases
from tideledger.llm.text import fold

UNDETERMINED = "und"

# Texts are split into passages of this size for vectorized parsing. Phrases never cross passage boundaries.
PASSAGE_BYTES = 256
_LENGTH_BITS = 4
_SLICE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Suffix automaton edges and per-phrase cost in bits for each language, sorted by language."""

    languages: tuple[str, ...]
    automata: tuple[np.ndarray, ...]
    phrase_bits: tuple[float, ...]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred``, ``score`` and ``bits_per_byte``, using only the full ``text``.

        ``score`` is the predicted language's normalized, temperature-scaled likelihood, from 0 to 1. Null texts
        and texts without letters get ``und``, score 0 and null bits, as do all texts if the model has no
        languages. Ties go to the language that sorts first. Duplicate rows give duplicate results.
        """
        schema = "struct<lang_pred string, score double, bits_per_byte double>"
        return with_struct_fields(
            docs,
            apply_batched_udf(
                sanitized_text(), schema, lambda: self._predict, _SLICE_BYTES
            ),
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        passages, offsets, lengths = _split_passages(texts)
        columns = np.ascontiguousarray(passages.T)
        text_indices = offsets_to_parent_indices(offsets)
        bits = np.zeros((max(len(self.languages), 1), len(texts)))
        for lang_index, (edges, cost) in enumerate(
            zip(self.automata, self.phrase_bits, strict=True)
        ):
            bits[lang_index] = cost * np.bincount(
                text_indices, count_phrases(edges, columns), len(texts)
            )

        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        can_predict = has_letter & bool(self.languages)
        min_bits = bits.min(axis=0)
        lengths = np.maximum(lengths, 1)
        # Noise in the phrase count grows with the square root of the text length.
        confidence = 1 / np.exp2((min_bits - bits) / np.sqrt(lengths)).sum(axis=0)
        predictions = np.where(can_predict, bits.argmin(axis=0), len(self.languages))
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            score=np.where(can_predict, confidence, 0.0),
            bits_per_byte=pa.array(min_bits / lengths, mask=~can_predict),
        )


def fit(
    labelled_docs: DataFrame, passages_per_language: int = 512, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Each automaton is built from at most ``passages_per_language`` distinct passages. Sampling is hash-based,
    so it is unaffected by duplicates or row order. Raises ``ValueError`` if there are more than
    ``max_languages`` languages, since every task holds all automata in memory, at 3 MB each.
    """
    docs = labelled_docs.filter(isnotnull("lang")).select(
        "lang", sanitized_text().alias("text")
    )
    docs = docs.filter(col("text").rlike(r"\p{L}"))
    counts = docs.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
    counts = counts.limit(max_languages + 1).toArrow()
    if counts.num_rows > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    is_sampled = (
        pmod(xxhash64("text"), greatest("texts", lit(1))) < 2 * passages_per_language
    )
    sampled_docs = docs.join(
        broadcast(docs.sparkSession.createDataFrame(counts)), "lang"
    ).filter(is_sampled)
    passages_col = apply_batched_udf(
        col("text"), "array<binary>", lambda: _passage_lists
    )
    passages = sampled_docs.select("lang", passages_col.alias("passages")).select(
        "lang", explode("passages").alias("passage")
    )
    row_num = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    )
    sample = (
        passages.distinct()
        .withColumn("place", row_num)
        .filter(col("place") <= passages_per_language)
    )
    automata = sample.groupBy("lang").applyInArrow(
        _build_automaton, "lang string, size long, edges binary"
    )

    collected = automata.toArrow().sort_by("lang").to_pydict()
    return LanguageModel(
        languages=tuple(collected["lang"]),
        automata=tuple(
            np.frombuffer(edges, np.int32).reshape(-1, 3)
            for edges in collected["edges"]
        ),
        phrase_bits=tuple(
            float(np.log2(size)) + _LENGTH_BITS for size in collected["size"]
        ),
    )


def _split_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split normalized texts into zero-padded passages; also return per-text passage offsets and byte lengths."""
    letters, offsets = fold(texts, keep_digits=False)
    lengths = np.diff(offsets)
    counts = -(-lengths // PASSAGE_BYTES)
    remaining = np.repeat(lengths, counts) - PASSAGE_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    passages = np.zeros((len(remaining), PASSAGE_BYTES), np.uint8)
    passages[np.arange(PASSAGE_BYTES) < remaining[:, None]] = letters
    return passages, lengths_to_offsets(counts), lengths


def _passage_lists(texts: pa.Array) -> pa.Array:
    passages, offsets, _ = _split_passages(texts)
    return list_array(
        binary_array(passages.ravel(), PASSAGE_BYTES * np.arange(len(passages) + 1)),
        offsets,
    )


def _build_automaton(sample: pa.Table) -> pa.Table:
    reference_text = b"\0".join(
        sorted(passage.rstrip(b"\0") for passage in sample["passage"].to_pylist())
    )
    edges = build_edges(reference_text).tobytes()
    return pa.table(
        {"lang": sample["lang"][:1], "size": [len(reference_text)], "edges": [edges]}
    )
