"""PII detection and redaction using bootstrapped contextual extraction.

Rule-based matches for email addresses, IP addresses, card numbers and phone numbers serve as seeds. The
words around each match form lexical patterns, such as ``call me on _``, and patterns and values form a
bipartite graph. Scores propagate over it as in DIPRE and Snowball: a pattern's confidence reflects how
consistently its values are of one kind, and a value takes the confidence of its best pattern. Trusted
patterns reveal identifiers that no rule covers, which support further patterns in the next iteration.

Only built-in functions are used. Texts are scanned within their partitions, and only matches are shuffled.
Duplicate texts and repeated values count once, and the graph is reduced by aggregation, never collected.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    encode,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from tideledger.llm.arrays import let, prefix_scan
from tideledger.llm.batches import sanitized_text
from tideledger.llm.lookups import with_lookup
from tideledger.llm.pii_rules import DISCOVERED_KIND, RULES, find_mentions
from tideledger.operators.joins import lookup_join
from tideledger.workspace import materialize, scratch_folder

# Context window of each pattern, as (words before, words after) the value.
_PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for pattern bootstrapping.

    A trusted pattern needs at least ``min_support`` distinct values of one kind and ``min_confidence``.
    Its confidence is the summed score of those values divided by (its total number of values + 1).
    """

    min_confidence: float = 0.6
    min_support: int = 3
    passes: int = 3


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Add or replace ``spans`` with the ``kind``, ``start``, ``end`` and ``confidence`` of each PII match.

    Offsets are code points into the full ``text``, with an exclusive end. Spans are sorted by kind (email,
    ip, card, phone, identifier), then by start. The first four kinds may overlap each other and have
    confidence 1; a discovered ``identifier`` never overlaps them. A null or empty text has no spans. Only
    ``text`` is read, so identical texts get identical spans regardless of other columns.

    ``known`` optionally supplies extra seeds, such as customer numbers, as ``value`` and ``kind`` columns.
    They are reported as identifiers, and their contexts are used to discover more values of the same kind.
    """
    text_key = unhex(sha2(sanitized_text(), 256))
    with scratch_folder(docs.sparkSession, "personal-data") as scratch:
        texts = docs.select(text_key.alias("text_key"), sanitized_text().alias("text"))
        mentions = materialize(
            _drop_overlapping_candidates(find_mentions(texts).distinct()), scratch
        )
        seeds = mentions.filter(col("kind") != DISCOVERED_KIND).withColumn(
            "confidence", lit(1.0)
        )
        seed_values = seeds.select("value", "kind")
        seed_values = (
            seed_values
            if known is None
            else seed_values.union(known.select("value", "kind").dropna())
        )
        scores = _score_values(mentions, seed_values, config, scratch).drop("kind")
        discovered = lookup_join(
            mentions.filter(col("kind") == DISCOVERED_KIND), scores, ["value"]
        )

        rank = array_position(lit(list(RULES)), col("kind")).alias("rank")
        ranked = sort_array(
            collect_list(struct(rank, "kind", "start", "end", "confidence"))
        )
        spans = transform(ranked, lambda span: span.dropFields("rank")).alias("spans")
        spans_by_text = materialize(
            seeds.unionByName(discovered).groupBy("text_key").agg(spans)
        )
    return with_lookup(docs, {"text_key": text_key}, spans_by_text, {"spans": array()})


def redact(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`find_personal_data` and replace each span in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. Texts without spans, including nulls, are unchanged.
    """
    annotated = find_personal_data(docs, config, known)
    sorted_spans = sort_array(
        arrays_zip(
            *[col("spans")[name].alias(name) for name in ("start", "end", "kind")]
        )
    )
    redacted = let(
        encode(sanitized_text(), "UTF-32"),
        lambda utf32: let(sorted_spans, lambda s: _replace_spans_with_tags(utf32, s)),
    )
    return annotated.withColumn(
        "text", when(size("spans") > 0, redacted).otherwise(col("text"))
    )


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    """Drop candidate identifiers that overlap a rule-based seed span."""
    is_seed = col("kind") != DISCOVERED_KIND
    text_window = Window.partitionBy("text_key")
    max_seed_end = F.max(when(is_seed, col("end"))).over(text_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    overlaps = (max_seed_end > col("start")) | (next_seed_start < col("end"))
    return (
        mentions.withColumn("stays", is_seed | ~overlaps.eqNullSafe(True))
        .filter("stays")
        .drop("stays")
    )


def _pattern_graph(mentions: DataFrame) -> DataFrame:
    """Return the distinct (``pattern``, ``value``) edges. Case and digit sequences are normalised in patterns."""

    def tokenize(side: str) -> Column:
        return regexp_extract_all(
            regexp_replace(lower(side), "[0-9]+", "0"), lit(r"\S+"), 0
        )

    def build_pattern(num_before: int, num_after: int) -> Column:
        parts = (
            F.slice("before", -max(num_before, 1), num_before),
            lit("_"),
            F.slice("after", 1, num_after),
        )
        return when(
            (size("before") >= num_before) & (size("after") >= num_after),
            concat_ws(" ", *parts),
        )

    contexts = mentions.select(
        "value", tokenize("before").alias("before"), tokenize("after").alias("after")
    )
    patterns = explode(
        array(*[build_pattern(*shape) for shape in _PATTERN_SHAPES])
    ).alias("pattern")
    return contexts.select(patterns, "value").dropna().distinct()


def _score_values(
    mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig, scratch: str
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for the seeds and all values matched by trusted patterns."""
    edges = materialize(_pattern_graph(mentions), scratch)
    seeds = seeds.withColumn("confidence", lit(1.0))
    scores = _best_scores(seeds)
    for _ in range(config.passes):
        trusted = materialize(_trusted_patterns(edges, scores, config), scratch)
        if trusted.isEmpty():
            break
        scores = _best_scores(
            seeds.unionByName(lookup_join(edges, trusted, ["pattern"]).drop("pattern"))
        )
    return scores


def _best_scores(scores: DataFrame) -> DataFrame:
    return (
        scores.groupBy("value")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("value", "best.*")
    )


def _trusted_patterns(
    edges: DataFrame, scores: DataFrame, config: BootstrapConfig
) -> DataFrame:
    by_kind = lookup_join(edges, scores, ["value"], "left").groupBy("pattern", "kind")
    kind_stats = by_kind.agg(
        F.sum("confidence").alias("weight"), count("*").alias("support")
    )
    best = F.max(struct("weight", "support", "kind")).alias("best")
    patterns = kind_stats.groupBy("pattern").agg(best, F.sum("support").alias("degree"))
    return (
        patterns.filter(col("best.support") >= config.min_support)
        .select(
            "pattern",
            "best.kind",
            (col("best.weight") / (col("degree") + 1)).alias("confidence"),
        )
        .filter(col("confidence") >= config.min_confidence)
    )


def _replace_spans_with_tags(utf32: Column, spans: Column) -> Column:
    """Replace sorted spans with tags. The text is passed as UTF-32 so slicing by code point needs no scan."""
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def render_segment(prev_end: Column, index: Column) -> Column:
        span = get(spans, index)
        gap_bytes = coalesce(4 * span["start"], length(utf32)) - 4 * prev_end
        gap = decode(
            concat(byte_order_mark, substring(utf32, 4 * prev_end + 1, gap_bytes)),
            "UTF-32",
        )
        tag = concat(lit("["), upper(span["kind"]), lit("]"))
        return when(gap_bytes >= 0, concat_ws("", gap, tag))

    running_max_ends = prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    return array_join(transform(running_max_ends, render_segment), "")
