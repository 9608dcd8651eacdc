"""Cheap, noisy labeling functions for toxicity: lexicons, regexes, and lexicons induced from labeled texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, try_divide, zeroifnull

from tideledger.llm.batches import (
    binary_array,
    offsets_to_parent_indices,
    slice_batches,
)
from tideledger.llm.text import fold, split_words

# A word's score saturates when it makes up this fraction of a text, and scales linearly below that.
SATURATION_DENSITY = 0.01
STEM_WILDCARD = "*"
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_MIN_EVIDENCE = 7.0
_EXPLAINED_SHARE = 0.85


class Lexicon(NamedTuple):
    """A word-list voter that requires ``min_hits`` matches, ``min_words`` distinct matches and sufficient density.

    An entry such as ``idiot*`` matches any word with that prefix.
    """

    name: str
    entries: tuple[str, ...]
    min_hits: int = 1
    min_words: int = 1
    full_density: float = SATURATION_DENSITY
    is_hostile: bool = True


class Pattern(NamedTuple):
    """A voter that fires on a regex match. Unless it is marked hostile, the label model infers its polarity."""

    name: str
    regex: str
    is_hostile: bool = True


def _lexicon(name: str, entries: str, **options) -> Lexicon:
    return Lexicon(name, tuple(entries.split()), **options)


# Common abusive and polite words, in the normalized form produced by ``fold``.
LEXICONS = (
    _lexicon(
        "insults",
        "clown cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons",
    ),
    _lexicon(
        "contempt",
        "brainless despicable disgusting dumb pathetic repulsive stupid vile worthless",
    ),
    _lexicon(
        "dehumanising", "filth maggot parasites scum scumbag subhuman trash vermin"
    ),
    _lexicon(
        "profanity",
        "asshole bastard bitch bullshit cunt fuck fucker fucking shit slut whore",
    ),
    _lexicon(
        "german_abuse",
        "abschaum arschloch drecksau dummkopf mistkerl scheisse schlampe trottel",
    ),
    _lexicon(
        "french_abuse",
        "abruti connard connasse crétin imbécile merde ordure salaud salope",
    ),
    _lexicon(
        "spanish_abuse",
        "cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
    ),
    _lexicon(
        "courtesy",
        "bitte danke gracias kindly merci please regards thank thanks",
        is_hostile=False,
    ),
)

PATTERNS = (
    Pattern(
        "name_calling",
        r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|joke|loser|moron|pig|waste)\b",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|go to hell|drop dead|kill yourself|nobody likes you)\b",
    ),
    Pattern("threat", r"(?i)\b(?:i|we)(?:'ll| will) (?:beat|destroy|hurt|kill) you\b"),
    Pattern(
        "masked_profanity", r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole)"
    ),
    Pattern("shouting", r"(?:[A-Z]{3,}[ !,.]+){4}", is_hostile=False),
    Pattern("exclaiming", r"[!?]{3}", is_hostile=False),
)


class WordCounts(NamedTuple):
    """Sparse document-term counts: ``rows`` indexes the texts and ``codes`` the ``distinct`` normalized words."""

    distinct: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordCounts:
        words = split_words(binary_array(*fold(texts)).view(pa.string()))
        pairs, counts = np.unique(
            offsets_to_parent_indices(words.offsets) << 32 | words.codes,
            return_counts=True,
        )
        return cls(
            words.distinct,
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            counts,
            np.diff(words.offsets),
        )

    def signal(self, lexicon: Lexicon) -> np.ndarray:
        """Return each text's hit density score for ``lexicon``, or 0 if it has too few matches."""
        in_lexicon = pc.is_in(self.distinct, pa.array(lexicon.entries, pa.string()))
        stems = sorted(
            (entry[:-1] for entry in lexicon.entries if entry.endswith(STEM_WILDCARD)),
            key=len,
        )
        for length, stem_group in groupby(stems, len):
            in_lexicon = pc.or_(
                in_lexicon,
                pc.is_in(self.stems(length), pa.array(stem_group, pa.string())),
            )
        matches = np.flatnonzero(in_lexicon.to_numpy(zero_copy_only=False)[self.codes])
        hits = np.bincount(self.rows[matches], self.counts[matches], len(self.lengths))
        has_min_words = (
            np.bincount(self.rows[matches], minlength=len(self.lengths))
            >= lexicon.min_words
        )
        return hit_density_score(
            hits * (has_min_words & (hits >= lexicon.min_hits)),
            self.lengths,
            lexicon.full_density,
        )

    def stems(self, length: int) -> pa.Array:
        return pc.utf8_slice_codeunits(self.distinct, 0, length)


def hit_density_score(
    hits: np.ndarray,
    lengths: np.ndarray,
    saturation_density: float = SATURATION_DENSITY,
) -> np.ndarray:
    """Score hit density from 0 to 1, given each text's hit count and length in words."""
    return np.minimum(hits / np.maximum(saturation_density * lengths, 1), 1)


def select_discriminative_cues(
    examples: DataFrame,
    toxic_prior: float,
    max_cues: int,
    guess: Callable[[pa.Array, WordCounts], np.ndarray],
) -> set[str]:
    """Select the highest-weighted words and stems that are strongly associated with ``toxic`` texts.

    ``guess`` pseudo-labels the texts where ``toxic`` is null. With so many candidates, some look predictive
    by chance, so each must also pass a likelihood ratio test against the base rate ``toxic_prior``.
    """
    schema = "cue string, texts long, weight double, against double"
    partial_stats = examples.select("text", "toxic").mapInArrow(
        partial(_count_cues, guess=guess), schema
    )
    cue_stats = partial_stats.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in partial_stats.columns[1:]]
    )
    toxic_rate = try_divide("weight", col("weight") + col("against"))
    nontoxic_term = zeroifnull(
        try_divide(1 - toxic_rate, toxic_rate)
        * log((1 - toxic_rate) / (1 - toxic_prior))
    )
    log_likelihood_ratio = col("texts") * (
        log(toxic_rate / toxic_prior) + nontoxic_term
    )
    significant_cues = cue_stats.filter("weight >= 1 + 2 * against").filter(
        log_likelihood_ratio >= _MIN_EVIDENCE
    )
    top_cues = significant_cues.orderBy(desc("weight"), "cue").limit(max_cues).collect()
    return _prune_redundant_stems({row.cue: row.weight for row in top_cues})


def build_induced_lexicons(cues: Iterable[str]) -> tuple[Lexicon, ...]:
    """Build word, stem and combined lexicons. Those requiring more distinct matches accept a lower density."""
    entries = tuple(sorted(cues))
    return (
        Lexicon(
            "induced_words",
            tuple(cue for cue in entries if not cue.endswith(STEM_WILDCARD)),
            min_hits=2,
        ),
        Lexicon(
            "induced_stems",
            tuple(cue for cue in entries if cue.endswith(STEM_WILDCARD)),
            min_words=2,
        ),
        Lexicon(
            "induced_cues", entries, min_words=2, full_density=SATURATION_DENSITY / 2
        ),
        Lexicon(
            "scattered_cues", entries, min_words=3, full_density=SATURATION_DENSITY / 4
        ),
        Lexicon("lone_cue", entries, is_hostile=False),
    )


def _prune_redundant_stems(weights: Mapping[str, float]) -> set[str]:
    """Drop stems whose weight mostly comes from one longer cue: ``worthless`` should not make ``wor*`` toxic."""
    redundant_stems = set()
    for cue, weight in weights.items():
        stems = {
            cue.removesuffix(STEM_WILDCARD)[:length] + STEM_WILDCARD
            for length in _STEM_LENGTHS
        } - {cue}
        redundant_stems |= {
            stem for stem in stems if weight >= _EXPLAINED_SHARE * weights.get(stem, 0)
        }
    return weights.keys() - redundant_stems


def _count_cues(
    batches, guess: Callable[[pa.Array, WordCounts], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = WordCounts.of(batch["text"])
        labels = pc.greater(batch["toxic"], 0)
        labels = (
            pc.coalesce(labels, guess(batch["text"], words))
            if labels.null_count
            else labels
        )
        is_toxic = labels.to_numpy(zero_copy_only=False)
        yield _compute_cue_weights(words, words.distinct, is_toxic)
        for length in _STEM_LENGTHS:
            weights = _compute_cue_weights(
                words,
                pc.binary_join_element_wise(words.stems(length), STEM_WILDCARD, ""),
                is_toxic,
            )
            yield weights.filter(pc.greater(pc.utf8_length(weights["cue"]), length))


def _compute_cue_weights(
    words: WordCounts, word_to_cue: pa.Array, is_toxic: np.ndarray
) -> pa.RecordBatch:
    """Count the toxic texts containing each cue, and sum its density scores in toxic and non-toxic texts."""
    cues = word_to_cue.dictionary_encode()
    pairs = np.repeat(
        words.rows << 32 | cues.indices.to_numpy()[words.codes], words.counts
    )
    pairs, hits = np.unique(pairs, return_counts=True)
    rows = pairs >> 32
    codes = pairs & 0xFFFFFFFF
    num_cues = len(cues.dictionary)
    toxic_mask = is_toxic[rows]
    scores = hit_density_score(hits, words.lengths[rows])
    return pa.record_batch(
        {
            "cue": cues.dictionary,
            "texts": np.bincount(codes[toxic_mask], minlength=num_cues),
            "weight": np.bincount(codes, scores * toxic_mask, num_cues).astype(float),
            "against": np.bincount(codes, scores * ~toxic_mask, num_cues).astype(float),
        }
    )
