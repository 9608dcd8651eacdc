"""Regex rules and validators for detecting PII and candidate identifiers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    explode,
    forall,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tideledger.llm.arrays import prefix_scan

_CONTEXT_CHARACTERS = 64


class Rule(NamedTuple):
    """A detection rule that accepts the leftmost non-overlapping matches of ``regex`` that pass ``is_valid``."""

    regex: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.try_cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"),
    )


DISCOVERED_KIND = "identifier"

# The possessive quantifiers and lookbehinds don't change what matches. They prevent quadratic backtracking
# and stack overflows on very long runs of letters or digits.
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_JOINER = "[.%+@:/-]"
RULES = {
    "email": Rule(
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": Rule(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": Rule(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": Rule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    # Digit groups, or a token containing a digit, @ or _. These candidates need a trusted context pattern.
    DISCOVERED_KIND: Rule(
        rf"(?<!\w)(?<!\w{_JOINER})"
        r"(?:\+?\(?[0-9](?:[ ().-]{0,2}+[0-9]){5,}+|(?:[A-Za-z]++[.%+/-])*+[A-Za-z]*+[0-9_@])"
        rf"\w*+(?:{_JOINER}\w++)*+",
        lambda value: length(value).between(6, 128),
    ),
}
BASE_KINDS = tuple(kind for kind in RULES if kind != DISCOVERED_KIND)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per valid rule match in ``text``, with the source row's ``text_key``.

    Each match has its ``kind``, ``value``, ``start`` and ``end`` offsets in code points, and the context
    immediately ``before`` and ``after`` it.
    """

    def case_by_kind(build_expr: Callable[[Rule], Column]) -> Column:
        cases = [
            (col("kind") == kind, build_expr(rule)) for kind, rule in RULES.items()
        ]
        return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))

    rule_matches = [
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(rule.regex), 0).alias("values"),
        )
        for kind, rule in RULES.items()
    ]
    matched = texts.select("text_key", "text", inline(array(*rule_matches))).filter(
        size("values") > 0
    )
    gaps = case_by_kind(lambda rule: split("text", rule.regex))
    segments = matched.select(
        "text_key", "kind", "values", explode(array(gaps)).alias("gaps")
    )

    num_matches = size("values")
    gaps_before = F.slice("gaps", 1, num_matches)
    gaps_after = F.slice("gaps", 2, num_matches)
    segment_lengths = zip_with(
        gaps_before, "values", lambda gap, value: length(gap) + length(value)
    )
    matches = arrays_zip(
        col("values").alias("value"),
        F.slice(prefix_scan(segment_lengths, add), 2, num_matches).alias("end"),
        transform(gaps_before, lambda gap: right(gap, lit(_CONTEXT_CHARACTERS))).alias(
            "before"
        ),
        transform(gaps_after, lambda gap: left(gap, lit(_CONTEXT_CHARACTERS))).alias(
            "after"
        ),
    )
    mentions = segments.select("text_key", "kind", inline(matches))
    valid_mentions = mentions.filter(
        case_by_kind(lambda rule: rule.is_valid(col("value")))
    )
    return valid_mentions.withColumn("start", col("end") - length("value"))
