"""Sort keys for package versions of the form ``[epoch:]upstream[-revision]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from tideledger.functions.columns import column

_VERSION_PARTS_PATTERN = r"(?s)\A(?:([^:]*):)?(.*?)(?:-([^-]*))?\z"
_TEXT_NUMBER_PAIR_PATTERN = r"\A\D*\d*|\D+\d*"

# Character class ranks in ascending order. Only a tilde sorts before the end of a segment.
_TILDE, _END, _LETTER, _OTHER = "0", "1", "2", "3"


def version_sort_key(version: str | Column) -> Column:
    """Return a string key that sorts in version order, so ``max`` and ``orderBy`` need no comparator.

    Epoch, upstream and revision are compared in turn, each as alternating non-digit and digit
    segments. Digits compare as numbers of any length. Non-digits compare by character: ``~``
    first, then the end of the segment, ASCII letters, and all others. Equivalent versions such as
    ``1.0`` and ``0:1.00-0`` have the same key.
    """
    parts = array(
        *[
            regexp_extract(column(version), _VERSION_PARTS_PATTERN, group)
            for group in (1, 2, 3)
        ]
    )
    return array_join(transform(parts, _part_sort_key), "")


def _part_sort_key(piece: Column) -> Column:
    pairs = regexp_extract_all(piece, lit(_TEXT_NUMBER_PAIR_PATTERN), 0)
    return concat(array_join(transform(pairs, _pair_sort_key), ""), lit(_END))


def _pair_sort_key(pair: Column) -> Column:
    text = regexp_extract(pair, r"\A\D*", 0)
    for pattern, rank in (("[^A-Za-z~]", _OTHER), ("[A-Za-z]", _LETTER), ("~", _TILDE)):
        text = regexp_replace(text, pattern, rank + "$0")
    number = regexp_extract(pair, r"\A\D*0*(\d*)", 1)
    return concat(text, lit(_END), lpad(length(number).cast("string"), 10, "0"), number)
