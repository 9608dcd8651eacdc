"""Helper expressions for string and numeric columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, translate, when


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. Names derived from data may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the column with this exact name. A ``Column`` is returned unchanged."""
    return name if isinstance(name, Column) else col(quoted(name))


def is_filled(text: str | Column) -> Column:
    """Return whether ``text`` is neither null nor empty. The result is never null."""
    text = column(text)
    return text.isNotNull() & (text != "")


def fill_null_or_empty(text: str | Column, fill_value: str | None) -> Column:
    """Replace nulls and empty strings with ``fill_value``."""
    text = column(text)
    return when(text != "", text).otherwise(fill_value)


def fill_empty(text: str | Column, fill_value: str) -> Column:
    """Replace empty strings with ``fill_value``, preserving nulls."""
    text = column(text)
    return when(text == "", fill_value).otherwise(text)


def parse_digits(text: str | Column, max_digits: int) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a bigint. Return null for any other input."""
    text = column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text).cast("bigint")


def ascii_upper(text: str | Column) -> Column:
    """Uppercase ASCII letters only, so that distinct Unicode IDs stay distinct."""
    return translate(column(text), string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: str | Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(column(text), string.ascii_uppercase, string.ascii_lowercase)


def cents(amount: str | Column) -> Column:
    """Convert to integer cents for exact sums, rounding half away from zero. Missing amounts become 0."""
    return coalesce(F.round(column(amount) * 100).try_cast("bigint"), lit(0))


def single_bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the low six bits of ``bit_index``."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), bit_index.bitwiseAND(63).cast("int")
    )


def is_finite(number: str | Column) -> Column:
    """Return whether ``number`` is neither NaN nor infinite, or null for null input."""
    return F.abs(column(number)) < float("inf")
