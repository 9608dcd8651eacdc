"""UTC date and time expressions that are independent of the session time zone, and commit instant helpers.

An *instant* is a UTC time formatted as a 14-digit ``yyyyMMddHHmmss`` string, so instants sort lexicographically.
"""

from __future__ import annotations

import re
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    substring_index,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
)

from tideledger.functions.columns import column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

EARLIEST_INSTANT = "00000000000000"
_INSTANT_FORMAT = "%Y%m%d%H%M%S"


def floor_to(number: str | Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return column(number) - pmod(column(number), lit(step))


def _to_utc_ntz(timestamp: str | Column) -> Column:
    since_epoch = unix_micros(column(timestamp)) * expr("INTERVAL '0.000001' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def utc_day(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(column(timestamp)) / DAY_SECONDS)
    return date_from_unix_date(epoch_days.cast("int"))


def day_partition(timestamp: str | Column) -> Column:
    """Return the UTC date as a string partition value."""
    return utc_day(timestamp).cast("string")


def hour_partition(timestamp: str | Column) -> Column:
    """Return the UTC hour as ``yyyy-MM-ddTHH``, for tables where daily partitions would be too large."""
    return translate(substring_index(utc_text(timestamp), ":", 1), " ", "T")


def utc_hour(timestamp: str | Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(floor_to(unix_seconds(column(timestamp)), HOUR_SECONDS))


def utc_text(timestamp: str | Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, plus any fractional seconds without trailing zeros."""
    return _to_utc_ntz(timestamp).cast("string")


def from_utc_text(text: str | Column) -> Column:
    """Parse a UTC timestamp string. Inverse of :func:`utc_text`."""
    return concat(column(text), lit("Z")).cast("timestamp")


def instant_of(timestamp: str | Column) -> Column:
    """Convert a timestamp to an instant, truncating to the second."""
    return translate(substring_index(utc_text(timestamp), ".", 1), "- :", "")


def validate_instant(instant: str) -> str:
    """Reject malformed instants such as ``2021-11-24``, which would compare incorrectly with valid ones."""
    if not re.fullmatch(r"[0-9]{14}", instant):
        raise ValueError(f"an instant is 14 digits, yyyyMMddHHmmss; got {instant!r}")
    return instant


def current_instant() -> str:
    return datetime.now(timezone.utc).strftime(_INSTANT_FORMAT)


def next_instant(previous: str) -> str:
    """Return the current instant, waiting until it is past ``previous`` so that a read as of now sees the commit.

    The wait is under a second. If ``previous`` is in the future, return it plus one second.
    """
    while (now := current_instant()) == previous:
        time.sleep(1 - time.time() % 1)
    if now > previous:
        return now
    next_second = datetime.strptime(previous, _INSTANT_FORMAT) + timedelta(seconds=1)
    return next_second.strftime(_INSTANT_FORMAT)
