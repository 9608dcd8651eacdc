"""Test column expressions for strings, numbers, timestamps and package versions."""

import random
from datetime import date, datetime, timezone

import pytest

from tests.support import create_df
from tests.version_order import version_order
from tideledger.functions import columns, times
from tideledger.functions.versions import version_sort_key


def apply_to_values(spark, data_type, values, column_fn):
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.select("place", column_fn("value")).collect())]


def test_parse_digits_accepts_only_ascii_digits_within_max_length(spark):
    texts = ["007", "999", "1000", "", " 1", "1\n", "-1", "1.0", "٤", None]
    assert (
        apply_to_values(spark, "string", texts, lambda v: columns.parse_digits(v, 3))
        == [7, 999] + [None] * 8
    )


def test_fill_empty_replaces_only_empty_strings(spark):
    filled = apply_to_values(
        spark, "string", ["", " ", 'a""', None], lambda v: columns.fill_empty(v, "temp")
    )
    assert filled == ["temp", " ", 'a""', None]


def test_case_conversion_preserves_non_ascii_characters(spark):
    assert apply_to_values(spark, "string", ["aéßZ"], columns.ascii_upper) == ["AéßZ"]
    assert apply_to_values(spark, "string", ["AÉz"], columns.ascii_lower) == ["aÉz"]


def test_cents_round_half_away_from_zero(spark):
    amounts = [0.125, -0.125, 20.01, None, float("nan")]
    assert apply_to_values(spark, "double", amounts, columns.cents) == [
        13,
        -13,
        2001,
        0,
        0,
    ]


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2021, 11, 24, 23, 59, 59, 120_000, timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 0, timezone.utc),
    ]
    texts = ["2021-11-24 23:59:59.12", "1969-12-31 23:59:59"]
    assert apply_to_values(spark, "timestamp", timestamps, times.utc_text) == texts
    assert (
        apply_to_values(
            spark, "string", texts, lambda v: times.utc_text(times.from_utc_text(v))
        )
        == texts
    )
    assert apply_to_values(spark, "timestamp", timestamps, times.utc_day) == [
        date(2021, 11, 24),
        date(1969, 12, 31),
    ]
    assert apply_to_values(spark, "timestamp", timestamps, times.instant_of) == [
        "20211124235959",
        "19691231235959",
    ]


@pytest.mark.parametrize(
    "text", ["2021-11-24", "20211124", "202111240911080", "2021112409110x", ""]
)
def test_rejects_malformed_instants(text):
    with pytest.raises(ValueError, match="14 digits"):
        times.validate_instant(text)


def test_next_instant_is_monotonic():
    assert times.next_instant("29991231235959") == "30000101000000"
    assert times.next_instant(times.EARLIEST_INSTANT) > "20211124091108"


def test_known_versions_sort_in_release_order(spark):
    sorted_versions = [
        "1.0~~",
        "1.0~rc1",
        "1.0",
        "1.0-1",
        "1.0a",
        "1.0+",
        "1.9",
        "1.10",
        "1." + "9" * 30,
        "1:0.1",
    ]
    keys = apply_to_values(spark, "string", sorted_versions, version_sort_key)
    assert keys == sorted(set(keys))


def test_version_sort_key_matches_reference_ordering(spark):
    rng = random.Random(0)
    versions = [
        "".join(rng.choices("0019..--:~~+aZé", k=rng.randint(0, 7)))
        for _ in range(2_000)
    ]
    keys = apply_to_values(spark, "string", versions, version_sort_key)
    assert [version for _, version in sorted(zip(keys, versions))] == sorted(
        versions, key=version_order
    )
