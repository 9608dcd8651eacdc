"""Check ordered scans within groups against plain Python, including a skewed group that spans many chunks."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from statistics import median_low

import pytest
from pyspark.sql.functions import col, lit

from tests.support import create_df, collect_rows
from tideledger.operators import sequences
from tideledger.session import temporary_settings

_RANDOM = random.Random(3)
_BOUNDARY_VALUES = [0, -1, 65_535, 65_536, -65_536, -65_537, 2**40]
ROWS = [
    (
        _RANDOM.choice(["hot"] * 6 + ["a", "b", None]),
        step,
        _RANDOM.choice(_BOUNDARY_VALUES) + _RANDOM.randrange(9),
    )
    for step in range(400)
] + [("alone", 0, 5)]


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(spark, "key string, step int, value bigint", ROWS).repartition(5)


@pytest.fixture(scope="module")
def groups():
    rows_by_key = defaultdict(list)
    for key, step, value in ROWS:
        rows_by_key[key].append((step, value))
    return rows_by_key


def test_scans_propagate_state_across_chunk_boundaries(spark, rows, groups):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ordered = sequences.OrderedGroups(rows, ["key"], ["step"])
    assert len(ordered.rows.inputFiles()) > 4
    expected_positions = Counter()
    expected_maxima = Counter()
    expected_previous = Counter()
    for key, group_rows in groups.items():
        values = [value for _, value in group_rows]
        for index, (step, _) in enumerate(group_rows):
            expected_positions[key, step, index] += 1
            expected_maxima[key, step, max(values[:index], default=None)] += 1
            expected_previous[key, step, values[index - 1] if index else None] += 1
    assert (
        collect_rows(ordered.with_position("found"), "key", "step", "found")
        == expected_positions
    )
    assert (
        collect_rows(
            ordered.with_earlier_max(col("value"), "found"), "key", "step", "found"
        )
        == expected_maxima
    )
    assert (
        collect_rows(
            ordered.with_previous(["value"], "found"), "key", "step", "found.value"
        )
        == expected_previous
    )


def test_consecutive_distinct_values_are_paired_once(rows, groups):
    pairs_df = sequences.consecutive_pairs(rows.drop("step"), ["key"], "value")
    distinct_values = {
        key: sorted({value for _, value in group_rows})
        for key, group_rows in groups.items()
    }
    expected = Counter(
        (key, *pair)
        for key, values in distinct_values.items()
        for pair in pairwise(values)
    )
    assert collect_rows(pairs_df, "key", "lower.value", "upper.value") == expected


def test_lower_median_is_exact(rows, groups):
    expected = [
        (key, median_low(value for _, value in group_rows))
        for key, group_rows in groups.items()
    ]
    assert collect_rows(
        sequences.lower_median(rows, ["key"], "value", "median")
    ) == Counter(expected)


def test_empty_snapshot_removes_all_items(spark):
    records = [
        (1, "x", "1"),
        (1, "y", "1"),
        (2, None, None),
        (9, "x", "1"),
        (9, "x", "2"),
        (10, "x", "2"),
    ]
    snapshots_df = create_df(
        spark, "time int, item string, version string", records
    ).withColumn("key", lit("k"))
    changes_df = sequences.snapshot_changes(
        snapshots_df, ["key"], "time", ["item"], "version"
    )
    expected = [(1, 2, "x", "1", None), (1, 2, "y", "1", None), (2, 9, "x", None, "2")]
    assert collect_rows(
        changes_df, "previous_time", "time", "item", "old_value", "new_value"
    ) == Counter(expected)


def test_running_totals_are_forward_filled_on_dates_from_other_groups(spark):
    nov_1, nov_3, nov_9 = (date(2021, 11, day) for day in (1, 3, 9))
    deltas_df = create_df(
        spark,
        "key string, day date, n int",
        [("a", nov_1, 2), ("b", nov_3, 1), ("a", nov_9, -2)],
    )
    totals_df = sequences.daily_running_totals(deltas_df, ["key"], "day")
    expected = [
        ("a", nov_1, 2),
        ("a", nov_3, 2),
        ("a", nov_9, 0),
        ("b", nov_3, 1),
        ("b", nov_9, 1),
    ]
    assert collect_rows(totals_df, "key", "day", "n") == Counter(expected)
