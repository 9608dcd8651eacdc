"""Column expressions that process large arrays in subquadratic time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    element_at,
    flatten,
    get,
    lit,
    log2,
    sequence,
    size,
    sqrt,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size(sorted_array) + 1).cast("int"), lit(0)), lit(0), search_step
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the exclusive prefix scan of an int array using ``combine``, starting at 0 and ending with the total.

    Appending copies the array, so the scan runs over blocks of about sqrt(n) elements.
    """

    def scan(values: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), value)))

        return aggregate(values, array(initial).cast("array<int>"), accumulate)

    def split_into_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        return transform(
            sequence(lit(0), size(values), block_size),
            lambda i: F.slice(values, i + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_prefixes(prefixes: Column) -> Column:
            return transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 2, size(block)),
            )

        block_totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        return concat(
            array(lit(0)), flatten(let(scan(block_totals, lit(0)), scan_from_prefixes))
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
