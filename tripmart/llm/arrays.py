"""Array expressions that scale near-linearly with document length."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, size, split, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log2(n) passes. ``combine`` must be associative."""

    def combine_at_offset(acc: Column, offset: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < offset, value).otherwise(
                combine(acc[i - offset], value)
            ),
        )

    def scan(array: Column) -> Column:
        offsets = array_literal((1 << bit for bit in range(31)), "int")
        return aggregate(
            F.filter(offsets, lambda offset: offset < size(array)),
            array,
            combine_at_offset,
        )

    return let(values, scan)


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array of one or more numbers from one literal, avoiding per-element expressions."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")
