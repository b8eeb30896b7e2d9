"""Finding, merging and masking spans of text with built-in functions only.

A span is a struct that begins with ``start`` and has an ``end``. Positions count from 0, and the
end is exclusive. In a text they count code points.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tripmart.llm.arrays import let, prefix_scan

_CHUNK_LENGTH = 512


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern, as spans with their ``value``."""

    def span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        located = zip_with(values, prefix_scan(strides, add), span)
        return when(size(values) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def split_into_chunks(text: Column) -> Column:
    """A text in pieces of equal length, in which ``cut`` finds a position without counting."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_LENGTH}}}+"), 0)


def slice_chunks(pages: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, which may lie beyond its last page."""
    numbers = sequence(*((at / _CHUNK_LENGTH).cast("int") for at in (start, end)))
    touched = array_join(transform(numbers, lambda number: get(pages, number)), "")
    return touched.substr(start % _CHUNK_LENGTH + 1, end - start)


def running_max_end(spans: Column) -> Column:
    """For spans sorted by start, the furthest end before each (-1 at first), then that of all."""
    ends = array_prepend(transform(spans, lambda span: span["end"]), -1)
    return prefix_scan(ends, greatest)


def merge(spans: Column) -> Column:
    """The stretches that ``spans`` cover, in order. Spans that overlap or touch become one."""

    def stretches(ordered: Column, reached: Column) -> Column:
        opens = transform(ordered, lambda span, i: when(span["start"] > reached[i], i))

        def stretch(first: Column, following: Column) -> Column:
            end = reached[coalesce(following, size(ordered))]
            return struct(ordered[first]["start"].alias("start"), end.alias("end"))

        return let(
            array_compact(opens),
            lambda firsts: transform(
                firsts, lambda at, i: stretch(at, get(firsts, i + 1))
            ),
        )

    return let(
        sort_array(spans),
        lambda ordered: let(
            running_max_end(ordered), lambda reached: stretches(ordered, reached)
        ),
    )


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """The text with ``mask`` in place of each stretch that ``spans`` cover."""

    def rewrite(pages: Column, hidden: Column) -> Column:
        starts = array_prepend(hidden["end"], 0)
        ends = array_append(hidden["start"], length(text))
        return array_join(
            zip_with(starts, ends, lambda a, b: slice_chunks(pages, a, b)), mask
        )

    masked = let(
        split_into_chunks(text),
        lambda pages: let(merge(spans), lambda h: rewrite(pages, h)),
    )
    return when(size(spans) > 0, masked).otherwise(text)
