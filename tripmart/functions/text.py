"""Name normalization, and extraction of dates and street segments from advisory text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat_ws,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)

# Java's \s does not match non-breaking spaces, which are common in the source pages.
SPACE = r"\p{IsWhite_Space}"

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# The first-letter lookahead avoids trying all twelve month names at every position.
_MONTH = f"(?=[{''.join(sorted({month[0] for month in MONTHS}))}])({'|'.join(MONTHS)})"

# Match text such as "march 3rd, 2026" and "Oak Ave between 1st St and 2nd St".
_DATE = rf"(?i){_MONTH}{SPACE}+(\d{{1,2}})(?:st|nd|rd|th)?,?{SPACE}+(\d{{4}})"
_SEGMENT = (
    rf"(?i)\A([^\n]+?){SPACE}+between{SPACE}+([^\n]+?){SPACE}+and{SPACE}+([^\n]++)\z"
)


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name for comparison."""
    return lower(trim(name))


def title_case(name: Column | str, canonical_names: Iterable[str] = ()) -> Column:
    """Trim and title-case a name, or use its canonical spelling if the whole name matches one."""
    normalized = normalize_name(name)
    overrides = [
        when(normalized == spelling.lower(), spelling) for spelling in canonical_names
    ]
    return coalesce(*overrides, initcap(normalized))


def word_set(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens in the text."""
    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: lower(word)))


def prose_dates(text: Column) -> Column:
    """Extract all valid dates written as month name, day and year, in order of appearance."""

    def parse_date(date_str: Column) -> Column:
        month, day, year = (
            regexp_extract(date_str, _DATE, group) for group in (1, 2, 3)
        )
        month_num = array_position(lit(list(MONTHS)), lower(month)).cast("string")
        return when(
            year != "0000", concat_ws("-", year, month_num, day).try_cast("date")
        )

    dates = transform(regexp_extract_all(text, lit(_DATE), 0), parse_date)
    return F.filter(dates, lambda parsed_date: parsed_date.isNotNull())


def is_street_segment(text: Column) -> Column:
    """Return whether the entire text matches "X between Y and Z"."""
    return text.rlike(_SEGMENT)


def street_segment(text: Column) -> Column:
    """Parse "X between Y and Z" into ``[X, Y, Z]``, or return ``[text]`` if it does not match."""
    parts = [_strip(regexp_extract(text, _SEGMENT, group)) for group in (1, 2, 3)]
    return when(is_street_segment(text), array(*parts)).otherwise(array(text))


def _strip(text: Column) -> Column:
    return regexp_replace(text, rf"\A{SPACE}+|{SPACE}+\z", "")
