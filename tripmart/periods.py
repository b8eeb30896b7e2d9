"""Half-open date ranges and the default dates for the built-in plans."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column

from tripmart.functions.wallclock import timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def of_months(cls, months: Collection[str]) -> Period:
        """Return the period spanning all ``YYYY-MM`` months, gaps included; empty if none given."""
        if not months:
            return EMPTY_PERIOD
        first_month, last_month = (
            date.fromisoformat(f"{month}-01") for month in (min(months), max(months))
        )
        return cls(first_month, (last_month + timedelta(days=31)).replace(day=1))

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    def contains(self, timestamp: Column) -> Column:
        """Check if a wall-clock timestamp is in range. Literal bounds allow predicate pushdown."""
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )


EMPTY_PERIOD = Period(date(1970, 1, 1), date(1970, 1, 1))

# The default analysis period and its cutoff timestamp.
STUDY_PERIOD = Period(date(2026, 3, 1), date(2026, 6, 1))
STUDY_END = datetime(2026, 6, 1)
