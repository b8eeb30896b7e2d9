"""Rounding, sums and means that are deterministic to the cent regardless of partitioning.

Floating-point addition is order-dependent, so amounts are summed as integer hundredths in a
high-precision decimal and divided once per group. Values outside the decimal range, such as
infinity, are summed separately so that they are not dropped and do not fail the job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    lit,
    rint,
    stddev_pop,
    try_divide,
    try_mod,
    when,
)

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Below this limit, scaling a double by 100 is accurate enough to skip the decimal conversion.
_FAST_PATH_LIMIT = 1e13
_DECIMAL_PATH_LIMIT = 1e21


def round2(col_name: str) -> Column:
    """Round a double's decimal representation to two places, with ties away from zero.

    ``round`` converts every double to a string, so values already at two decimal places bypass it.
    Adding zero normalizes negative zero, matching ``round``.
    """
    quoted = f"`{col_name}`"
    return expr(
        f"if(rint({quoted} * 100) / 100 = {quoted}, {quoted} + 0D, round({quoted}, 2))"
    )


class FixedPointSum(NamedTuple):
    """Fixed-point aggregates: sum in ``hundredths``, overflow sum (``rest``) and count (``many``)."""

    hundredths: Column
    rest: Column
    many: Column

    @classmethod
    def of(cls, value: Column | str) -> FixedPointSum:
        """Build the aggregate expressions for a column of two-decimal values, ignoring nulls."""
        value = (col(value) if isinstance(value, str) else value).cast("double")
        hundredths = when(
            F.abs(value) < _FAST_PATH_LIMIT, rint(value * 100).cast("bigint")
        ).when(
            F.abs(value) < _DECIMAL_PATH_LIMIT,
            (value.cast("decimal(25,2)") * 100).cast(_INTEGER_DECIMAL_TYPE),
        )
        overflow = when(F.abs(value) >= _DECIMAL_PATH_LIMIT, value)
        return cls(F.sum(hundredths), F.sum(overflow), count(value))

    def total(self) -> Column:
        """Return the sum, or null if there are no values."""
        in_range_sum = (self.hundredths / 100).cast("double")
        return coalesce(in_range_sum + coalesce(self.rest, lit(0)), self.rest)

    def mean(self) -> Column:
        """Return the mean to two decimal places, or null if there are no values."""
        exact = exact_ratio(self.hundredths, self.many, places=0) / 100
        return when(self.rest != 0, self.total() / self.many).otherwise(exact)

    def per(self, other: FixedPointSum) -> Column:
        """Divide this sum by ``other`` to two decimal places. Return null if ``other`` is zero."""
        approx = F.round(try_divide(self.total(), other.total()), 2)
        exact = exact_ratio(self.hundredths, other.hundredths)
        return when((self.rest != 0) | (other.rest != 0), approx).otherwise(exact)


def exact_ratio(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Divide two integers, rounding ties away from zero. Return null if the divisor is zero."""
    # A quotient truncated to one extra decimal place rounds the same way as the exact quotient.
    scale_factor = 10 ** (places + 1)
    scaled = dividend.cast(_INTEGER_DECIMAL_TYPE) * scale_factor
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(truncated / scale_factor, places).cast("double")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a two-decimal percentage of ``total``, or null if ``total`` is zero."""
    return exact_ratio(part * 100, total)


def exact_sum(value: Column | str) -> Column:
    """Aggregate two-decimal values to their sum, or null if there are none."""
    return FixedPointSum.of(value).total()


def exact_mean(value: Column | str) -> Column:
    """Aggregate two-decimal values to their two-decimal mean, or null if there are none."""
    return FixedPointSum.of(value).mean()


def weighted_mean(value: Column, weight: Column, places: int) -> Column:
    """Aggregate doubles to their rounded weighted mean, using integer weights."""
    decimal_value = value.try_cast("decimal(22,12)")
    in_range_sum = F.sum(decimal_value * weight.cast("decimal(15,0)"))
    overflow_sum = F.sum(when(decimal_value.isNull(), value * weight))
    total_weight = F.sum(when(value.isNotNull(), weight))
    approx = F.round(
        (overflow_sum + coalesce(in_range_sum, lit(0))) / total_weight, places
    )
    return coalesce(approx, F.round(in_range_sum / total_weight, places).cast("double"))


def correlation(x: str, y: str) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
