"""Declarative data quality checks, evaluated in a single pass per table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tripmart.functions.exact import percentage
from tripmart.operators.relational import alias_columns, sum_or_zero

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Data quality dimension labels used in check results.
COMPLETENESS = "Completeness"
UNIQUENESS = "Uniqueness"
VALIDITY = "Validity"
TIMELINESS = "Timeliness"
CONSISTENCY = "Consistency"
ACCURACY = "Accuracy"

_CHECK_COUNTS_SCHEMA = (
    "struct<check_id string, column_name string, data_quality_check string, policy string,"
    " failed_rows bigint, total_rows bigint>"
)


class SeverityPolicy(Enum):
    """Policy that maps a failure count to a status. A check with no failures always passes."""

    STRICT = auto()
    WARN_ONLY = auto()
    UNDER_5_PERCENT = auto()
    UP_TO_5_PERCENT = auto()
    ALLOW_3 = auto()

    def status(self, failed: Column, total: Column) -> Column:
        """Return the check status. Thresholds use integer arithmetic to avoid rounding errors."""
        when_passed = when(failed <= (3 if self is SeverityPolicy.ALLOW_3 else 0), PASS)
        if self is SeverityPolicy.UNDER_5_PERCENT:
            return when_passed.when(failed * 100 < total * 5, WARN).otherwise(FAIL)
        if self is SeverityPolicy.UP_TO_5_PERCENT:
            return when_passed.when(failed * 100 <= total * 5, WARN).otherwise(FAIL)
        return when_passed.otherwise(FAIL if self is SeverityPolicy.STRICT else WARN)


@dataclass(frozen=True)
class Check:
    """A data quality check on a table.

    ``failures`` is either a SQL predicate (a row fails only when it is true) or a column with the
    failure count. ``total`` is the failure rate's denominator and defaults to the row count.
    """

    check_id: str
    column_name: str
    dimension: str
    policy: SeverityPolicy
    failures: str | Column
    total: Column | None = None

    def status(self) -> Column:
        """Return the check status. Both ``failures`` and ``total`` must be numeric columns."""
        return self.policy.status(self.failures, self.total)


def sql_not_between(column: str, low: float, high: float) -> str:
    """Build a NOT BETWEEN predicate. Boundary values and nulls do not match."""
    return f"{column} NOT BETWEEN {low} AND {high}"


def sql_in(column: str, values: Iterable[int | str]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


def sql_not_in(column: str, values: Iterable[int | str]) -> str:
    """Build a NOT IN predicate. Nulls do not match."""
    return f"NOT {sql_in(column, values)}"


def count_duplicate_rows(key_col: str) -> Column:
    """Return the row count minus the distinct key count. Null keys count as duplicates."""
    return count("*") - count_distinct(key_col)


def count_rows_where(condition: Column, weight: str | None = None) -> Column:
    """Count the rows matching ``condition``, optionally weighted by the ``weight`` column."""
    return sum_or_zero(when(condition, col(weight))) if weight else count_if(condition)


def evaluate_rules(
    df: DataFrame, checks: Iterable[Check], weight: str | None = None
) -> DataFrame:
    """Evaluate all checks in a single aggregation of ``df``, returning one row per check.

    Columns in the checks must be aggregate expressions. ``weight`` names a column with the number
    of rows that each row of ``df`` represents.
    """
    aggregates = {"all_rows": count_rows_where(lit(True), weight)}
    metric_checks = []
    for index, check in enumerate(checks):
        failures_col = f"failures_{index}"
        total_col = "all_rows"
        if isinstance(check.failures, str):
            aggregates[failures_col] = count_rows_where(expr(check.failures), weight)
        else:
            aggregates[failures_col] = check.failures
        if check.total is not None:
            total_col = f"total_{index}"
            aggregates[total_col] = check.total
        metric_checks.append(
            replace(check, failures=col(failures_col), total=col(total_col))
        )
    return evaluate_metrics(df.agg(*alias_columns(aggregates)), metric_checks)


def evaluate_metrics(metrics_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks against a single-row metrics DataFrame, returning one row per check."""

    def build_counts_struct(check: Check) -> Column:
        labels = (check.check_id, check.column_name, check.dimension, check.policy.name)
        return struct(*map(lit, labels), check.failures, check.total).cast(
            _CHECK_COUNTS_SCHEMA
        )

    return assign_check_status(
        metrics_df.select(inline(array(*map(build_counts_struct, checks))))
    )


def assign_check_status(counts_df: DataFrame) -> DataFrame:
    """Add ``percentage`` and ``status`` to the check counts and drop the ``policy`` column."""
    failed = col("failed_rows")
    total = col("total_rows")
    policy_name = col("policy")
    status = coalesce(
        *(
            when(policy_name == policy.name, policy.status(failed, total))
            for policy in SeverityPolicy
        )
    )
    results_df = counts_df.withColumns(
        {"percentage": percentage(failed, total), "status": status}
    )
    return results_df.drop("policy")


def severity() -> Column:
    """Return a sort key that orders failures first, then warnings, then all other statuses."""
    return when(col("status") == FAIL, 0).when(col("status") == WARN, 1).otherwise(2)


def sort_by_severity(results_df: DataFrame) -> DataFrame:
    """Sort a suite's results by severity in a single partition, as there are only a few rows."""
    sort_keys = [severity(), "column_name", "data_quality_check", "check_id"]
    return results_df.coalesce(1).sortWithinPartitions(*sort_keys)
