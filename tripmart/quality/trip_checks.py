"""Data quality checks for clean trips and contract tests for staged trips."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tripmart.operators.outliers import exact_fences
from tripmart.operators.relational import any_of, sum_or_zero
from tripmart.operators.trips import ANOMALY_FLAGS
from tripmart.periods import Period
from tripmart.quality.checks import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    PASS,
    TIMELINESS,
    UNIQUENESS,
    VALIDITY,
    WARN,
    Check,
    SeverityPolicy,
    evaluate_rules,
    sql_not_in,
    sql_not_between,
    count_rows_where,
)
from tripmart.schemas import CLEAN_TRIPS, DROPOFF, PICKUP

# Documented trip record codes. Zones 264 and 265 exist, but are placeholders, not real locations.
VENDORS = (1, 2, 7)
RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)
TRIP_TYPES = (1, 2)
KNOWN_ZONE_ID_RANGE = (1, 263)

ERROR = "ERROR"


def check_trips(clean_df: DataFrame, period: Period) -> DataFrame:
    """Run the 26 trip checks. ``period`` is the expected range of pickup times.

    Identical rows are grouped, which the uniqueness check needs anyway, and all checks are then
    weighted by group size. Only ``trip_distance`` is rescanned, to compute its outlier fences.
    """
    strict = SeverityPolicy.STRICT
    warn = SeverityPolicy.WARN_ONLY
    outlier_count = count_rows_where(
        exact_fences(clean_df, "trip_distance").excludes("trip_distance"), "count"
    )
    too_early = f"{PICKUP} < TIMESTAMP_NTZ '{period.start}'"
    too_late = f"{PICKUP} >= TIMESTAMP_NTZ '{period.end}'"
    missing_metadata = ANOMALY_FLAGS["flag_vendor6_incomplete"]
    zero_duration_nonzero_distance = ANOMALY_FLAGS[
        "flag_zero_duration_nonzero_distance"
    ]
    no_real_dropoff = ANOMALY_FLAGS["flag_no_real_dropoff"]
    checks = [
        Check("T1", PICKUP, COMPLETENESS, strict, f"{PICKUP} IS NULL"),
        Check("T2", DROPOFF, COMPLETENESS, strict, f"{DROPOFF} IS NULL"),
        Check("T3", "pulocationid", COMPLETENESS, strict, "pulocationid IS NULL"),
        Check("T4", "dolocationid", COMPLETENESS, strict, "dolocationid IS NULL"),
        Check("T5", "total_amount", COMPLETENESS, strict, "total_amount IS NULL"),
        Check("T6", "ehail_fee", COMPLETENESS, warn, "ehail_fee IS NULL"),
        Check("T7", "vendorid, ratecodeid", COMPLETENESS, warn, missing_metadata),
        Check(
            "T8",
            "pulocationid",
            VALIDITY,
            warn,
            sql_not_between("pulocationid", *KNOWN_ZONE_ID_RANGE),
        ),
        Check(
            "T9",
            "dolocationid",
            VALIDITY,
            warn,
            sql_not_between("dolocationid", *KNOWN_ZONE_ID_RANGE),
        ),
        Check("T10", "vendorid", VALIDITY, warn, sql_not_in("vendorid", VENDORS)),
        Check(
            "T11", "ratecodeid", VALIDITY, strict, sql_not_in("ratecodeid", RATE_CODES)
        ),
        Check(
            "T12",
            "payment_type",
            VALIDITY,
            strict,
            sql_not_in("payment_type", PAYMENT_TYPES),
        ),
        Check(
            "T13", "trip_type", VALIDITY, strict, sql_not_in("trip_type", TRIP_TYPES)
        ),
        Check("T14", "passenger_count", VALIDITY, warn, "passenger_count < 1"),
        Check("T15", PICKUP, TIMELINESS, strict, f"{too_early} OR {too_late}"),
        Check("T16", PICKUP, TIMELINESS, warn, too_early),
        Check("T17", DROPOFF, CONSISTENCY, strict, f"{DROPOFF} < {PICKUP}"),
        Check(
            "T18",
            "trip_duration_min",
            CONSISTENCY,
            warn,
            zero_duration_nonzero_distance,
        ),
        Check("T19", "trip_duration_min", CONSISTENCY, warn, no_real_dropoff),
        Check("T20", "trip_duration_min", CONSISTENCY, warn, "trip_duration_min > 180"),
        Check("T21", "fare_amount", ACCURACY, warn, "fare_amount < 0"),
        Check("T22", "total_amount", ACCURACY, warn, "total_amount < 0"),
        Check("T23", "tip_amount", ACCURACY, warn, "tip_amount < 0"),
        Check("T24", "trip_distance", ACCURACY, warn, "trip_distance > 100"),
        Check("T25", "trip_distance", ACCURACY, warn, outlier_count),
        Check("T26", "ALL_COLUMNS", UNIQUENESS, strict, sum_or_zero(col("count") - 1)),
    ]
    return evaluate_rules(
        clean_df.groupBy(*CLEAN_TRIPS).count(), checks, weight="count"
    )


class StagingTest(NamedTuple):
    test_name: str
    column_name: str
    offends: str
    severity: str = ERROR

    def labels(self) -> list[Column]:
        return [
            lit(self.test_name).alias("test_name"),
            lit(self.column_name).alias("column_name"),
        ]


STAGING_TESTS = (
    *(
        StagingTest("not_null", column, f"{column} IS NULL")
        for column in (PICKUP, DROPOFF, "pulocationid", "dolocationid", "total_amount")
    ),
    StagingTest("accepted_values", "ratecodeid", sql_not_in("ratecodeid", RATE_CODES)),
    StagingTest("accepted_values", "vendorid", sql_not_in("vendorid", VENDORS), WARN),
    StagingTest("dropoff_after_pickup", DROPOFF, f"{DROPOFF} < {PICKUP}"),
)


def check_staging_contract(staged_df: DataFrame) -> DataFrame:
    """Run all ``STAGING_TESTS`` in a single pass and return one result row per test."""

    def build_result(test: StagingTest) -> Column:
        failures = count_if(expr(test.offends))
        return struct(
            *test.labels(),
            failures.alias("failed_rows"),
            count("*").alias("total_rows"),
            when(failures == 0, PASS).otherwise(test.severity).alias("status"),
        )

    results = array(*map(build_result, STAGING_TESTS))
    return staged_df.agg(results.alias("outcomes")).select(inline("outcomes"))


def staging_offenders(staged_df: DataFrame) -> DataFrame:
    """Return one row per staged trip and failed test, with the test's name and column."""
    failed_tests = [
        when(expr(test.offends), struct(*test.labels())) for test in STAGING_TESTS
    ]
    failed_rows = staged_df.filter(any_of(expr(test.offends) for test in STAGING_TESTS))
    return failed_rows.select(inline(array_compact(array(*failed_tests))), "*")
