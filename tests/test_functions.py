from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tests.support import make_df
from tripmart.functions import exact, text, wallclock
from tripmart.periods import Period

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, function, values, data_type):
    df = make_df(spark, ({"x": value} for value in values), {"x": data_type})
    return [row[0] for row in df.select(function(col("x"))).collect()]


def round_half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


@fast_settings
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.integers(-(10**7), 10**7).map(lambda n: n / 1000)
    )
)
@example([1.005, -1.005, 2.675, 0.1 + 0.2, -0.004, 1e-300])
def test_rounding_uses_decimal_representation(spark, values):
    expected = [round_half_up(Decimal(repr(value))) for value in values]
    assert evaluate(spark, lambda _: exact.round2("x"), values, "double") == expected


@fast_settings
@given(st.lists(st.integers(-(10**9), 10**9), min_size=1))
@example([100, 101])
@example([-100, -101])
def test_sums_and_means_are_exact(spark, cents):
    df = make_df(
        spark, [{"x": n / 100} for n in cents] + [{"x": None}], {"x": "double"}
    )
    total = Decimal(sum(cents)) / 100
    actual = df.agg(exact.exact_sum("x"), exact.exact_mean("x")).first()
    assert tuple(actual) == (float(total), round_half_up(total / len(cents)))


@pytest.mark.parametrize("absurd", [9e16, 1e300, float("inf")])
def test_extreme_amounts_aggregate_without_overflow_error(spark, absurd):
    df = make_df(spark, [{"x": absurd}] * 2, {"x": "double"})
    actual = df.agg(exact.exact_sum("x"), exact.exact_mean("x")).first()
    assert tuple(actual) == pytest.approx((2 * absurd, absurd))


@pytest.mark.parametrize("huge", [1e15, 1e300])
def test_cent_precision_is_preserved_with_large_amounts_in_any_order(spark, huge):
    orderings = enumerate(permutations([huge, 10.01, -huge]))
    rows = [{"order": index, "x": x} for index, values in orderings for x in values]
    grouped = (
        make_df(spark, rows, {"order": "int", "x": "double"})
        .coalesce(1)
        .groupBy("order")
    )
    actual = grouped.agg(exact.exact_sum("x"), exact.exact_mean("x")).collect()
    assert {row[1:] for row in actual} == {(10.01, 3.34)}


def test_ratio_just_below_half_rounds_down(spark):
    def compute_ratio(dividend):
        return exact.exact_ratio(dividend, lit(2 * 10**12), places=0)

    assert evaluate(
        spark, compute_ratio, [10**12 - 1, 10**12, -(10**12)], "bigint"
    ) == [0, 1, -1]


def test_weighted_mean_includes_large_values(spark):
    df = make_df(spark, [{"x": x} for x in (10.0, 1e10, None)], {"x": "double"})
    assert (
        df.agg(exact.weighted_mean(col("x"), lit(3), 1)).first()[0] == 5_000_000_005.0
    )


def test_percentage_rounds_half_up_and_is_null_for_zero_total(spark):
    percentages = evaluate(
        spark, lambda total: exact.percentage(lit(1), total), [800, 3, 0], "bigint"
    )
    assert percentages == [0.13, 33.33, None]


@fast_settings
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2147, 1, 1))))
@example([datetime(2026, 3, 8, 2, 30), datetime(2026, 11, 1, 1, 30)])
@example([datetime(1969, 12, 31, 23, 59, 59, 500_000)])
def test_hours_ignore_daylight_saving(spark, timestamps):
    def extract_time_parts(timestamp):
        functions = (wallclock.hour_key, wallclock.is_weekend)
        hour_start = wallclock.from_epoch_hours(wallclock.to_epoch_hours(timestamp))
        return struct(hour_start, *(function(timestamp) for function in functions))

    assert [
        tuple(row)
        for row in evaluate(spark, extract_time_parts, timestamps, "timestamp_ntz")
    ] == [
        (
            t.replace(minute=0, second=0, microsecond=0),
            int(f"{t:%Y%m%d%H}"),
            t.weekday() >= 5,
        )
        for t in timestamps
    ]


def test_title_case_capitalises_only_after_spaces(spark):
    names = [" N/A ", "ÉLM  park/OAK", "soho", "soho east", "\tbronx", "  ", None]
    actual = evaluate(
        spark, lambda name: text.title_case(name, ["SoHo"]), names, "string"
    )
    assert actual == ["N/a", "Élm  Park/oak", "SoHo", "Soho East", "\tbronx", "", None]


def test_prose_dates_preserve_text_order_and_drop_invalid_dates(spark):
    prose = [
        "from MAY 3RD, 2026 back to\xa0march\n01 2025",
        "February 29, 2026 or February 29, 2028",
        "March 5 until 2026-03-12, Sept. 4, 2025, June 1, 0000",
    ]
    assert evaluate(spark, text.prose_dates, prose, "string") == [
        [date(2026, 5, 3), date(2025, 3, 1)],
        [date(2028, 2, 29)],
        [],
    ]


def test_street_segments_split_at_the_first_keywords(spark):
    items = [
        "A BETWEEN B between C and D and E",
        "A\xa0between\nB and C",
        "A between B\nC and D",
    ]
    assert evaluate(spark, text.street_segment, items, "string") == [
        ["A", "B between C", "D and E"],
        ["A", "B", "C"],
        ["A between B\nC and D"],
    ]


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        (["2026-05", "2026-03"], "2026-03-01..2026-06-01"),
        (["2026-12"], "2026-12-01..2027-01-01"),
        (["2026-02"], "2026-02-01..2026-03-01"),
    ],
)
def test_periods_span_whole_months(months, expected):
    assert str(Period.of_months(months)) == expected
