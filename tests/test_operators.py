import random
import statistics
from datetime import date

import pytest

from monthwise.functions.dates import month_index
from monthwise.operators import series
from monthwise.operators.columns import pivot_measures, normalize_column_names
from monthwise.operators.medians import exact_median
from monthwise.operators.presence import merge_months, pack_months, unpack_months
from monthwise.operators.reporting_lag import count_reported_by_age, with_lag_factor
from monthwise.operators.skew import (
    fits_in_broadcast,
    salted_left_join,
    with_previous_row,
)
from monthwise.window import ReportingWindow, shift_months
from tests.support.build import make_df, parse_timestamp, month, make_monthly_rows
from tests.support.compare import assert_rows_equal

KEY = ["key"]


def make_series_df(spark, *row_groups):
    return make_df(
        spark,
        "key string, date date, value double",
        [row for group in row_groups for row in reversed(group)],
    )


def values_by_key(df, column) -> dict:
    grouped = {}
    for key, _, value in sorted(
        df.select("key", "date", column).collect(), key=lambda row: row[:2]
    ):
        grouped.setdefault(key, []).append(value)
    return grouped


def test_deduplication_keeps_latest_observation_and_breaks_ties_by_max_value(spark):
    observations = [
        ("2020-01-01", 9.0),
        ("2020-01-31 23:59:59", 1.0),
        ("2020-02-01", None),
        ("2020-02-01", -2.0),
        ("2020-02-01", -3.0),
        ("2020-03-01", 4.0),
        ("2020-03-02", None),
        (None, 5.0),
    ]
    df = make_df(
        spark,
        "key int, observed_at timestamp_ntz, x double",
        [(1, parse_timestamp(ts), x) for ts, x in observations],
    )
    assert_rows_equal(
        series.deduplicate_observations(df, KEY, "x"),
        make_monthly_rows(1, "2020-01", [1, -2, None]),
    )


def test_missing_month_shifts_row_lag_but_not_calendar_lag(spark):
    df = make_series_df(
        spark,
        make_monthly_rows("whole", "2020-01", [1, None, 3, 4]),
        make_monthly_rows("holed", "2020-01", [1, ..., 3, 4]),
    )
    row_lag = series.lag_rows("value", KEY, 2)
    calendar_lag = series.lag_months("value", KEY, 2)
    assert values_by_key(df, row_lag) == {
        "whole": [None, None, 1, None],
        "holed": [None, None, 1],
    }
    assert values_by_key(df, calendar_lag) == {
        "whole": [None, None, 1, None],
        "holed": [None, 1, None],
    }


def test_rebase_starts_at_100_unless_base_is_null_or_zero(spark):
    input_values = {
        "plain": [80, None, 100],
        "scaled": [-8, None, -10],
        "null": [None, 1, 2],
        "zero": [0, 1, 2],
    }
    df = make_series_df(
        spark,
        *[
            make_monthly_rows(key, "2020-01", values)
            for key, values in input_values.items()
        ],
    )
    indices = values_by_key(series.rebase(df, KEY), "index_value")
    assert indices == {
        "plain": [100, None, 125],
        "scaled": [100, None, 125],
        "null": [None] * 3,
        "zero": [None] * 3,
    }


def test_coverage_distinguishes_missing_months_from_nulls(spark):
    df = make_series_df(
        spark,
        make_monthly_rows("a", "2019-11", [1, ..., ..., None, ..., 2]),
        make_monthly_rows("b", "2020-01", [1]),
    )
    assert_rows_equal(
        series.coverage(df, KEY),
        [
            ("a", month("2019-11"), month("2020-04"), 3, 1, 3, 2),
            ("b", month("2020-01"), month("2020-01"), 1, 0, 0, 0),
        ],
    )


def test_interpolation_fills_gaps_without_extrapolating(spark):
    filled_df = series.fill_missing_months(
        make_series_df(
            spark,
            make_monthly_rows("a", "2019-11", [None, 10, ..., None, 40, ..., None]),
        ),
        KEY,
    )
    assert values_by_key(filled_df, series.interpolate("value", KEY)) == {
        "a": [None, 10, 20, 30, 40, None, None]
    }


def test_pivot_returns_null_for_missing_measures(spark):
    df = make_df(
        spark,
        "key int, measure string, value double",
        [(1, "a", 1.0), (2, "b", None), (3, "other", 3.0)],
    )
    assert_rows_equal(
        pivot_measures(df, KEY, ["a", "b"]), [(1, 1.0, None), (2, None, None)]
    )


def test_column_names_are_normalized(spark):
    df = spark.range(1).selectExpr(
        "1 AS `MEMBER ID`", "2 AS `Lögheimili`", "3 AS `member.id`"
    )
    assert normalize_column_names(df).columns == [
        "member_id",
        "logheimili",
        "member_id_2",
    ]


def test_packed_months_unpack_to_distinct_months(spark):
    rng = random.Random(1)
    months = [shift_months(month("2010-01"), n) for n in range(200)] + [
        date(1, 1, 1),
        date(9999, 12, 1),
    ]
    rows = [(0, 0, day) for day in months] + [
        (n % 5, n % 2, rng.choice(months)) for n in range(1500)
    ]
    indexed_df = make_df(spark, "key int, part int, date date", rows).withColumn(
        "month_index", month_index("date")
    )
    packed_df = pack_months(indexed_df, ["key", "part"])
    assert_rows_equal(unpack_months(packed_df), set(rows))
    assert_rows_equal(
        unpack_months(merge_months(packed_df, KEY)),
        {(key, day) for key, _, day in rows},
    )


def test_exact_median_of_doubles(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.gauss(0, 10.0 ** (size - 9)) for _ in range(size)]
        for size in range(1, 30)
    }
    groups[0] = [-1e308, -0.0, 0.0, 5e-324, 1e308]
    df = make_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in groups.items() for x in [*values, None]],
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_rows_equal(exact_median(df, KEY, "x"), expected, tolerance=0)


@pytest.mark.parametrize("largest", [5, 2**16, 2**40, 2**63 - 1])
def test_exact_median_of_integers_matches_statistics_median(spark, largest):
    rng = random.Random(largest)
    groups = {
        size: [rng.randint(-largest, largest) for _ in range(size)]
        for size in (1, 2, 3, 10, 501)
    }
    groups |= {0: [-largest - 1, largest], -1: [largest] * 300 + [0] * 299}
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(7, None)]
    assert_rows_equal(
        exact_median(make_df(spark, "key int, x bigint", rows), KEY, "x"),
        [
            (key, len(values), statistics.median(map(float, values)))
            for key, values in groups.items()
        ],
    )


def test_previous_row_is_found_across_partitions_of_hot_key(spark):
    groups = {
        "hot": [(n // 700, n) for n in range(2000)],
        "cold": [(1, 7), (2, 3)],
        "alone": [(0, 0)],
    }
    rows = [
        (key, *position)
        for key, positions in groups.items()
        for position in reversed(positions)
    ]
    expected = [
        (key, *position, previous)
        for key, positions in groups.items()
        for position, previous in zip(
            positions, [None] + [n for _, n in positions], strict=False
        )
    ]
    result_df = with_previous_row(
        make_df(spark, "key string, time int, n int", rows), KEY, ["time", "n"]
    )
    assert_rows_equal(result_df.select("key", "time", "n", "previous.n"), expected)


def test_broadcast_size_check_accounts_for_string_length_and_row_count(spark):
    assert fits_in_broadcast(
        make_df(spark, "name string", [("short",), (None,)]), max_bytes=1000
    )
    assert not fits_in_broadcast(
        make_df(spark, "name string", [("x" * 1000,)]), max_bytes=1000
    )
    assert not fits_in_broadcast(spark.range(1000), max_bytes=1000)


def test_salted_join_matches_plain_left_join(spark):
    rows = [(n, "hot") for n in range(100)] + [
        (100, "cold"),
        (101, "unknown"),
        (102, None),
    ]
    lookup = {"hot": 1, "cold": 2, "unused": 3}
    joined_df = salted_left_join(
        make_df(spark, "n int, key string", rows),
        make_df(spark, "key string, x int", lookup.items()),
        "key",
        "n",
    )
    assert_rows_equal(
        joined_df.select("n", "key", "x"),
        [(n, key, lookup.get(key)) for n, key in rows],
    )


def test_lag_factor_requires_exact_age_match(spark):
    counts_df = make_df(
        spark,
        "date date",
        [(month(f"2025-0{month_number}"),) for month_number in (4, 5, 6)],
    )
    factors_df = make_df(
        spark,
        "age_days bigint, factor double",
        [(75, 1.5), (106, None), (135, 2.0), (137, 2.0)],
    )
    result_df = with_lag_factor(
        counts_df, factors_df, ReportingWindow(date(2025, 8, 15))
    )
    assert_rows_equal(
        result_df.select("age_days", "factor"), [(75, 1.5), (106, 1.0), (136, 1.0)]
    )


def test_members_are_counted_from_their_report_date(spark):
    may, june = month("2025-05"), month("2025-06")
    arrivals_df = make_df(
        spark,
        "date date, delay_days int, n_members bigint",
        [(may, -3, 1), (may, 30, 2), (may, 31, 4)],
    )
    ages_df = make_df(
        spark, "date date, age_days int", [(may, -4), (may, 29), (may, 30), (june, 30)]
    )
    assert_rows_equal(
        count_reported_by_age(ages_df, arrivals_df),
        [(may, -4, 0, 7), (may, 29, 1, 7), (may, 30, 3, 7), (june, 30, 0, 0)],
    )
