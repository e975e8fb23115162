"""Tests that memory-intensive stages are partitioned by data size rather than by spark.sql.shuffle.partitions."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.plans import national, series
from monthwise.plans.publish import INDICATORS
from monthwise.sources import feeds
from monthwise.sources.inputs import SCHEMAS
from monthwise.window import DEFAULT_AS_OF
from tests.support.build import make_feed_file, make_feed_text, month, tables
from tests.support.compare import assert_rows_equal

AREAS = range(40)
MONTHS = [month("2020-01"), month("2020-02")]
PRICES = make_feed_text("2020-01", [100, 110], [200, 220])
ROWS_PER_TASK = 10


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a session with one shuffle partition, lowering the per-task limits to a few files or rows."""
    monkeypatch.setattr(feeds, "TEXT_BYTES_PER_TASK", 4 * len(PRICES.encode()))
    monkeypatch.setattr(feeds, "DOWNLOAD_BYTES_PER_TASK", 20 * len(PRICES.encode()))
    monkeypatch.setattr("monthwise.operators.skew.SPREAD_ROWS_PER_TASK", ROWS_PER_TASK)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def inputs(spark, **rows_by_table: list) -> dict:
    """Build all input tables from the given rows, leaving unspecified tables empty."""
    return tables(spark, **dict.fromkeys(SCHEMAS, []) | rows_by_table)


def get_shuffle_partition_counts(df: DataFrame, capsys) -> list[int]:
    df.explain()
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
        )
    ]


def max_partition_rows(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize("n_areas", [1, 20])
def test_long_download_history_is_repartitioned_even_for_single_area(
    narrow, monkeypatch, n_areas
):
    original_spread = feeds.spread_further
    max_partition_sizes = []

    def spy_spread(*args):
        max_partition_sizes.append(max_partition_rows(original_spread(*args)))
        return original_spread(*args)

    monkeypatch.setattr(feeds, "spread_further", spy_spread)
    files = [
        make_feed_file(file_id, "prices", PRICES, file_id % n_areas)
        for file_id in range(300)
    ]
    files += [
        files[-1],
        make_feed_file(300, "prices", "Not found", 0),
        make_feed_file(301, "wages", PRICES, 0),
    ]
    files.append(make_feed_file(302, "prices", PRICES, 0, fetched="2021-01-01"))
    latest_df = feeds.get_latest_valid_files(
        tables(narrow, feed_files=files)["feed_files"]
    )
    expected = [
        (file_id % n_areas, "prices", file_id) for file_id in range(300 - n_areas, 300)
    ]
    assert_rows_equal(
        latest_df.select("area_id", "feed", "file_id"), [*expected, (0, "wages", 301)]
    )
    assert latest_df.rdd.getNumPartitions() >= 15
    assert max(max_partition_sizes) <= 80


def test_weight_join_has_bounded_partition_size(narrow, monkeypatch):
    dataframe_cls = type(narrow.range(0))
    original_join = dataframe_cls.join
    max_partition_sizes = []

    def spy_join(left_df, right_df, *args):
        joined_df = original_join(left_df, right_df, *args)
        if "weight" in right_df.columns:
            max_partition_sizes.append(max_partition_rows(joined_df))
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    files = [
        make_feed_file(
            area, "survey", make_feed_text("2020-01", [100, 100], [5, 5]), area
        )
        for area in AREAS
    ]
    result_df = national.all_area_indicators(narrow, inputs(narrow, feed_files=files))
    assert_rows_equal(
        result_df,
        [("unemployment", "Hagstofa", date, len(AREAS), 0.05, 1.0) for date in MONTHS],
    )
    assert max(max_partition_sizes) <= 2 * ROWS_PER_TASK


class InMemoryBundle:
    """Stub bundle with two months of labour slack per area and many policy rates per month. Other tables are empty."""

    as_of, dates = DEFAULT_AS_OF, (month("2024-06"), month("2025-06"))

    def __init__(self, spark, *values: float | None):
        observations = list(zip(self.dates, values, strict=True))
        slack_rows = [
            (area, *observation) for area in AREAS for observation in observations
        ]
        rate_rows = [
            ("Ísland", date, value and value - offset)
            for date, value in observations
            for offset in range(30)
        ]
        self.spark = spark
        self.tables = {
            "labour_slack": spark.createDataFrame(
                slack_rows, "area_id bigint, date date, value double"
            ),
            "policy_rates": spark.createDataFrame(
                rate_rows, "local_name string, date date, policy_rate double"
            ),
        }

    def read(self, name: str) -> DataFrame:
        empty_df = self.spark.range(0).selectExpr(
            "date(NULL) AS date", f"0D AS {INDICATORS[name].figure}"
        )
        return self.tables.get(name, empty_df)

    @staticmethod
    def lines() -> list[tuple]:
        return [
            ("policy_rates", None, "Ísland"),
            *[("labour_slack", area, None) for area in AREAS],
        ]


@pytest.mark.parametrize("with_prices", [AREAS, AREAS[:1]])
def test_panel_has_bounded_partition_size_regardless_of_which_input_is_large(
    narrow, monkeypatch, with_prices
):
    monkeypatch.setattr(series, "save_table", lambda df, *args: df)
    files = [make_feed_file(area, "prices", PRICES, area) for area in with_prices]
    wages = [
        (area, datetime(2020, 1, day), 500.0 + day) for area in AREAS for day in (1, 2)
    ]
    panel_df = series.area_month_panel(
        narrow, inputs(narrow, feed_files=files, median_wages=wages)
    )
    january_rows = [
        (area, MONTHS[0], 100.0 if area in with_prices else None, 502.0)
        for area in AREAS
    ]
    february_rows = [(area, MONTHS[1], 110.0, None) for area in with_prices]
    assert_rows_equal(
        panel_df.select("area_id", "date", "cpi", "median_wage"),
        january_rows + february_rows,
    )
    assert max_partition_rows(panel_df) <= 2 * ROWS_PER_TASK
