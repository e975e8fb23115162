"""Tests for physical plans and partition skew, covering scaling problems that small inputs would otherwise hide."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from monthwise.operators.skew import salted_left_join, with_previous_row
from monthwise.plans.publish import INDICATORS, IndicatorInputs
from monthwise.registry import discover_jobs
from monthwise.sources.inputs import load
from monthwise.window import DEFAULT_AS_OF, ReportingWindow


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled, to mimic plans for large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(cluster_like, small_data, capsys):
    def explain(name: str) -> str:
        if name in INDICATORS:
            INDICATORS[name].compute(
                IndicatorInputs(
                    cluster_like, small_data, ReportingWindow(DEFAULT_AS_OF)
                )
            ).explain()
        else:
            discover_jobs()[name](cluster_like, small_data).explain()
        return capsys.readouterr().out

    return explain


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("name", INDICATORS)
def test_indicator_plans_avoid_non_scalable_operators(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )
    assert ("BroadcastExchange" in plan) == (name in ("market_share", "policy_rates"))
    assert plan.count("Arrow") == {
        "wage_index": 1,
        "unemployment": 1,
        "policy_rates": 2,
    }.get(name, 0)


def test_member_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = [
        line
        for line in plan_of("foreign_share").splitlines()
        if "member_months" in line
    ]
    for pushed_filter in (
        "In(status_code",
        "GreaterThanOrEqual(period_code,202001)",
        "LessThanOrEqual(period_code,202506)",
    ):
        assert pushed_filter in scan
    assert (
        "ReadSchema: struct<member_id:bigint,period_code:string,status_code:string>"
        in scan
    )


def test_feed_indicator_pushes_down_feed_filter(plan_of):
    assert "EqualTo(feed,prices)" in plan_of("inflation")


def test_feed_indicator_parses_only_its_own_fields(plan_of):
    assert "Janúar" in plan_of("overnight_stays")
    assert "Janúar" not in plan_of("inflation")


def test_row_and_calendar_changes_share_one_window_operator(plan_of):
    assert plan_of("yoy_change").count("Window [") == 1


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("workbook_link_choice", 0),
        ("clean_names", 0),
        ("inflation", 1),
        ("yoy_change", 1),
        ("tourism_forecast", 1),
        ("approx_wage_quantiles", 1),
        ("age_structure", 2),
        ("series_lead_lag", 2),
        ("wage_index", 3),
        ("unemployment", 9),
    ],
)
def test_plans_have_no_redundant_shuffles(plan_of, name, n_shuffles):
    assert plan_of(name).count("Exchange") == n_shuffles


def test_archives_are_scanned_once(cluster_like, small_data, capsys):
    observations_df = IndicatorInputs(
        cluster_like, small_data, ReportingWindow(DEFAULT_AS_OF)
    ).rate_observations()
    observations_df.collect()
    observations_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall("FileScan.*rate_archives", final_plan)) == 1


def test_single_hot_key_is_distributed_across_partitions(cluster_like):
    skewed_df = cluster_like.range(4000).withColumn(
        "key", (col("id") / 4000).cast("int")
    )
    lookup_df = cluster_like.range(3).select(
        col("id").cast("int").alias("key"), lit("x").alias("found")
    )
    assert largest_task_share(salted_left_join(skewed_df, lookup_df, "key", "id")) < 0.4
    assert largest_task_share(with_previous_row(skewed_df, ["key"], ["id"])) < 0.4
