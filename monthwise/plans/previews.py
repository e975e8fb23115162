"""Fast approximate aggregations of member records. Memory per group is bounded regardless of its row count."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from monthwise.registry import job
from monthwise.sources.inputs import Source, load
from monthwise.sources.members import get_active_records, delay_days
from monthwise.storage.tables import save_table
from monthwise.window import DEFAULT_AS_OF, ReportingWindow

# A HyperLogLog sketch with 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _load_mature_records(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    return get_active_records(
        load(spark, source, "member_months"), ReportingWindow(as_of).mature
    )


def _member_sketch() -> Column:
    return hll_sketch_agg("member_id", _SKETCH_BITS)


def _compute_quantiles(
    records: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return `n_records` and one column per named approximate quantile for each group, without interpolation."""
    estimates = percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    aggregated = records.groupBy(*keys).agg(
        count("*").alias("n_records"), estimates.alias("estimates")
    )
    return aggregated.select(
        *keys,
        "n_records",
        *[get("estimates", i).alias(name) for i, name in enumerate(quantiles)]
    )


@job
def approx_members_by_country(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count records and distinct members per month and country of citizenship.

    Records are pre-aggregated to member-months before the join with the register, so an exact count costs no
    more than a sketch.
    """
    member_months = (
        _load_mature_records(spark, source, as_of).groupBy("member_id", "date").count()
    )
    return (
        member_months.join(load(spark, source, "members"), "member_id", "left")
        .groupBy("date", "country")
        .agg(F.sum("count").alias("n_records"), count("*").alias("n_members"))
    )


def roll_up_sketches(sketches: DataFrame, first_month: date) -> DataFrame:
    """Merge HLL sketches to estimate distinct members by age band per month, quarter, year and overall."""
    start_dates = {
        grain: trunc("date", grain) for grain in ("month", "quarter", "year")
    } | {"all": lit(first_month)}
    periods = [
        struct(lit(grain).alias("grain"), start.alias("start_date"))
        for grain, start in start_dates.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "age_band", "sketch")
        .groupBy("grain", "start_date", "age_band")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_members"))
    )


@job
def approx_member_rollup(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save an HLL sketch of members per month and age band, then roll the sketches up to coarser grains."""
    sketches = (
        _load_mature_records(spark, source, as_of)
        .groupBy("date", "age_band")
        .agg(_member_sketch().alias("sketch"))
    )
    return roll_up_sketches(
        save_table(sketches, output_dir, "member_sketches"),
        ReportingWindow(as_of).start,
    )


@job
def approx_wage_quantiles(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the p10, p50 and p90 of positive reported wages per month and age band."""
    records = _load_mature_records(spark, source, as_of).filter(col("wage") > 0)
    return _compute_quantiles(
        records, ["date", "age_band"], col("wage"), {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )


@job
def approx_reporting_delay(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each employer's p50 and p95 reporting delay, to identify who drives the late-reporting correction."""
    records = _load_mature_records(spark, source, as_of)
    valid_records = records.filter(
        col("employer_id").isNotNull() & col("received_at").isNotNull()
    )
    return _compute_quantiles(
        valid_records,
        ["employer_id"],
        delay_days(),
        {"p50_days": 0.5, "p95_days": 0.95},
    )
