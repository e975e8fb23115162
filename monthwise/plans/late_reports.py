"""Late and missing reports: measure reporting lag, adjust counts for it, and estimate the adjustment factors."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lead,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from monthwise.functions.dates import (
    days_since,
    calendar_months_between,
    month_sequence,
    start_of_day,
)
from monthwise.operators.presence import pack_months, unpack_months
from monthwise.operators.reporting_lag import count_reported_by_age, with_lag_factor
from monthwise.operators.series import date_ordered_window, build_month_spine, lag_rows
from monthwise.registry import job
from monthwise.sources.inputs import Source, conform_to_schema, load
from monthwise.sources.members import (
    count_arrivals,
    get_dated_records,
    has_active_status,
    build_member_presence,
)
from monthwise.storage.scratch import materialize
from monthwise.storage.tables import save_table
from monthwise.window import (
    DEFAULT_AS_OF,
    MonthSpan,
    ReportingWindow,
    shift_months,
    one_year_before,
)

# Models default to a run date one year earlier, so they can be backtested against data received since.
_BACKTEST_AS_OF = one_year_before(DEFAULT_AS_OF)


@job
def reporting_lag_adjust(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Scale up each employer's monthly member counts, including the latest months, for outstanding reports."""
    window = ReportingWindow(as_of)
    presence = build_member_presence(
        load(spark, source, "member_months"), window.to_date, by=["employer_id"]
    )
    counts = (
        unpack_months(presence)
        .groupBy("employer_id", "date")
        .agg(count("*").alias("n_reported"))
    )
    counts_with_factor = with_lag_factor(
        counts, load(spark, source, "lag_factors"), window
    )
    n_adjusted = col("n_reported") * col("factor")
    return counts_with_factor.select(
        *counts.columns, "age_days", "factor", n_adjusted.alias("n_adjusted")
    )


@job
def reporting_completeness(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    ages: Sequence[int] = (30, 45, 60, 75, 90, 120, 180, 365),
) -> DataFrame:
    """Compute the `share` of each month's members reported by each age in days, to assess the publication delay."""
    span = ReportingWindow(as_of).to_date
    ages_reached = (
        build_month_spine(spark, span)
        .withColumn("age_days", explode(lit(sorted(set(ages)))))
        .filter(col("age_days") <= days_since("date", as_of))
    )
    return (
        count_reported_by_age(
            ages_reached, count_arrivals(load(spark, source, "member_months"), span)
        )
        .filter(col("n_final") > 0)
        .withColumn("share", try_divide("n_reported", "n_final"))
    )


@job
def lag_factor_backtest(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean relative error of raw and adjusted counts at each stored factor's age, over settled months."""
    span = ReportingWindow(as_of).settled
    factor_months = (
        load(spark, source, "lag_factors")
        .fillna({"factor": 1.0})
        .withColumn("date", explode(month_sequence(span)))
    )
    reported = nullif("n_reported", lit(0))
    return (
        count_reported_by_age(
            factor_months, count_arrivals(load(spark, source, "member_months"), span)
        )
        .groupBy("age_days", "factor")
        .agg(
            count(reported).alias("n_months"),
            avg(F.abs(try_divide(reported, "n_final") - 1)).alias("raw_error"),
            avg(F.abs(try_divide(reported * col("factor"), "n_final") - 1)).alias(
                "adjusted_error"
            ),
        )
    )


def _sum_reported_by_age(
    ages: DataFrame, arrivals: DataFrame, span: MonthSpan
) -> DataFrame:
    """For each row of `ages`, sum `n_reported` at its `age_days` and `n_final` over the months in the span."""
    return (
        count_reported_by_age(
            ages.withColumn("date", explode(month_sequence(span))), arrivals
        )
        .groupBy(*ages.columns)
        .agg(F.sum("n_reported").alias("n_reported"), F.sum("n_final").alias("n_final"))
    )


@job
def learn_lag_factors(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = ReportingWindow(DEFAULT_AS_OF).start,
    last_month: date = ReportingWindow(_BACKTEST_AS_OF).settled.last,
    min_age: int = 45,
    max_age: int = 270,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate a lag factor per age in days from the given months, and save the factors in the `lag_factors` schema.

    The factor is the chain-ladder estimate: the final member count of those months divided by the count reported by
    that age. It is therefore at least 1 and never increases with age.
    """
    span = MonthSpan(first_month.replace(day=1), last_month.replace(day=1))
    ages = spark.range(min_age, max_age + 1, numPartitions=1).toDF("age_days")
    factor = greatest("n_final", lit(1)) / greatest("n_reported", lit(1))
    totals_by_age = _sum_reported_by_age(
        ages, count_arrivals(load(spark, source, "member_months"), span), span
    )
    factors = materialize(
        totals_by_age.select("age_days", "n_reported", factor.alias("factor"))
    )
    save_table(conform_to_schema(factors, "lag_factors"), output_dir, "lag_factors")
    return factors


@job
def member_count_nowcast(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = _BACKTEST_AS_OF,
    n_months: int = 6,
) -> DataFrame:
    """Predict the final member count of the latest full months, from the records received before the run date.

    Uses the Cape Cod method from claims reserving. Settled months give the expected share of members reported at each
    age, the latest months are pooled to estimate a monthly total, and each month adds its unreported share of that
    total. Unlike a plain lag factor, this does not amplify the effect of one large employer reporting early or late.
    """
    window = ReportingWindow(as_of)
    nowcast_span = MonthSpan(shift_months(as_of, -n_months), shift_months(as_of, -1))
    received = load(spark, source, "member_months").filter(
        col("received_at") < start_of_day(as_of)
    )
    arrivals = materialize(count_arrivals(received, window.to_date))

    # Subtract one day because records arriving on the run date are not yet included.
    ages = (
        build_month_spine(spark, nowcast_span)
        .toDF("month")
        .withColumn("age_days", days_since("month", as_of) - 1)
    )
    expected_shares = _sum_reported_by_age(ages, arrivals, window.settled).select(
        col("month").alias("date"),
        coalesce(try_divide("n_reported", "n_final"), lit(1.0)).alias("share"),
    )
    reported_counts = arrivals.groupBy("date").agg(
        F.sum("n_members").alias("n_reported")
    )
    month_size = coalesce(try_divide(F.sum("n_reported"), F.sum("share")), lit(0.0))
    return (
        expected_shares.join(reported_counts, "date", "left")
        .fillna({"n_reported": 0})
        .agg(
            collect_list(struct("date", "n_reported", "share")).alias("months"),
            month_size.alias("month_size"),
        )
        .select(inline("months"), "month_size")
        .withColumn(
            "n_predicted", col("n_reported") + (1 - col("share")) * col("month_size")
        )
        .select("date", "n_reported", "n_predicted")
    )


@job
def missing_employer_reports(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    regular_months: int = 3,
) -> DataFrame:
    """Find published months missing a report from an employer that reported in all `regular_months` preceding months.

    Includes the active member count of the last report, and the month in which reporting `resumed`, if any.
    """
    window = ReportingWindow(as_of)
    employer_keys = ["employer_id"]
    # Any record shows that a report was received, but only active records contribute to the member count.
    records = (
        get_dated_records(
            load(spark, source, "member_months"),
            window.to_date.reaching_back(regular_months),
        )
        .filter(col("employer_id").isNotNull())
        .withColumn("member_id", when(has_active_status(), col("member_id")))
    )
    reports = (
        unpack_months(pack_months(records, ["employer_id", "member_id"]))
        .groupBy("employer_id", "date")
        .agg(count("member_id").alias("n_members_before"))
    )
    was_regular = (
        calendar_months_between(
            lag_rows("date", employer_keys, regular_months - 1), "date"
        )
        == regular_months - 1
    )
    return (
        reports.withColumns(
            {
                "was_regular": was_regular,
                "resumed": lead("date").over(date_ordered_window(employer_keys)),
            }
        )
        .withColumn("date", add_months("date", 1))
        .filter(col("was_regular") & ~col("resumed").eqNullSafe(col("date")))
        .filter(col("date").between(window.mature.first, window.mature.last))
        .drop("was_regular")
    )
