"""Exact member counts: segments, inflows and outflows, rolling years, cohort retention and point-in-time backfills."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from monthwise.functions.dates import calendar_months_between
from monthwise.functions.labels import TOTAL, citizenship, sex_group
from monthwise.indicators import compute_citizenship_shares
from monthwise.operators.presence import merge_months, unpack_months
from monthwise.operators.series import (
    MONTHS_PER_YEAR,
    date_ordered_window,
    build_month_spine,
    lag_rows,
)
from monthwise.registry import job
from monthwise.sources.inputs import Source, load
from monthwise.sources.members import get_active_records, build_member_presence
from monthwise.storage.scratch import resolve_output_folder
from monthwise.storage.tables import SavedTable
from monthwise.window import DEFAULT_AS_OF, MonthSpan, ReportingWindow, shift_months

UNKNOWN = "unknown"

_LAST_TWELVE_RUN_DATES = tuple(
    shift_months(DEFAULT_AS_OF, -offset).replace(day=DEFAULT_AS_OF.day)
    for offset in range(12)
)


@job
def member_segment_counts(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count distinct members per month for every combination of sex, citizenship and age band, with all subtotals.

    A member has one sex and one citizenship, so those subtotals are sums of the finest-grained counts. Only age can
    differ between a member's records, so only the total across age bands needs its own distinct count.
    """
    presence_by_band = build_member_presence(
        load(spark, source, "member_months"),
        ReportingWindow(as_of).mature,
        by=["age_band"],
    )
    labels = {"sex": sex_group(col("sex")), "citizenship": citizenship(col("country"))}
    segments = [*labels, "age_band"]
    labelled = (
        presence_by_band.join(load(spark, source, "members"), "member_id", "left")
        .withColumns(
            {name: coalesce(label, lit(UNKNOWN)) for name, label in labels.items()}
        )
        .withColumn("age_band", explode(array("age_band", lit(TOTAL))))
    )
    counts = (
        unpack_months(merge_months(labelled, ["member_id", *segments]))
        .groupBy("date", *segments)
        .count()
    )
    for name in labels:
        counts = counts.withColumn(name, explode(array(name, lit(TOTAL))))
    return counts.groupBy("date", *segments).agg(F.sum("count").alias("n_members"))


def _active_months(records: DataFrame, span: MonthSpan | None = None) -> DataFrame:
    """Return distinct active `(member_id, date)` pairs, repartitioned by member before the months are unpacked."""
    return unpack_months(build_member_presence(records, span).repartition("member_id"))


def _months_since_active(row_offset: int = 1) -> Column:
    return calendar_months_between(lag_rows("date", ["member_id"], row_offset), "date")


def _sum_by_month(contributions: DataFrame, span: MonthSpan) -> DataFrame:
    """Sum every column by `date` for each month in the span, filling missing values with zero."""
    count_columns = [name for name in contributions.columns if name != "date"]
    return (
        contributions.filter(col("date").between(span.first, span.last))
        .unionByName(
            build_month_spine(contributions.sparkSession, span),
            allowMissingColumns=True,
        )
        .groupBy("date")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns])
    )


@job
def member_flows(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count members per month, and break down the monthly change into new, returning and churned members."""
    gap, member_count = col("gap"), col("count")
    counts_by_gap = (
        _active_months(load(spark, source, "member_months"))
        .withColumn("gap", _months_since_active())
        .groupBy("date", "gap")
        .count()
    )
    # Count every active member as leaving in the next month, then subtract those who are still active in it.
    is_same_month = col("ahead") == 0
    contributions = counts_by_gap.withColumn("ahead", explode(lit([0, 1]))).select(
        add_months("date", "ahead").alias("date"),
        when(is_same_month, member_count).alias("n_members"),
        when(is_same_month & gap.isNull(), member_count).alias("n_new"),
        when(is_same_month & (gap > 1), member_count).alias("n_returned"),
        when(~is_same_month, member_count)
        .when(gap == 1, -member_count)
        .alias("n_left"),
    )
    return _sum_by_month(contributions, ReportingWindow(as_of).mature)


@job
def rolling_year_members(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count distinct members active in any, and in all, of the twelve months ending in each month.

    A member is counted once per rolling window, at their first active month in it. The windows in which a month is
    first depend only on the gap since the previous active month, so rows are aggregated by gap before being exploded.
    """
    span = ReportingWindow(as_of).mature
    gap = least(_months_since_active(), lit(MONTHS_PER_YEAR))
    ends_full_year = _months_since_active(MONTHS_PER_YEAR - 1) == MONTHS_PER_YEAR - 1
    counts_by_gap = (
        _active_months(
            load(spark, source, "member_months"),
            span.reaching_back(MONTHS_PER_YEAR - 1),
        )
        .withColumns({"gap": gap, "ends_full_year": ends_full_year})
        .groupBy("date", "gap", "ends_full_year")
        .count()
    )
    months_ahead = col("ahead")
    member_count = col("count")
    contributions = counts_by_gap.withColumn(
        "ahead", explode(lit(list(range(MONTHS_PER_YEAR))))
    ).select(
        add_months("date", months_ahead).alias("date"),
        when(months_ahead + col("gap") >= MONTHS_PER_YEAR, member_count).alias("n_any"),
        when((months_ahead == 0) & col("ends_full_year"), member_count).alias("n_all"),
    )
    return _sum_by_month(contributions, span)


@job
def member_retention(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly cohort retention by citizenship, counting both active and continuously active members.

    A member's cohort is their first active month ever, so members who joined before the window are excluded.
    """
    span = ReportingWindow(as_of).mature
    member_window = date_ordered_window(["member_id"])
    citizenship_label = coalesce(citizenship(col("country")), lit(UNKNOWN)).alias(
        "citizenship"
    )
    presence = build_member_presence(load(spark, source, "member_months")).repartition(
        "member_id"
    )
    labelled = presence.join(
        load(spark, source, "members"), "member_id", "left"
    ).select(*presence.columns, citizenship_label)
    counts = (
        unpack_months(labelled)
        .withColumns(
            {
                "cohort_date": F.min("date").over(member_window),
                "n_earlier": row_number().over(member_window) - 1,
            }
        )
        .filter((col("cohort_date") >= span.first) & (col("date") <= span.last))
        .withColumn("months_since", calendar_months_between("cohort_date", "date"))
        .groupBy("cohort_date", "citizenship", "months_since")
        .agg(
            expr(
                "struct(count(*) AS n_active, count_if(n_earlier = months_since) AS n_unbroken) AS counts"
            )
        )
    )
    months_since = col("months_since")
    counts_by_month = col("by_month")
    return (
        counts.groupBy("cohort_date", "citizenship")
        .agg(
            map_from_entries(collect_list(struct(months_since, "counts"))).alias(
                "by_month"
            )
        )
        .withColumn(
            "months_since",
            explode(
                sequence(lit(0), calendar_months_between("cohort_date", lit(span.last)))
            ),
        )
        .withColumn("n_cohort", counts_by_month[0]["n_active"])
        .withColumns(
            {
                name: coalesce(counts_by_month[months_since][name], lit(0))
                for name in ("n_active", "n_unbroken")
            }
        )
        .withColumn("retention", col("n_active") / col("n_cohort"))
        .drop("by_month")
    )


@job
def foreign_share_backfill(
    spark: SparkSession,
    source: Source,
    *,
    run_dates: Sequence[date] = _LAST_TWELVE_RUN_DATES,
    output_dir: str | None = None
) -> DataFrame:
    """Backfill the point-in-time foreign share for each run date, using only the records received before it.

    The records are read once for all run dates. The output is partitioned by run date, so rerunning some dates
    leaves the others unchanged. Records with a null `received_at` are included for every run date.
    """
    spans = {as_of: ReportingWindow(as_of).mature for as_of in run_dates}
    run_structs = [
        struct(
            lit(as_of).alias("as_of"),
            lit(span.first).alias("first"),
            lit(span.last).alias("last"),
        )
        for as_of, span in spans.items()
    ]
    overall_span = MonthSpan(spans[min(spans)].first, spans[max(spans)].last)
    known_from = greatest(date_add(to_date("received_at"), 1), lit(min(spans)))
    counts = (
        get_active_records(load(spark, source, "member_months"), overall_span)
        .groupBy("member_id", "date")
        .agg(F.min(known_from).alias("known_from"))
        .join(
            load(spark, source, "members").withColumn(
                "citizenship", citizenship(col("country"))
            ),
            "member_id",
        )
        .groupBy("date", "known_from", "citizenship")
        .agg(count("*").alias("n_members"))
        .select("*", inline(array(*run_structs)))
        .filter(
            (col("known_from") <= col("as_of"))
            & col("date").between(col("first"), col("last"))
        )
    )
    table = SavedTable(
        resolve_output_folder(spark, output_dir) / "foreign_share_backfill",
        partition_by="as_of",
    )
    partitions = {as_of.isoformat() for as_of in spans}
    table.replace_partitions(
        compute_citizenship_shares(counts, ["as_of", "date"]), partitions
    )
    return table.read(partitions)
