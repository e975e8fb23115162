"""Filters and initial aggregations of member records, shared across jobs.

A member can have several records per month (second jobs, corrections, duplicate loads), and one collective
account is a hot key with a large share of all records. Every reduction here is therefore an aggregation, so
map-side partial aggregation shrinks these groups before any shuffle or join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, to_date, when

from monthwise.functions.dates import (
    is_yyyymm,
    month_index_to_date,
    yyyymm_to_month_index,
)
from monthwise.functions.labels import AGE_BOUNDS, age_band
from monthwise.operators.presence import pack_months
from monthwise.window import MonthSpan

# Status codes that count as active membership.
ACTIVE_STATUSES = ("A", ".")


def has_active_status(statuses: Sequence[str] = ACTIVE_STATUSES) -> Column:
    return col("status_code").isNotNull() & col("status_code").isin(*statuses)


def rejection_reason() -> Column:
    """Return the reason code for a missing member id or invalid period, or null for a valid record."""
    return when(col("member_id").isNull(), "no_member").when(
        ~is_yyyymm(col("period_code")), "bad_period"
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their rejection `reason`."""
    return records.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_dated_records(records: DataFrame, span: MonthSpan | None = None) -> DataFrame:
    """Return records with a valid period, within `span` if given, adding the month as `date` and `month_index`."""
    period_code = col("period_code")
    if span is not None:
        # A range filter on the raw code is pushed down to Parquet and database scans; one on the parsed date is not.
        records = records.filter(
            period_code.between(
                *[
                    f"{bound.year:04d}{bound.month:02d}"
                    for bound in (span.first, span.last)
                ]
            )
        )
    indexed_records = records.filter(is_yyyymm(period_code)).withColumn(
        "month_index", yyyymm_to_month_index(period_code)
    )
    return indexed_records.withColumn("date", month_index_to_date(col("month_index")))


def get_active_records(
    records: DataFrame,
    span: MonthSpan | None = None,
    statuses: Sequence[str] = ACTIVE_STATUSES,
    age_bounds: Sequence[int] = AGE_BOUNDS,
) -> DataFrame:
    """Return dated records with a member id and an active status, adding `age_band` from each record's age."""
    active_records = records.filter(
        has_active_status(statuses) & col("member_id").isNotNull()
    )
    return get_dated_records(active_records, span).withColumn(
        "age_band", age_band(col("age"), age_bounds)
    )


def get_distinct_active_records(
    records: DataFrame, span: MonthSpan | None = None
) -> DataFrame:
    """Return active records deduplicated on all columns, with `date` in place of `period_code`."""
    return (
        get_active_records(records, span)
        .drop("period_code", "month_index", "age_band")
        .distinct()
    )


def build_member_presence(
    records: DataFrame, span: MonthSpan | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Pack each member's active months, optionally grouped `by` additional columns of `get_active_records`."""
    return pack_months(get_active_records(records, span), ["member_id", *by])


def with_register(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Left join the member register's attributes and a `registered` flag. Pre-aggregate hot keys to avoid skew."""
    register = members.select(
        "member_id", lit(True).alias("registered"), "sex", "country"
    )
    return rows.join(register, "member_id", "left").fillna({"registered": False})


def delay_days(received_at: Column | str = "received_at") -> Column:
    """Return the calendar days from the start of the reporting month to the date the report was received."""
    return datediff(to_date(received_at), "date")


def count_arrivals(records: DataFrame, span: MonthSpan) -> DataFrame:
    """Count each month's members by the delay of their first report, as `(date, delay_days, n_members)`."""
    return (
        get_active_records(records.filter(col("received_at").isNotNull()), span)
        .groupBy("member_id", "date")
        .agg(delay_days(F.min("received_at")).alias("delay_days"))
        .groupBy("date", "delay_days")
        .agg(count("*").alias("n_members"))
    )
