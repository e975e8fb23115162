"""Window operators on monthly series.

A series is the set of rows sharing `keys`, with at most one row per month (`date`). Every window partition here is
therefore bounded by the number of months, regardless of how many raw rows were aggregated into the series.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from monthwise.functions.dates import calendar_months_between, month_sequence
from monthwise.window import MonthSpan

MONTHS_PER_YEAR = 12


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def deduplicate_observations(
    observations: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate timestamped observations into a monthly `(keys, date, value)` series.

    A restated month has several rows. Keep the latest `observed_at`, breaking ties by greatest value, nulls last.
    """
    return (
        observations.filter(col("observed_at").isNotNull())
        .groupBy(*keys, trunc(to_date("observed_at"), "month").alias("date"))
        .agg(F.max(struct("observed_at", value_col))[value_col].alias("value"))
    )


def lag_rows(column: str, keys: Sequence[str], n_rows: int = MONTHS_PER_YEAR) -> Column:
    """Return the column's value `n_rows` rows earlier in the series. Missing months lengthen the effective lag."""
    return lag(column, n_rows).over(date_ordered_window(keys))


def lag_months(
    column: str, keys: Sequence[str], months: int = MONTHS_PER_YEAR
) -> Column:
    """Return the column's value exactly `months` calendar months earlier, or null if that month is missing.

    Only SQL supports month-interval window frames. Using one lets this share a sort with any `date_ordered_window`.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame_bound = f"INTERVAL {months} MONTHS PRECEDING"
    return expr(
        f"first({column}) OVER ({partition_clause} ORDER BY date RANGE BETWEEN {frame_bound} AND {frame_bound})"
    )


def rebase(
    series: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Add `base_date`, `base_value` and `index_value`, indexing each series to 100 at its first row.

    Filter the series to the months of interest first. A null or zero base makes the whole index null, because
    falling back to a later month would put series with different base periods on the same scale.
    """
    expanding_window = date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_base = series.withColumns(
        {
            "base_date": first("date").over(expanding_window),
            "base_value": first(value_col).over(expanding_window),
        }
    )
    return with_base.withColumn(
        "index_value", try_divide(value_col, "base_value") * 100
    )


def explode_monthly_array(
    df: DataFrame, array_col: str, first_month: date
) -> DataFrame:
    """Explode `array_col` to one `item` per row, dated with consecutive months starting at `first_month`."""
    exploded = df.select("*", posexplode(array_col).alias("place", "item"))
    return exploded.withColumn("date", add_months(lit(first_month), "place")).drop(
        array_col, "place"
    )


def coverage(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each series: first and last month, counts of present, null and missing months, and longest gap."""
    gap = coalesce(
        calendar_months_between(lag_rows("date", keys, 1), "date") - 1, lit(0)
    )
    return (
        series.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_months"),
            count_if(col("value").isNull()).alias("n_null"),
            F.sum("gap").alias("n_missing"),
            F.max("gap").alias("longest_gap"),
        )
    )


def fill_missing_months(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `(keys, date, value)` for every month in each series' date range, with null values for missing months."""
    n_missing = coalesce(
        calendar_months_between("date", lead("date").over(date_ordered_window(keys)))
        - 1,
        lit(0),
    )
    return (
        series.withColumn("n_absent", n_missing)
        .withColumn("ahead", explode(sequence(lit(0), "n_absent")))
        .select(
            *keys,
            add_months("date", "ahead").alias("date"),
            when(col("ahead") == 0, col("value")).alias("value"),
        )
    )


def interpolate(column: str, keys: Sequence[str]) -> Column:
    """Fill nulls in the column by linear interpolation between the nearest non-null values on either side."""
    point = when(col(column).isNotNull(), struct("date", col(column).alias("level")))
    before, after = (
        last(point, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(order))
        for order in (asc("date"), desc("date"))
    )
    fraction = try_divide(
        calendar_months_between(before["date"], "date"),
        calendar_months_between(before["date"], after["date"]),
    )
    return coalesce(
        column, before["level"] + fraction * (after["level"] - before["level"])
    )


def build_month_spine(spark: SparkSession, span: MonthSpan) -> DataFrame:
    """Return one `date` row per month of the span, for reports that must include months with no activity."""
    return spark.range(1, numPartitions=1).select(
        explode(month_sequence(span)).alias("date")
    )
