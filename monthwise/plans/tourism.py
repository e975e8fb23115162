"""Yearly totals and a twelve-month forecast for travellers and overnight stays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    percentile,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from monthwise.functions.dates import calendar_months_between
from monthwise.functions.numbers import finite
from monthwise.operators.columns import pivot_measures
from monthwise.operators.series import MONTHS_PER_YEAR
from monthwise.registry import job
from monthwise.sources.feeds import SERIES_KEYS, parse_feed_series
from monthwise.sources.inputs import Source, load
from monthwise.window import DEFAULT_AS_OF, ReportingWindow, shift_months

_MEASURES = ("n_domestic", "n_foreign", "stays")
_TRAINING_YEARS = (1, 2, 3)
# By default the forecast starts one year back, so that it can be backtested against actuals.
_DEFAULT_LAST_MONTH = shift_months(
    ReportingWindow(DEFAULT_AS_OF).mature.last, -MONTHS_PER_YEAR
)


def _load_tourism_series(spark: SparkSession, source: Source) -> DataFrame:
    return parse_feed_series(load(spark, source, "feed_files"), ["travellers", "stays"])


@job
def tourism_yearly(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate travellers, stays, stays per traveller and peak month by area and year, skipping incomplete months."""
    series = _load_tourism_series(spark, source).filter(
        col("date") >= ReportingWindow(as_of).start
    )
    total_travellers = F.sum(col("n_domestic") + col("n_foreign"))
    return (
        pivot_measures(series, ["area_id", "date"], _MEASURES)
        .dropna()
        .groupBy("area_id", year("date").alias("year"))
        .agg(
            count("*").alias("n_months"),
            total_travellers.alias("travellers"),
            F.sum("stays").alias("stays"),
            try_divide(F.sum("stays"), total_travellers).alias("stays_per_traveller"),
            min_by("date", struct(-col("stays"), "date")).alias("peak_date"),
        )
    )


@job
def tourism_forecast(
    spark: SparkSession, source: Source, *, last_month: date = _DEFAULT_LAST_MONTH
) -> DataFrame:
    """Forecast the twelve months after `last_month` for each series with three complete years of history up to it.

    A series' annual growth rate is the median, across calendar months, of its growth over those years. Each year's
    value for a month is projected at that rate, and the forecast is the median of the three projections, which makes
    it robust to a single outlier month. `baseline` is the previous year's value; `actual` is null until published.
    """
    years_back = (
        floor(calendar_months_between("date", lit(last_month)) / MONTHS_PER_YEAR).cast(
            "int"
        )
        + 1
    )
    history_columns = [f"back_{years}" for years in _TRAINING_YEARS]
    by_target_month = (
        _load_tourism_series(spark, source)
        .withColumn("years_back", years_back)
        .filter(col("years_back").between(0, max(_TRAINING_YEARS)))
        .withColumn("date", add_months("date", col("years_back") * MONTHS_PER_YEAR))
        .groupBy(*SERIES_KEYS, "date")
        .agg(
            *[
                F.max(when(col("years_back") == years, col("value"))).alias(name)
                for years, name in enumerate(["actual", *history_columns])
            ]
        )
        .dropna(subset=history_columns)
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    two_year_growth = when(
        least("back_1", "back_3") > 0, try_divide("back_1", "back_3")
    )
    projections = array(
        *[col(f"back_{years}") * col("growth") ** years for years in _TRAINING_YEARS]
    )
    forecast = greatest(
        coalesce(finite(get(sort_array(projections), 1)), "back_1"), lit(0.0)
    )
    return (
        by_target_month.withColumn("n_months", count("*").over(series_window))
        .withColumn(
            "growth",
            coalesce(
                sqrt(percentile(two_year_growth, 0.5).over(series_window)), lit(1.0)
            ),
        )
        .filter(col("n_months") == MONTHS_PER_YEAR)
        .select(
            *SERIES_KEYS,
            "date",
            forecast.alias("forecast"),
            col("back_1").alias("baseline"),
            "actual",
        )
    )
