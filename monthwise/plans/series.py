"""Jobs across all monthly series: coverage, year-over-year changes, rebased indices and a wide panel table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from monthwise.functions.dates import calendar_months_between
from monthwise.functions.numbers import relative_change
from monthwise.operators.columns import pivot_measures
from monthwise.operators.correlation import compute_lagged_correlations
from monthwise.operators.seasonal import decompose
from monthwise.operators.series import (
    coverage,
    lag_months,
    rebase,
    lag_rows,
    deduplicate_observations,
)
from monthwise.operators.skew import spread_further, estimate_num_partitions
from monthwise.registry import job
from monthwise.sources.feeds import MEASURES, SERIES_KEYS, TextSizes, parse_feed_series
from monthwise.sources.inputs import Source, load
from monthwise.storage.tables import save_table
from monthwise.window import DEFAULT_AS_OF, ReportingWindow

# Maps measure to source table for the series read from the database rather than from feeds.
STORED_SERIES = {"median_wage": "median_wages", "trend_value": "purchasing_trends"}
# Variation below this threshold is floating-point noise, e.g. in the changes of a series with constant growth.
_ROUNDING_TOLERANCE = 1e-12


def load_stored_series(spark: SparkSession, source: Source) -> DataFrame:
    """Load and deduplicate the stored series as `(area_id, measure, date, value)`."""
    wages, trends = (
        deduplicate_observations(
            load(spark, source, table), ["area_id"], measure
        ).withColumn("measure", lit(measure))
        for measure, table in STORED_SERIES.items()
    )
    return wages.unionByName(trends)


@job
def series_coverage(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report gaps, nulls and staleness per series, as a check before computing lags, indices or seasonal fits."""
    feed_coverage = coverage(
        parse_feed_series(load(spark, source, "feed_files")), SERIES_KEYS
    )
    all_coverage = feed_coverage.unionByName(
        coverage(load_stored_series(spark, source), SERIES_KEYS)
    )
    return all_coverage.withColumn(
        "months_behind", calendar_months_between("last_date", lit(as_of))
    )


@job
def yoy_change(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each feed series' change over 12 rows and over 12 calendar months. These differ if months are missing."""
    return (
        parse_feed_series(load(spark, source, "feed_files"))
        .select(
            *SERIES_KEYS,
            "date",
            "value",
            lag_rows("date", SERIES_KEYS).alias("lag_date"),
            lag_rows("value", SERIES_KEYS).alias("lag_value"),
            relative_change("value", lag_rows("value", SERIES_KEYS)).alias(
                "row_change"
            ),
            relative_change("value", lag_months("value", SERIES_KEYS)).alias(
                "calendar_change"
            ),
        )
        .filter(col("date") >= ReportingWindow(as_of).start)
    )


@job
def series_lead_lag(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    max_lag: int = 12,
    min_pairs: int = 24
) -> DataFrame:
    """Compute the mean lead-lag correlation between the year-over-year changes of feed series at each lag.

    An area is included if both changes are present for at least `min_pairs` months and neither is constant.
    Areas are weighted equally.
    """
    changes = yoy_change(spark, source, as_of=as_of).withColumn(
        "value", col("calendar_change")
    )
    area_correlations = compute_lagged_correlations(
        changes, ["area_id"], MEASURES, max_lag, _ROUNDING_TOLERANCE
    )
    return (
        area_correlations.filter(
            (col("n_pairs") >= min_pairs) & col("correlation").isNotNull()
        )
        .groupBy("leader", "follower", "lag_months")
        .agg(
            count("*").alias("n_areas"),
            F.sum("n_pairs").alias("n_pairs"),
            avg("correlation").alias("mean_correlation"),
        )
    )


@job
def rebase_index(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rebase each feed series to 100 at its first month in the reporting window."""
    series = parse_feed_series(load(spark, source, "feed_files")).filter(
        col("date") >= ReportingWindow(as_of).start
    )
    return rebase(series, SERIES_KEYS).select(
        *SERIES_KEYS, "date", "base_date", "base_value", "index_value"
    )


@job
def area_month_panel(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Pivot all feed and stored series into a wide table with one row per area and month, and save it."""
    files, *stored_tables = (
        load(spark, source, table) for table in ("feed_files", *STORED_SERIES.values())
    )
    series = (
        parse_feed_series(files)
        .drop("file_id")
        .unionByName(load_stored_series(spark, source))
    )
    num_partitions = max(
        TextSizes.of(files).n_tasks, estimate_num_partitions(*stored_tables)
    )
    panel = pivot_measures(
        spread_further(series, num_partitions, "area_id"),
        ["area_id", "date"],
        [*MEASURES, *STORED_SERIES],
    )
    return save_table(panel, output_dir, "area_month_panel")


@job
def feed_seasonal_adjust(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Seasonally adjust traveller, overnight stay and unemployment counts, fitting on each series' full history."""
    series = parse_feed_series(
        load(spark, source, "feed_files"), ["travellers", "stays", "survey"]
    )
    return (
        decompose(series.filter(col("measure") != "population"), SERIES_KEYS)
        .filter(col("date") >= ReportingWindow(as_of).start)
        .select(
            *SERIES_KEYS, "date", col("value").alias("observed"), "trend", "seasadj"
        )
    )
