"""Policy rate reports for all countries: rate changes, daily-to-monthly reconciliation and unmapped countries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, trunc, when

from monthwise.operators.series import lag_rows
from monthwise.registry import job
from monthwise.sources.inputs import Source, load
from monthwise.sources.rates import (
    percent_to_fraction,
    filter_monthly_rates,
    rate_observations,
)
from monthwise.window import DEFAULT_AS_OF, ReportingWindow


def _load_observations(spark: SparkSession, source: Source) -> DataFrame:
    return rate_observations(
        load(spark, source, "rate_archives"), load(spark, source, "dataset_catalog")
    )


@job
def policy_rate_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the days on which a country's rate differs from the previous observed day, using each day's maximum."""
    daily_rates = (
        _load_observations(spark, source)
        .filter(col("day").isNotNull())
        .groupBy("country", col("day").alias("date"))
        .agg(F.max("obs_value").alias("new"))
    )
    lag_columns = {
        "previous_date": lag_rows("date", ["country"], 1),
        "old": lag_rows("new", ["country"], 1),
    }
    return (
        daily_rates.withColumns(lag_columns)
        .filter(col("old") != col("new"))
        .withColumns(
            {
                "old_rate": percent_to_fraction("old"),
                "new_rate": percent_to_fraction("new"),
            }
        )
        .drop("old", "new")
    )


@job
def policy_rate_month_end(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each month's last daily rate with the published monthly rate, flagging matches in `agrees`."""
    is_daily = col("day").isNotNull()
    return (
        _load_observations(spark, source)
        .groupBy("country", coalesce("month", trunc("day", "month")).alias("date"))
        .agg(
            F.max(when(is_daily, struct("day", "obs_value"))).alias("month_end"),
            F.max(when(~is_daily, col("obs_value"))).alias("published"),
        )
        .filter(col("month_end").isNotNull())
        .select(
            "country",
            "date",
            col("month_end.day").alias("last_day"),
            percent_to_fraction("month_end.obs_value").alias("month_end_rate"),
            percent_to_fraction("published").alias("published_rate"),
            (col("month_end.obs_value") == col("published")).alias("agrees"),
        )
    )


@job
def untranslated_countries(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find countries whose monthly rates cannot be published because they have no localised name."""
    country_names = load(spark, source, "country_names").withColumn(
        "is_listed", lit(True)
    )
    return (
        filter_monthly_rates(_load_observations(spark, source))
        .filter(col("date") >= ReportingWindow(as_of).start)
        .groupBy("country")
        .agg(
            count("*").alias("n_observations"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .join(country_names, "country", "left")
        .filter(col("local_name").isNull())
        .withColumn(
            "reason", when(col("is_listed"), "null_name").otherwise("not_listed")
        )
        .select("country", "reason", "n_observations", "first_date", "last_date")
    )
