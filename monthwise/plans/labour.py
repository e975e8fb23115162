"""Compare survey and register unemployment, and use the register as a leading indicator for the survey."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_intercept,
    regr_slope,
    when,
    year,
)

from monthwise.indicators import compute_unemployment_rates
from monthwise.plans.publish import IndicatorInputs
from monthwise.registry import job
from monthwise.sources.inputs import Source
from monthwise.sources.unemployed import extract_registered_unemployed
from monthwise.window import DEFAULT_AS_OF, ReportingWindow


@job
def unemployment_source_gap(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean survey and register rates and their absolute gap per area and year, over months with both."""
    inputs = IndicatorInputs(spark, source, ReportingWindow(as_of))
    gap = F.abs(col("survey_rate") - col("register_rate"))
    return (
        compute_unemployment_rates(
            inputs.feed("survey"), inputs.register_counts(), inputs.window
        )
        .filter(gap.isNotNull())
        .groupBy("area_id", year("date").alias("year"))
        .agg(
            count("*").alias("n_months"),
            avg("survey_rate").alias("survey_rate"),
            avg("register_rate").alias("register_rate"),
            avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )
    )


@job
def unemployment_nowcast(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    min_pairs: int = 24
) -> DataFrame:
    """Estimate the survey unemployment count for the latest months, which so far have only a register count.

    Fits a least-squares linear regression per area on the months that have both values.
    """
    inputs = IndicatorInputs(spark, source, ReportingWindow(as_of))
    surveyed = (
        inputs.feed("survey")
        .filter(col("measure") == "unemployed")
        .select("area_id", "date", "value")
    )
    registered = extract_registered_unemployed(
        inputs.table("link_pages"), inputs.table("workbooks")
    )
    is_surveyed = col("value").isNotNull()
    paired_count = when(is_surveyed, col("n_registered"))
    area_aggregates = {
        "n_pairs": count(paired_count),
        "least_count": F.min(paired_count),
        "greatest_count": F.max(paired_count),
        "slope": regr_slope("value", "n_registered"),
        "intercept": regr_intercept("value", "n_registered"),
        "last_surveyed": F.max(when(is_surveyed, col("date"))),
    }
    return (
        surveyed.join(registered, ["area_id", "date"], "full")
        .withColumns(
            {
                name: agg.over(Window.partitionBy("area_id"))
                for name, agg in area_aggregates.items()
            }
        )
        .filter(
            (col("n_pairs") >= min_pairs) & (col("least_count") < col("greatest_count"))
        )
        .filter(
            (col("date") > col("last_surveyed"))
            & (col("date") <= as_of)
            & col("n_registered").isNotNull()
        )
        .withColumn("predicted", col("intercept") + col("slope") * col("n_registered"))
        .select("area_id", "date", "n_pairs", "n_registered", "predicted")
    )
