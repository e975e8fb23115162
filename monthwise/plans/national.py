"""Headline indicators aggregated across all areas."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from monthwise.operators.skew import spread_further, estimate_num_partitions
from monthwise.plans.bundle import SharedInputs
from monthwise.plans.publish import INDICATORS
from monthwise.registry import job
from monthwise.sources.inputs import Source
from monthwise.window import DEFAULT_AS_OF, ReportingWindow

AVERAGED_INDICATORS = ("inflation", "labour_slack", "working_hours", "unemployment")
SUMMED_INDICATORS = ("traveller_counts", "overnight_stays")
# Published name of the only working-hours series.
HOURS_SERIES_NAME = "Vinnustundir"


def _compute_area_figures(inputs: SharedInputs, name: str) -> DataFrame:
    df = INDICATORS[name].compute(inputs)
    series = col("name") if "name" in df.columns else lit(HOURS_SERIES_NAME)
    columns = "area_id", "date", lit(name), series, INDICATORS[name].figure
    return (
        df.select(*columns)
        .toDF("area_id", "date", "indicator", "series", "figure")
        .dropna(subset="figure")
    )


@job
def all_area_indicators(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate monthly indicators across areas: population-weighted rates, summed counts and population coverage.

    An area's weight is its surveyed population for the same month, if positive. Areas without a weight are included
    in sums but excluded from means. Missing data is not forward-filled or extrapolated; `coverage` reports the share
    of the population represented.
    """
    inputs = SharedInputs(
        spark,
        source,
        ReportingWindow(as_of),
        names=("feed_files", "link_pages", "workbooks"),
    )
    is_weight = (
        (col("measure") == "population")
        & (col("value") > 0)
        & (col("date") >= inputs.window.start)
    )
    weights = (
        inputs.feed("survey")
        .filter(is_weight)
        .select("area_id", "date", col("value").alias("weight"))
    )
    figures = reduce(
        DataFrame.union,
        (
            _compute_area_figures(inputs, name)
            for name in AVERAGED_INDICATORS + SUMMED_INDICATORS
        ),
    )
    num_partitions = estimate_num_partitions(
        inputs.all_feeds().filter(col("date") >= inputs.window.start)
    )
    area_figures, area_weights = (
        spread_further(df, num_partitions, "area_id", "date")
        for df in (figures, weights)
    )

    is_summed = col("indicator").isin(*SUMMED_INDICATORS)
    figure = col("figure")
    weight = col("weight")
    contributions = area_figures.join(area_weights, ["area_id", "date"], "left").filter(
        is_summed | weight.isNotNull()
    )
    weighted_mean = try_divide(F.sum(figure * weight), F.sum(weight))
    value = when(is_summed | (count("*") == 1), F.sum(figure)).otherwise(weighted_mean)
    # The weights are unioned in as a group with a null indicator, whose sum is the month's total population.
    total_population = F.max(when(col("indicator").isNull(), weight)).over(
        Window.partitionBy("date")
    )
    return (
        contributions.unionByName(weights, allowMissingColumns=True)
        .groupBy("indicator", "series", "date")
        .agg(
            count("*").alias("n_areas"),
            value.alias("value"),
            F.sum(weight).alias("weight"),
        )
        .withColumn(
            "coverage", try_divide(coalesce(weight, lit(0.0)), total_population)
        )
        .dropna(subset="indicator")
        .drop("weight")
    )
