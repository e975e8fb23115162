"""Read central bank policy rates from the bulk dataset listed in the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from monthwise.functions.dates import parse_day, parse_year_month
from monthwise.functions.labels import strip_code_prefix
from monthwise.sources.archives import (
    read_archive_observations,
    filter_dataset_archives,
)

# Catalog id of the policy rate dataset.
POLICY_RATE_DATASET = "WS_CBPOL_csv_flat"


def percent_to_fraction(percent_col: str) -> Column:
    """Convert a rate from its published percentage to the fraction used in reports."""
    return col(percent_col) / 100


def rate_observations(
    archives: DataFrame, catalog: DataFrame, dataset_id: str = POLICY_RATE_DATASET
) -> DataFrame:
    """Return `(country, month, day, obs_value)`, keeping duplicates. Monthly rows set `month`, daily rows `day`."""
    period = col("time_period")
    return (
        read_archive_observations(
            filter_dataset_archives(archives, catalog, dataset_id)
        )
        .dropna(subset=["ref_area", "obs_value"])
        .select(
            strip_code_prefix(col("ref_area")).alias("country"),
            parse_year_month(period).alias("month"),
            parse_day(period).alias("day"),
            "obs_value",
        )
    )


def filter_monthly_rates(observations: DataFrame) -> DataFrame:
    """Return only the monthly observations, as `(country, date, obs_value)`."""
    return observations.filter(col("month").isNotNull()).select(
        "country", col("month").alias("date"), "obs_value"
    )
