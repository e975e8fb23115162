"""Definitions of the twelve indicators and their inputs, with a standalone job to save each indicator's table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthwise import indicators
from monthwise.operators.presence import pack_months
from monthwise.registry import job
from monthwise.settings import Settings
from monthwise.sources.feeds import parse_feed_series
from monthwise.sources.inputs import Source, load
from monthwise.sources.members import get_active_records
from monthwise.sources.rates import rate_observations
from monthwise.sources.unemployed import linked_workbooks, usable_workbooks
from monthwise.sources.workbooks import SheetRange
from monthwise.storage.tables import save_table
from monthwise.window import DEFAULT_AS_OF, ReportingWindow


class IndicatorInputs:
    """Provides the input DataFrames for indicators. Each call reads only the requested feed or columns."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        window: ReportingWindow,
        settings: Settings = Settings(),
    ):
        self.spark = spark
        self.source = source
        self.window = window
        self.settings = settings

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.source, name)

    def feed(self, name: str) -> DataFrame:
        return parse_feed_series(self.table("feed_files"), [name])

    def presence(self, by: Sequence[str] = ()) -> DataFrame:
        records = self.table("member_months")
        settings = self.settings
        active_records = get_active_records(
            records, self.window.mature, settings.statuses, settings.age_bounds
        )
        return pack_months(active_records, ["member_id", *by])

    def register_counts(self) -> DataFrame:
        """Return each area's registered unemployment as a `counts` array starting at `first_month`."""
        sheet_range = SheetRange.of(self.settings.sheet, self.settings.cells)
        resolve_workbooks = (
            usable_workbooks if self.settings.link_fallback else linked_workbooks
        )
        area_workbooks = resolve_workbooks(
            self.table("link_pages"), self.table("workbooks"), sheet_range
        )
        return area_workbooks.select(
            "area_id", "counts", lit(self.settings.first_month).alias("first_month")
        )

    def rate_observations(self) -> DataFrame:
        return rate_observations(
            self.table("rate_archives"),
            self.table("dataset_catalog"),
            self.settings.dataset_id,
        )


@dataclass(frozen=True)
class Indicator:
    """An indicator's compute function, its main value column, and whether its output is sorted by date."""

    compute: Callable[[IndicatorInputs], DataFrame]
    figure: str = "value"
    sorted_by_date: bool = False

    def rows_to_save(self, inputs: IndicatorInputs) -> DataFrame:
        df = self.compute(inputs)
        return df.sortWithinPartitions("date") if self.sorted_by_date else df


def _market_share(inputs: IndicatorInputs) -> DataFrame:
    tables = [inputs.table(name) for name in ("members", "lag_factors", "employment")]
    return indicators.market_share(inputs.presence(), *tables, inputs.window)


def _foreign_share(inputs: IndicatorInputs) -> DataFrame:
    members = inputs.table("members")
    home_country = inputs.settings.home_country
    return indicators.foreign_share(
        inputs.presence(), members, inputs.window.mature, home_country
    )


INDICATORS = {
    "inflation": Indicator(
        lambda inputs: indicators.inflation(inputs.feed("prices"), inputs.window)
    ),
    "wage_index": Indicator(
        lambda inputs: indicators.wage_index(
            inputs.feed("wages"), inputs.table("median_wages"), inputs.window
        )
    ),
    "purchasing_power": Indicator(
        lambda inputs: indicators.purchasing_power(
            inputs.table("purchasing_trends"), inputs.window
        )
    ),
    "labour_slack": Indicator(
        lambda inputs: indicators.labour_slack(inputs.feed("slack"), inputs.window)
    ),
    "working_hours": Indicator(
        lambda inputs: indicators.working_hours(inputs.feed("hours"), inputs.window),
        figure="hours",
    ),
    "market_share": Indicator(_market_share, figure="ratio", sorted_by_date=True),
    "foreign_share": Indicator(_foreign_share, figure="ratio", sorted_by_date=True),
    "age_structure": Indicator(
        lambda inputs: indicators.age_structure(
            inputs.presence(by=["age_band"]), inputs.window.mature
        ),
        figure="n_members",
        sorted_by_date=True,
    ),
    "traveller_counts": Indicator(
        lambda inputs: indicators.traveller_counts(
            inputs.feed("travellers"), inputs.window
        )
    ),
    "overnight_stays": Indicator(
        lambda inputs: indicators.overnight_stays(inputs.feed("stays"), inputs.window)
    ),
    "unemployment": Indicator(
        lambda inputs: indicators.unemployment(
            inputs.feed("survey"), inputs.register_counts(), inputs.window
        )
    ),
    "policy_rates": Indicator(
        lambda inputs: indicators.policy_rates(
            inputs.rate_observations(),
            inputs.table("country_names"),
            inputs.window,
            inputs.settings.countries,
        ),
        figure="policy_rate",
    ),
}


def save_indicator(
    name: str, spark: SparkSession, source: Source, as_of: date, output_dir: str | None
) -> DataFrame:
    """Compute an indicator, overwrite the table of the same name, and read it back."""
    indicator = INDICATORS[name]
    saved = save_table(
        indicator.rows_to_save(IndicatorInputs(spark, source, ReportingWindow(as_of))),
        output_dir,
        name,
    )
    return saved.orderBy("date") if indicator.sorted_by_date else saved


@job
def inflation(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save the year-over-year change in each area's price index, with and without housing."""
    return save_indicator("inflation", spark, source, as_of, output_dir)


@job
def wage_index(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save private and public wage indices and members' seasonally adjusted median wage, each rebased to 100."""
    return save_indicator("wage_index", spark, source, as_of, output_dir)


@job
def purchasing_power(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save each area's purchasing-power trend, rebased to 100 at its first month in the reporting window."""
    return save_indicator("purchasing_power", spark, source, as_of, output_dir)


@job
def labour_slack(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save each area's published labour slack within the reporting window."""
    return save_indicator("labour_slack", spark, source, as_of, output_dir)


@job
def working_hours(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save average weekly working hours for both sexes combined, per area and month."""
    return save_indicator("working_hours", spark, source, as_of, output_dir)


@job
def market_share(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save membership, corrected for late reporting, as a share of private-sector employment by month and sex."""
    return save_indicator("market_share", spark, source, as_of, output_dir)


@job
def foreign_share(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save the monthly share of active members with foreign citizenship."""
    return save_indicator("foreign_share", spark, source, as_of, output_dir)


@job
def age_structure(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save monthly active member counts for each of the five age bands."""
    return save_indicator("age_structure", spark, source, as_of, output_dir)


@job
def traveller_counts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save domestic and foreign traveller counts per area and month."""
    return save_indicator("traveller_counts", spark, source, as_of, output_dir)


@job
def overnight_stays(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save overnight stays per area and month."""
    return save_indicator("overnight_stays", spark, source, as_of, output_dir)


@job
def unemployment(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save surveyed and registered unemployment rates per area and month."""
    return save_indicator("unemployment", spark, source, as_of, output_dir)


@job
def policy_rates(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Save monthly policy rates for the Nordic countries and the United States, using localised country names."""
    return save_indicator("policy_rates", spark, source, as_of, output_dir)
