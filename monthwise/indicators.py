"""Definitions of the twelve published indicators as DataFrame transformations.

`series` is the long-format table of feed values from `sources.feeds.parse_feed_series`, and `presence` holds the packed
member months from `sources.members.build_member_presence`. The order of steps matters: twelve-month changes and
seasonal fits use the full history, whereas an index is rebased to the first month in the reporting window.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_format,
    get,
    lit,
    try_divide,
    when,
)

from monthwise.functions.dates import calendar_months_between, parse_period_code
from monthwise.functions.labels import (
    DOMESTIC,
    FOREIGN,
    HOME_COUNTRY,
    citizenship,
    sex_group,
)
from monthwise.functions.numbers import relative_change, share_of_total
from monthwise.operators.columns import pivot_measures, with_published_names
from monthwise.operators.presence import merge_months, unpack_months
from monthwise.operators.reporting_lag import with_lag_factor
from monthwise.operators.seasonal import decompose
from monthwise.operators.series import rebase, lag_rows, deduplicate_observations
from monthwise.operators.skew import fits_in_broadcast
from monthwise.sources.rates import percent_to_fraction, filter_monthly_rates
from monthwise.window import MonthSpan, ReportingWindow

# Published series names, keyed by measure.
PRICE_NAMES = {"cpi": "Verðbólga", "cpi_ex_housing": "Verðbólga án húsnæðis"}
WAGE_NAMES = {
    "private_sector": "Almennur vinnumarkaður",
    "public_sector": "Opinberir starfsmenn",
    "median_wage": "Félagsfólk",
}
PURCHASING_POWER_NAMES = {"trend_value": "Kaupmáttarvísitala"}
SLACK_NAMES = {"slack": "Slaki á vinnumarkaði"}
TRAVELLER_NAMES = {"n_domestic": "Íslendingar", "n_foreign": "Útlendingar"}
STAY_NAMES = {"stays": "Gistinætur"}
UNEMPLOYMENT_NAMES = {"survey_rate": "Hagstofa", "register_rate": "Vinnumálastofnun"}

# Local names of the countries whose policy rates are published.
RATE_COUNTRIES = ("Ísland", "Noregur", "Danmörk", "Svíþjóð", "Finnland", "Bandaríkin")


def _select_published_measures(
    series: DataFrame,
    names: Mapping[str, str],
    window: ReportingWindow,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Select the measures in `names` as `(area_id, date, name, value)`, from the start of the window onwards."""
    in_window = series.filter(col("date") >= window.start)
    return with_published_names(in_window, names).select(
        "area_id", "date", "name", "value", *carried
    )


def _rebase_to_index(published: DataFrame) -> DataFrame:
    indexed = rebase(published, ["area_id", "name"])
    return indexed.select("area_id", "date", "name", col("index_value").alias("value"))


def _count_members(presence: DataFrame, span: MonthSpan, segment_col: str) -> DataFrame:
    member_months = unpack_months(presence).filter(
        col("date").between(span.first, span.last)
    )
    return member_months.groupBy("date", segment_col).agg(count("*").alias("n_members"))


def _count_members_by_attribute(
    presence: DataFrame, members: DataFrame, span: MonthSpan, name: str, value: Column
) -> DataFrame:
    """Count distinct members by month and one register attribute, which is null for members not in the register."""
    labelled = presence.join(
        members.select("member_id", value.alias(name)), "member_id", "left"
    )
    return _count_members(merge_months(labelled, ["member_id", name]), span, name)


def inflation(
    series: DataFrame, window: ReportingWindow, carried: Sequence[str] = ()
) -> DataFrame:
    """Compute each price index's fractional change over a twelve-row lag, passing through any `carried` columns."""
    changes = series.withColumn(
        "value", relative_change("value", lag_rows("value", ["area_id", "measure"]))
    )
    return _select_published_measures(changes, PRICE_NAMES, window, carried)


def wage_index(
    series: DataFrame, median_wages: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return both sectors' wage indices and the members' seasonally adjusted median wage, each rebased to 100."""
    adjusted = decompose(
        deduplicate_observations(median_wages, ["area_id"], "median_wage"),
        ["area_id"],
        base_from=window.start,
    )
    member_index = adjusted.withColumns(
        {"measure": lit("median_wage"), "value": try_divide("seasadj", "base") * 100}
    )
    sector_indices = _rebase_to_index(
        _select_published_measures(series, WAGE_NAMES, window)
    )
    return sector_indices.unionByName(
        _select_published_measures(member_index, WAGE_NAMES, window)
    ).filter(col("value").isNotNull())


def purchasing_power(
    purchasing_trends: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return the stored purchasing-power trend, rebased to 100."""
    trend = deduplicate_observations(
        purchasing_trends, ["area_id"], "trend_value"
    ).withColumn("measure", lit("trend_value"))
    return _rebase_to_index(
        _select_published_measures(trend, PURCHASING_POWER_NAMES, window)
    )


def labour_slack(series: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return labour market slack (unmet need for employment), in percent as published."""
    return _select_published_measures(series, SLACK_NAMES, window)


def working_hours(series: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return average weekly `hours`. The feed's number format parses `38.5` as 385, so values are divided by 10."""
    hours_x10 = series.filter(
        (col("measure") == "hours_x10") & (col("date") >= window.start)
    )
    return hours_x10.select("area_id", "date", (col("value") / 10).alias("hours"))


def compute_employment_shares(
    counts_by_sex: DataFrame,
    lag_factors: DataFrame,
    employment: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Compute `market_share` from `n_members` aggregated by `date` and the register's raw `sex` value."""
    adjusted_counts = with_lag_factor(counts_by_sex, lag_factors, window).select(
        "date",
        sex_group(col("sex")).alias("sex"),
        (col("n_members") * col("factor")).alias("n_members"),
    )
    private_employment = employment.select(
        parse_period_code(col("period_code")).alias("employed_in"),
        col("sex").alias("employed_sex"),
        (col("total_employed") - col("public_employed")).alias("private_sector"),
    )
    join_condition = (col("date") == col("employed_in")) & col("sex").eqNullSafe(
        col("employed_sex")
    )
    return adjusted_counts.join(private_employment, join_condition, "left").select(
        "date",
        "sex",
        "n_members",
        "private_sector",
        try_divide("n_members", "private_sector").alias("ratio"),
    )


def market_share(
    presence: DataFrame,
    members: DataFrame,
    lag_factors: DataFrame,
    employment: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Compute the `ratio` of members, adjusted for reporting lag, to private-sector employment by month and sex.

    Members are grouped by the register's raw sex value before relabelling, so a month has one row per raw value
    and several rows can share the same label.
    """
    counts_by_sex = _count_members_by_attribute(
        presence, members, window.mature, "sex", col("sex")
    )
    return compute_employment_shares(counts_by_sex, lag_factors, employment, window)


def compute_citizenship_shares(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot `n_members` by `citizenship` into `(keys, n_foreign, n_domestic, ratio)`. A missing group is null, not zero."""
    foreign, domestic = (
        F.sum(when(col("citizenship") == label, col("n_members")))
        for label in (FOREIGN, DOMESTIC)
    )
    return (
        counts.filter(col("citizenship").isNotNull())
        .groupBy(*keys)
        .agg(
            foreign.alias("n_foreign"),
            domestic.alias("n_domestic"),
            share_of_total(foreign, domestic).alias("ratio"),
        )
    )


def compute_monthly_citizenship_shares(counts: DataFrame) -> DataFrame:
    """Compute `foreign_share` from `n_members` aggregated by `date` and `citizenship`."""
    return compute_citizenship_shares(counts, ["date"]).select(
        date_format("date", "yyyyMM").alias("period"), "*"
    )


def foreign_share(
    presence: DataFrame,
    members: DataFrame,
    span: MonthSpan,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Compute the monthly `ratio` of foreign citizens among members of known citizenship."""
    counts = _count_members_by_attribute(
        presence,
        members,
        span,
        "citizenship",
        citizenship(col("country"), home_country),
    )
    return compute_monthly_citizenship_shares(counts)


def age_structure(presence: DataFrame, span: MonthSpan) -> DataFrame:
    """Count distinct members by month and age band. A member reported with two ages can be counted in two bands."""
    return _count_members(presence, span, "age_band")


def traveller_counts(series: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return domestic and foreign traveller counts."""
    return _select_published_measures(series, TRAVELLER_NAMES, window)


def overnight_stays(series: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return overnight stays, excluding months with no published value yet."""
    return _select_published_measures(series, STAY_NAMES, window).filter(
        col("value").isNotNull()
    )


def compute_unemployment_rates(
    series: DataFrame, registered: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute `(area_id, date, survey_rate, register_rate)` for each surveyed month.

    Both rates use the survey population as the denominator. `registered` has one row per area, with an array of
    monthly `counts` starting at `first_month`.
    """
    survey = pivot_measures(
        series.filter(col("date") >= window.start),
        ["area_id", "date"],
        ["population", "unemployed"],
    )
    return survey.join(registered, "area_id", "left").select(
        "area_id",
        "date",
        try_divide("unemployed", "population").alias("survey_rate"),
        try_divide(
            get("counts", calendar_months_between("first_month", "date")), "population"
        ).alias("register_rate"),
    )


def unemployment(
    series: DataFrame, registered: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return the statistics office's and the labour office's unemployment rates as two series, preserving nulls."""
    rates = compute_unemployment_rates(series, registered, window)
    unpivoted = rates.unpivot(
        ["area_id", "date"], list(UNEMPLOYMENT_NAMES), "measure", "value"
    )
    return _select_published_measures(unpivoted, UNEMPLOYMENT_NAMES, window)


def policy_rates(
    observations: DataFrame,
    country_names: DataFrame,
    window: ReportingWindow,
    countries: Collection[str] = RATE_COUNTRIES,
) -> DataFrame:
    """Return the monthly `policy_rate` for the given countries, one row per observation."""
    country_lookup = country_names.filter(col("local_name").isin(*countries))
    return (
        filter_monthly_rates(observations)
        .filter(col("date") >= window.start)
        .join(
            (
                broadcast(country_lookup)
                if fits_in_broadcast(country_lookup)
                else country_lookup
            ),
            "country",
        )
        .select(
            "date",
            "country",
            percent_to_fraction("obs_value").alias("policy_rate"),
            "local_name",
        )
    )
