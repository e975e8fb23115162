"""Data quality checks for unparseable values and for rows that the indicators silently drop, merge or relabel.

Each job reports the distinct cases and their extent, so that source data can be fixed before it distorts results.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    to_date,
    when,
)

from monthwise.functions import delimited
from monthwise.functions.dates import days_since
from monthwise.functions.labels import citizenship, sex_group
from monthwise.functions.links import to_absolute_url
from monthwise.indicators import RATE_COUNTRIES
from monthwise.operators.presence import unpack_months
from monthwise.operators.skew import salted_left_join
from monthwise.registry import job
from monthwise.sources.feeds import (
    DOWNLOAD_ORDER,
    get_latest_valid_files,
    file_observations,
    is_sound,
    feed_layout_column,
)
from monthwise.sources.inputs import Source, load
from monthwise.sources.members import (
    get_active_records,
    build_member_presence,
    with_register,
)
from monthwise.sources.pages import WORKBOOK_SUFFIX, page_links
from monthwise.sources.rates import (
    percent_to_fraction,
    filter_monthly_rates,
    rate_observations,
)
from monthwise.window import DEFAULT_AS_OF, ReportingWindow


@job
def feed_header_wordings(spark: SparkSession, source: Source) -> DataFrame:
    """List the header names seen for each positionally mapped field, to detect reordered columns."""
    header = delimited.parse_header_names(col("csv_text"))
    return (
        load(spark, source, "feed_files")
        .filter(is_sound())
        .select("feed", "fetched_at", posexplode(header).alias("offset", "wording"))
        .groupBy(
            "feed",
            get(feed_layout_column()["names"], "offset").alias("field"),
            "wording",
        )
        .agg(
            count("*").alias("n_files"), F.max(to_date("fetched_at")).alias("last_seen")
        )
    )


@job
def non_numeric_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw feed values that parse to null, to distinguish placeholders from a new number format."""
    return (
        file_observations(
            get_latest_valid_files(load(spark, source, "feed_files")),
            figures=("value", "cell"),
        )
        .filter(col("value").isNull())
        .groupBy("measure", "cell")
        .agg(count("*").alias("n_cells"), count_distinct("area_id").alias("n_areas"))
    )


@job
def feed_freshness(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the latest valid file per area and feed, its age in days, and whether a newer download was rejected."""
    sort_key = struct(*DOWNLOAD_ORDER)
    latest_valid = F.max(when(col("is_sound"), sort_key))
    return (
        load(spark, source, "feed_files")
        .select("area_id", "feed", *DOWNLOAD_ORDER, is_sound().alias("is_sound"))
        .groupBy("area_id", "feed")
        .agg(
            count("*").alias("n_downloads"),
            count_if(~col("is_sound")).alias("n_rejected"),
            latest_valid["file_id"].alias("file_id"),
            days_since(to_date(latest_valid["fetched_at"]), as_of).alias("age_days"),
            (~max_by("is_sound", sort_key)).alias("newest_rejected"),
        )
    )


@job
def workbook_link_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """List each page's workbook links and whether they were downloaded (`landed`), to find broken first links."""
    links = (
        page_links(load(spark, source, "link_pages"))
        .filter(col("href").endswith(WORKBOOK_SUFFIX))
        .select("area_id", "pos", to_absolute_url(col("href"), col("url")).alias("url"))
    )
    downloaded = load(spark, source, "workbooks").select(
        "url", lit(True).alias("landed")
    )
    return (
        salted_left_join(links, downloaded, "url", salt_by="area_id")
        .select(*links.columns, "landed")
        .fillna(False)
    )


@job
def conflicting_policy_rates(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    countries: Sequence[str] = RATE_COUNTRIES
) -> DataFrame:
    """Find country-months with conflicting rates in the archives, and flag those that a run would publish."""
    observations = rate_observations(
        load(spark, source, "rate_archives"), load(spark, source, "dataset_catalog")
    )
    rate = percent_to_fraction("obs_value")
    is_published = col("local_name").isin(*countries) & (
        col("date") >= ReportingWindow(as_of).start
    )
    return (
        filter_monthly_rates(observations)
        .groupBy("country", "date")
        .agg(
            count("*").alias("n_observations"),
            F.min(rate).alias("lowest_rate"),
            F.max(rate).alias("highest_rate"),
        )
        .filter(col("lowest_rate") < col("highest_rate"))
        .join(load(spark, source, "country_names"), "country", "left")
        .withColumn("is_published", coalesce(is_published, lit(False)))
        .drop("local_name")
    )


@job
def register_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """List the register's distinct sex and country values with their mapped categories, to detect misspellings."""
    classifiers = {"sex": sex_group, "country": citizenship}
    attributes = [
        struct(
            lit(name).alias("attribute"),
            col(name).alias("wording"),
            classify(col(name)).alias("counted_as"),
        )
        for name, classify in classifiers.items()
    ]
    return (
        load(spark, source, "members")
        .select(inline(array(*attributes)))
        .groupBy("attribute", "wording", "counted_as")
        .agg(count("*").alias("n_members"))
    )


@job
def unregistered_members(spark: SparkSession, source: Source) -> DataFrame:
    """Find active members missing from the register, whose sex and citizenship are therefore unknown."""
    presence = build_member_presence(load(spark, source, "member_months"))
    return (
        unpack_months(presence)
        .groupBy("member_id")
        .agg(
            count("*").alias("n_months"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .transform(with_register, load(spark, source, "members"))
        .filter(~col("registered"))
        .select("member_id", "n_months", "first_date", "last_date")
    )


@job
def reported_ages(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count records and members per age and age band, to show how much null and implausible ages inflate each band."""
    return (
        get_active_records(
            load(spark, source, "member_months"), ReportingWindow(as_of).mature
        )
        .groupBy("age", "age_band")
        .agg(
            count("*").alias("n_records"),
            count_distinct("member_id").alias("n_members"),
        )
    )


@job
def publication_calendar(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List each month that has active members, with its age in days and its publication status on `as_of`."""
    window = ReportingWindow(as_of)
    month = col("date")
    status = (
        when(month < window.start, "expired")
        .when(month <= window.mature.last, "published")
        .when(month <= window.current_month, "held_back")
        .otherwise("future")
    )
    return (
        unpack_months(build_member_presence(load(spark, source, "member_months")))
        .groupBy("date")
        .agg(
            count("*").alias("n_members"),
            days_since(month, as_of).alias("age_days"),
            status.alias("status"),
        )
    )
