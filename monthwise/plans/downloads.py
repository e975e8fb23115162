"""Monthly refresh of inputs refetched from known URLs: land the downloads, republish indicators and track changes."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead, lit, when

from monthwise.plans.bundle import bundle_figures, publish_tables, side_by_side
from monthwise.plans.publish import INDICATORS, IndicatorInputs
from monthwise.registry import job
from monthwise.settings import Settings
from monthwise.sources.inputs import Source, load
from monthwise.sources.landing import (
    Fetches,
    file_versions,
    land_documents,
    land_pages,
    page_versions,
)
from monthwise.sources.origins import DOWNLOADED_INPUTS, LOOKUP_INPUTS
from monthwise.storage.bundles import BundleStore
from monthwise.storage.folders import Folder
from monthwise.storage.scratch import resolve_output_folder
from monthwise.window import DEFAULT_AS_OF, ReportingWindow

# Inputs whose content changes at the same URL, mapped to their landing functions.
REFETCHED_INPUTS = {
    "link_pages": land_pages,
    "workbooks": land_documents,
    "rate_archives": land_documents,
}
DOWNLOAD_INDICATORS = ("unemployment", "policy_rates")


def ingest_fetch(
    source: Source, downloads: Folder, fetched_at: datetime
) -> dict[str, int]:
    """Land a source's pages, workbooks and archives in the downloads folder, and return the count for each input."""
    spark = downloads.spark
    tables = {name: load(spark, source, name) for name in REFETCHED_INPUTS}
    return side_by_side(
        spark,
        lambda name: REFETCHED_INPUTS[name](tables[name], downloads / name, fetched_at),
        tables,
    )


@job
def redownload_refresh(
    spark: SparkSession,
    source: Source,
    *,
    fetched_at: datetime,
    as_of: date = DEFAULT_AS_OF,
    fetched_by: datetime | None = None,
    skip_failed: bool = Fetches.skip_failed,
    link_fallback: bool = Settings.link_fallback,
    downloads_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Land newly fetched pages, workbooks and archives, and republish unemployment and policy rates from the latest.

    Files are added to `downloads_dir` (default: `downloads` in the output folder), which `bundle_refresh` can also
    read. The latest fetch of each is used even if it failed, regardless of landing order, so interrupted or old runs
    are safe to rerun. Both tables are published together in `download_indicators`, and their values are returned.

    To recover from a bad fetch, rerun with `skip_failed` to use the last successful download, with `link_fallback`
    to try a page's other workbooks, or with `fetched_by` to ignore everything fetched after that time.
    """
    folder = resolve_output_folder(spark, output_dir)
    downloads = Folder(spark, downloads_dir) if downloads_dir else folder / "downloads"
    base_inputs = {
        name: load(spark, source, name) for name in ("feed_files", *LOOKUP_INPUTS)
    }
    ingest_fetch(source, downloads, fetched_at)
    fetch_filter = Fetches(fetched_by, skip_failed)
    latest_downloads = {
        name: DOWNLOADED_INPUTS[name](downloads / name, fetches=fetch_filter)
        for name in REFETCHED_INPUTS
    }
    inputs = IndicatorInputs(
        spark,
        base_inputs | latest_downloads,
        ReportingWindow(as_of),
        Settings(link_fallback=link_fallback),
    )
    tables = {
        name: INDICATORS[name].rows_to_save(inputs) for name in DOWNLOAD_INDICATORS
    }
    return bundle_figures(
        publish_tables(BundleStore(folder / "download_indicators"), as_of, tables),
        tables,
    )


def _with_version_changes(versions: DataFrame, partition_key: str) -> DataFrame:
    """Compare each version with the previous successful one. One row per key and fetch bounds the window size."""
    fetch_window = Window.partitionBy(partition_key).orderBy("fetched_at", "path")
    digest = col("sha256")
    previous_digest = last("sha256", True).over(
        fetch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    change = (
        when(digest.isNull(), "failed")
        .when(previous_digest.isNull(), "new")
        .when(digest == previous_digest, "unchanged")
        .otherwise("changed")
    )
    compared = versions.withColumns(
        {"change": change, "is_current": lead("path").over(fetch_window).isNull()}
    )
    last_changed_at = F.max(
        when(col("change").isin("new", "changed"), col("fetched_at"))
    ).over(fetch_window)
    return compared.withColumn(
        "content_since", when(digest.isNotNull(), last_changed_at)
    )


@job
def download_history(spark: SparkSession, source: str) -> DataFrame:
    """List every fetch of each page, workbook and archive in a downloads folder, and whether its content changed.

    Runs publish from the rows with `is_current`. Among those, a `change` of `failed` marks data missing from the
    output, and an old `content_since` marks a stale source that still responds. Other fetches are `new`, or `changed`
    or `unchanged` relative to the previous successful fetch. Files are hashed on read to avoid shuffling their content.
    """
    downloads = Folder(spark, source)
    histories = {
        "link_pages": _with_version_changes(
            page_versions(downloads / "link_pages"), "area_id"
        )
    }
    for name in ("workbooks", "rate_archives"):
        histories[name] = _with_version_changes(file_versions(downloads / name), "url")
    tagged_histories = (
        df.select(lit(name).alias("input"), "*").drop("path")
        for name, df in histories.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_histories
    )
