"""Ingest web pages, workbooks and bulk archives, and audit which of them produced data."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, size, when

from monthwise.functions.dates import calendar_months_between, parse_period_code
from monthwise.operators.series import explode_monthly_array
from monthwise.operators.skew import repartition_by_keys, repartition_and_filter_files
from monthwise.registry import job
from monthwise.sources.archives import read_archive_observations, summarize_archives
from monthwise.sources.inputs import Source, load
from monthwise.sources.pages import get_first_links, page_links
from monthwise.sources.rates import POLICY_RATE_DATASET
from monthwise.sources.unemployed import (
    COUNTS_CELLS,
    FIRST_MONTH,
    COUNTS_SHEET,
    explode_monthly_counts,
    linked_workbooks,
    usable_workbooks,
)
from monthwise.sources.workbooks import SheetRange, read_range_cells, read_ranges


def _load_files(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return repartition_by_keys(load(spark, source, name), "url")


@job
def extract_links(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the target of every anchor on each page, in document order."""
    return page_links(load(spark, source, "link_pages")).drop("url")


@job
def workbook_link_choice(spark: SparkSession, source: Source) -> DataFrame:
    """Return each page's first workbook link as an absolute URL, with the page's workbook link count."""
    return get_first_links(load(spark, source, "link_pages")).filter(col("n_links") > 0)


@job
def scan_xlsx_range(
    spark: SparkSession,
    source: Source,
    *,
    sheet: int = COUNTS_SHEET,
    cells: str = COUNTS_CELLS,
) -> DataFrame:
    """Read the numeric cells in the given sheet and range of each workbook, using the range's first row as headers."""
    return read_range_cells(
        _load_files(spark, source, "workbooks"), SheetRange.of(sheet, cells)
    )


@job
def assign_month_sequence(
    spark: SparkSession,
    source: Source,
    *,
    sheet: int = COUNTS_SHEET,
    cells: str = COUNTS_CELLS,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Assign months to each workbook's values by position, and report their drift from the header dates.

    Positions are counted after blank and text cells are dropped, so each such cell shifts all later values one month
    earlier. A non-zero `drift_months` indicates this misalignment.
    """
    ranges = read_ranges(
        _load_files(spark, source, "workbooks"), SheetRange.of(sheet, cells)
    )
    dated_cells = explode_monthly_array(
        ranges.withColumn("n_cells", size("cells").cast("bigint")), "cells", first_month
    )
    return dated_cells.select(
        "url",
        "date",
        "item.value",
        "n_cells",
        parse_period_code(col("item.header")).alias("header_date"),
    ).withColumn("drift_months", calendar_months_between("header_date", "date"))


@job
def recovered_register_counts(
    spark: SparkSession,
    source: Source,
    *,
    sheet: int = COUNTS_SHEET,
    cells: str = COUNTS_CELLS,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Return monthly registered unemployment counts per area, from the first workbook on its page that has data.

    The monthly run follows only the first link, and loses the area's series if that link is dead, relative or points
    to a corrupt file. Rows with `is_fallback` are what `bundle_refresh --link-fallback` would publish instead. They
    may come from an older edition, which `url` identifies. Areas without a usable workbook are omitted.
    """
    pages = load(spark, source, "link_pages")
    workbooks = load(spark, source, "workbooks")
    return explode_monthly_counts(
        usable_workbooks(pages, workbooks, SheetRange.of(sheet, cells)),
        first_month,
        ["is_fallback"],
    )


@job
def scan_flat_archive(spark: SparkSession, source: Source) -> DataFrame:
    """Read the observations from all zipped CSV archives into one table."""
    return read_archive_observations(_load_files(spark, source, "rate_archives"))


@job
def catalog_lookup(
    spark: SparkSession,
    source: Source,
    *,
    phrase: str = "policy rates",
    dataset_id: str = POLICY_RATE_DATASET,
) -> DataFrame:
    """Return the catalog rows whose name contains `phrase` (case-insensitive) or whose ID equals `dataset_id`."""
    match_flags = {
        "name_match": coalesce(
            col("dataset_name").rlike(f"(?iu){re.escape(phrase)}"), lit(False)
        ),
        "id_match": col("dataset_id").eqNullSafe(dataset_id),
    }
    return (
        load(spark, source, "dataset_catalog")
        .withColumns(match_flags)
        .filter(col("name_match") | col("id_match"))
    )


@job
def document_intake_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report, for each page and catalog URL, whether its workbook or archive was landed and produced data."""
    workbooks = linked_workbooks(
        load(spark, source, "link_pages"), load(spark, source, "workbooks")
    ).select(
        lit("workbook").alias("kind"),
        "area_id",
        "url",
        "readable",
        array_size("counts").alias("n_values"),
    )
    catalog_urls = (
        load(spark, source, "dataset_catalog").select("url").dropna().distinct()
    )
    archive_stats = summarize_archives(
        repartition_and_filter_files(
            load(spark, source, "rate_archives"), catalog_urls, "url"
        )
    )
    archives = catalog_urls.join(archive_stats, "url", "left").withColumn(
        "kind", lit("archive")
    )
    status = (
        when(col("url").isNull(), "no_link")
        .when(col("readable").isNull(), "not_landed")
        .when(~col("readable"), "unreadable")
        .when(col("n_values") == 0, "no_data")
        .otherwise("ok")
    )
    return workbooks.unionByName(archives, allowMissingColumns=True).select(
        "kind",
        "area_id",
        "url",
        status.alias("status"),
        coalesce("n_values", lit(0)).alias("n_values"),
    )
