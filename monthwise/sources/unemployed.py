"""Extract the labour office's registered unemployment counts from workbooks linked on each area's download page."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct

from monthwise.operators.series import explode_monthly_array
from monthwise.operators.skew import salted_left_join, repartition_and_filter_files
from monthwise.sources.pages import get_first_links, rank_candidate_links
from monthwise.sources.workbooks import SheetRange, read_ranges
from monthwise.storage.scratch import materialize

# The location and first month of the counts are hardcoded because workbook headers are unreliable.
COUNTS_SHEET = 5
COUNTS_CELLS = "D6:XO8"
FIRST_MONTH = date(2000, 2, 1)
COUNTS_RANGE = SheetRange.of(COUNTS_SHEET, COUNTS_CELLS)


def read_workbook_counts(
    workbooks: DataFrame, bounds: SheetRange = COUNTS_RANGE
) -> DataFrame:
    """Return `(url, readable, counts)`, where `counts` is an array of the workbook's values in month order."""
    ranges = read_ranges(workbooks, bounds, with_headers=False)
    return ranges.select("url", "readable", col("cells.value").alias("counts"))


def explode_monthly_counts(
    page_counts: DataFrame,
    first_month: date = FIRST_MONTH,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode pages joined to `read_workbook_counts` into `(area_id, date, n_registered, url)` plus `extra_cols`."""
    return explode_monthly_array(page_counts, "counts", first_month).select(
        "area_id", "date", col("item").alias("n_registered"), "url", *extra_cols
    )


def linked_workbooks(
    pages: DataFrame, workbooks: DataFrame, bounds: SheetRange = COUNTS_RANGE
) -> DataFrame:
    """Return `(area_id, url, readable, counts)` for each page's first linked workbook, with nulls where missing.

    Only linked workbooks are opened, and each only once, even if most pages link to the same one.
    """
    links = materialize(get_first_links(pages).select("area_id", "url"))
    counts = read_workbook_counts(
        repartition_and_filter_files(workbooks, links, "url"), bounds
    )
    return salted_left_join(links, counts, "url", salt_by="area_id")


def _select_first_nonempty_workbook(
    candidates: DataFrame, workbooks: DataFrame, bounds: SheetRange
) -> DataFrame:
    counts = read_workbook_counts(
        repartition_and_filter_files(workbooks, candidates, "url"), bounds
    )
    nonempty_candidates = salted_left_join(
        candidates, counts, "url", salt_by="area_id"
    ).filter(size("counts") > 0)
    return nonempty_candidates.groupBy("area_id").agg(
        F.min(struct("choice", "url", "counts")).alias("best")
    )


def usable_workbooks(
    pages: DataFrame, workbooks: DataFrame, bounds: SheetRange = COUNTS_RANGE
) -> DataFrame:
    """Return `(area_id, url, counts, is_fallback)` for each page's first non-empty workbook in `rank_candidate_links`.

    The result matches `linked_workbooks` wherever that has counts. Fallback workbooks are opened only for the
    remaining areas, so pages that list years of old editions cost nothing extra as long as their first link works.
    """
    candidates = materialize(rank_candidate_links(pages))
    primary_counts = materialize(
        _select_first_nonempty_workbook(
            candidates.filter("choice = 0"), workbooks, bounds
        )
    )
    fallback_links = materialize(
        candidates.filter("choice > 0").join(primary_counts, "area_id", "left_anti")
    )
    all_counts = primary_counts.union(
        _select_first_nonempty_workbook(fallback_links, workbooks, bounds)
    )
    return all_counts.selectExpr(
        "area_id", "best.url", "best.counts", "best.choice > 0 AS is_fallback"
    )


def extract_registered_unemployed(pages: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return `(area_id, date, n_registered, url)` for areas whose page links to a readable workbook."""
    return explode_monthly_counts(linked_workbooks(pages, workbooks))
