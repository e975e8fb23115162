"""Extract links and workbook URLs from download pages. All transformations are narrow, so there is no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_prepend,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    transform,
)

from monthwise.functions.links import to_absolute_url, anchor_targets, resolve_url
from monthwise.operators.columns import with_pushdown_barrier

WORKBOOK_SUFFIX = ".xlsx"


def page_links(pages: DataFrame) -> DataFrame:
    """Return `(area_id, url, pos, href)` for each anchor on the page at `url`, numbered from 1 in document order."""
    links = pages.select(
        "area_id",
        "url",
        posexplode(anchor_targets(col("html"))).alias("offset", "href"),
    )
    return links.select("area_id", "url", (col("offset") + 1).alias("pos"), "href")


def get_first_links(pages: DataFrame, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Return the `pos` and absolute `url` of each page's first link ending in exactly `suffix`.

    Both are null if no link matches. `n_links` is the number of matching links.
    """
    first_match = get("matches", 0)
    return (
        with_pushdown_barrier(pages, targets=anchor_targets(coalesce("html", lit(""))))
        .withColumn("matches", F.filter("targets", lambda href: href.endswith(suffix)))
        .select(
            "area_id",
            size("matches").cast("bigint").alias("n_links"),
            array_position("targets", first_match).cast("int").alias("pos"),
            to_absolute_url(first_match, col("url")).alias("url"),
        )
    )


def rank_candidate_links(pages: DataFrame, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Rank the distinct URLs of each page's links ending in `suffix` by preference, as `(area_id, choice, url)`.

    Choice 0 is the URL from `get_first_links`. All matching links follow in document order, resolved by `resolve_url`.
    """
    matches = F.filter(anchor_targets(col("html")), lambda href: href.endswith(suffix))
    resolved_urls = transform("matches", lambda href: resolve_url(href, col("url")))
    ranked_urls = array_distinct(
        array_prepend(resolved_urls, to_absolute_url(get("matches", 0), col("url")))
    )
    candidates = with_pushdown_barrier(pages, matches=matches).select(
        "area_id", posexplode(ranked_urls)
    )
    return candidates.toDF("area_id", "choice", "url").dropna(subset="url")
