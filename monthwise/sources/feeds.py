"""Parse statistical feeds (downloaded CSV files, one per row) into monthly series.

Header names vary between downloads, so fields are mapped by position and only the field count is validated.

* A file is *valid* if its feed has a layout and its header has that layout's field count.
* A data line is *valid* if it has the same field count and a valid month.
* Within a file, the last valid line for a month overrides earlier ones.
* An area's *current* file for a feed is its latest valid download. Gaps are never filled from older files.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    from_json,
    get,
    inline,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from monthwise.functions import delimited
from monthwise.functions.dates import parse_named_month, parse_period_code
from monthwise.functions.labels import TOTAL
from monthwise.functions.numbers import parse_plain_number, normalize_number_format
from monthwise.operators.columns import with_pushdown_barrier
from monthwise.operators.skew import spread_further


@dataclass(frozen=True)
class FeedLayout:
    """A feed's field order: label (dimension) fields followed by measure fields."""

    measures: tuple[str, ...]
    labels: tuple[str, ...] = ("period_code",)
    decimal_comma: bool = True

    @property
    def names(self) -> tuple[str, ...]:
        return self.labels + self.measures


LAYOUTS = {
    "prices": FeedLayout(("cpi", "cpi_ex_housing")),
    "wages": FeedLayout(("private_sector", "public_sector")),
    "slack": FeedLayout(("slack",)),
    "hours": FeedLayout(("hours_x10",), labels=("period_code", "sex", "unit")),
    "travellers": FeedLayout(("n_domestic", "n_foreign")),
    "stays": FeedLayout(("stays",), labels=("year", "month_name"), decimal_comma=False),
    "survey": FeedLayout(("population", "unemployed")),
}
MEASURES = tuple(measure for layout in LAYOUTS.values() for measure in layout.measures)
SERIES_KEYS = ("area_id", "measure")

# Download timestamps can tie, and file ids alone are not chronological.
DOWNLOAD_ORDER = ("fetched_at", "file_id")

# Parsing, grouping and sorting a file's values takes roughly 50-100 times the size of its raw text.
TEXT_BYTES_PER_TASK = 3 * 2**20
# Selecting the latest download involves no parsing, so it takes no more space than the raw text.
DOWNLOAD_BYTES_PER_TASK = 16 * 2**20

# Label fields to extract. Other labels only contribute to the expected field count.
_LABEL_FIELDS = ("period_code", "year", "month_name", "sex")
_MONTH_PARSERS = {
    ("period_code",): parse_period_code,
    ("year", "month_name"): parse_named_month,
}


def feed_layout_column() -> Column:
    """Return the parsing metadata for each row's feed as a struct, or null if the feed has no layout."""
    metadata_by_feed = {
        feed: {
            "names": layout.names,
            "n_fields": len(layout.names),
            "measures": layout.measures,
            "decimal_comma": layout.decimal_comma,
            **{f"{label}_at": position for position, label in enumerate(layout.labels)},
        }
        for feed, layout in LAYOUTS.items()
    }
    ddl_fields = [
        "names array<string>",
        "n_fields int",
        "measures array<string>",
        "decimal_comma boolean",
    ]
    ddl_fields += [f"{label}_at int" for label in _LABEL_FIELDS]
    return try_element_at(
        from_json(
            lit(json.dumps(metadata_by_feed)),
            f"map<string, struct<{', '.join(ddl_fields)}>>",
        ),
        "feed",
    )


def is_sound() -> Column:
    """Check each file's header field count against its layout. Rejects error pages, empty files and changed layouts."""
    header = delimited.split_raw_fields(delimited.header_line(col("csv_text")))
    return coalesce(F.size(header) == feed_layout_column()["n_fields"], lit(False))


@dataclass(frozen=True)
class TextSizes:
    """CSV text sizes in bytes: all downloads, the largest area's downloads, and an upper bound for current files."""

    total: int
    largest_area: int
    current: int

    @classmethod
    def of(cls, files: DataFrame) -> "TextSizes":
        n_bytes = octet_length("csv_text")
        feed_sizes = files.groupBy("area_id", "feed").agg(
            F.sum(n_bytes).alias("total"), F.max(n_bytes).alias("current")
        )
        area_sizes = feed_sizes.groupBy("area_id").agg(
            *[F.sum(name).alias(name) for name in ("total", "current")]
        )
        return cls(
            *[
                size or 0
                for size in area_sizes.agg(
                    F.sum("total"), F.max("total"), F.sum("current")
                ).first()
            ]
        )

    @property
    def n_tasks(self) -> int:
        """Number of tasks needed to select and parse the current files."""
        return ceil(
            max(
                self.total / DOWNLOAD_BYTES_PER_TASK, self.current / TEXT_BYTES_PER_TASK
            )
        )


def _select_latest_files(
    files: DataFrame, feeds: Collection[str], n_tasks: int, *keys: str
) -> DataFrame:
    file_struct = struct("feed", *DOWNLOAD_ORDER, "csv_text")
    latest_per_feed = [
        max_by(file_struct, when(col("feed") == feed, struct(*DOWNLOAD_ORDER)))
        for feed in feeds
    ]
    grouped = spread_further(files, n_tasks, *keys).groupBy(*keys)
    return grouped.agg(array_compact(array(*latest_per_feed)).alias("files")).select(
        "area_id", inline("files")
    )


def get_latest_valid_files(
    files: DataFrame, feeds: Collection[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Return the latest valid file for each area and feed.

    The aggregation sorts rows with their full text, so files are sized and repartitioned first. The result is
    partitioned by area, with a partition per `TEXT_BYTES_PER_TASK` to parse, so later per-area steps avoid a shuffle.
    If one area's downloads are too large for a task, files are first salted and reduced to the latest per bucket.
    """
    requested_files = files.filter(col("feed").isin(*feeds))
    sizes = TextSizes.of(requested_files)
    candidates = requested_files.filter(is_sound())
    n_salt_buckets = ceil(sizes.largest_area / DOWNLOAD_BYTES_PER_TASK)
    if n_salt_buckets > 1:
        salted_files = candidates.withColumn(
            "lot", pmod(xxhash64(*DOWNLOAD_ORDER), lit(n_salt_buckets))
        )
        candidates = _select_latest_files(
            salted_files, feeds, sizes.n_tasks, "area_id", "lot"
        )
    return _select_latest_files(candidates, feeds, sizes.n_tasks, "area_id")


def parse_feed_lines(
    sound_files: DataFrame, feeds: Collection[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Return one row per non-empty data line, with the file's other columns and its feed's layout.

    Adds `line_no`, `line_text`, the raw `fields`, `fits` (the field count matches), the text of each label field
    (null for feeds without it) and `date` (null if the line has no valid month). If the files cover only some feeds,
    pass them as `feeds` to keep the other feeds' parsing expressions out of the query plan.
    """
    used_labels = {label for feed in feeds for label in LAYOUTS[feed].labels}

    def extract_label(label: str) -> Column:
        return (
            delimited.field_text(get("fields", f"{label}_at"))
            if label in used_labels
            else expr("string(NULL)")
        )

    csv_text = col("csv_text")
    lines = (
        sound_files.withColumn("layout", feed_layout_column())
        .select(
            "*", "layout.*", delimited.header_line_number(csv_text).alias("header_no")
        )
        .select(
            "*",
            posexplode(delimited.split_text_lines(csv_text)).alias(
                "offset", "line_text"
            ),
        )
        .filter("offset >= header_no AND line_text != ''")
        .selectExpr(
            "* EXCEPT (csv_text, layout, header_no, offset)", "offset + 1 AS line_no"
        )
    )
    labelled_lines = with_pushdown_barrier(
        lines, fields=delimited.split_raw_fields(col("line_text"))
    ).select(
        "*",
        expr("size(fields) = n_fields AS fits"),
        *[extract_label(label).alias(label) for label in _LABEL_FIELDS],
    )
    month_exprs = [
        parse(*map(col, labels))
        for labels, parse in _MONTH_PARSERS.items()
        if used_labels.issuperset(labels)
    ]
    return with_pushdown_barrier(labelled_lines, date=coalesce(*month_exprs))


def explode_feed_cells(lines: DataFrame) -> DataFrame:
    """Unpivot lines with the expected field count into one row per `measure`, with `cell` text and parsed `value`."""
    cell = col("cell")
    cells = (
        lines.filter("fits")
        .selectExpr("*", "posexplode(measures) AS (slot, measure)")
        .withColumn(
            "cell",
            delimited.field_text(expr("get(fields, n_fields - size(measures) + slot)")),
        )
        .withColumn(
            "plain",
            when(col("decimal_comma"), normalize_number_format(cell)).otherwise(cell),
        )
    )
    return with_pushdown_barrier(cells, value=parse_plain_number(col("plain"))).drop(
        "slot", "plain"
    )


def file_observations(
    sound_files: DataFrame,
    figures: Collection[str] = ("value",),
    feeds: Collection[str] = tuple(LAYOUTS),
) -> DataFrame:
    """Return one row per file, `measure` and `date`, with the file's metadata and the cell columns in `figures`.

    Only totals across both sexes are kept. Partition the files by one of their columns first to avoid shuffling lines.
    """
    metadata_cols = [name for name in sound_files.columns if name != "csv_text"]
    lines = parse_feed_lines(sound_files, feeds).filter(
        col("date").isNotNull() & (coalesce("sex", lit(TOTAL)) == TOTAL)
    )
    last_line_aggs = [max_by(name, "line_no").alias(name) for name in figures]
    return (
        explode_feed_cells(lines)
        .groupBy(*metadata_cols, "measure", "date")
        .agg(*last_line_aggs)
    )


def parse_feed_series(
    files: DataFrame, feeds: Collection[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Parse the current files' full history into a long-format table `(area_id, measure, date, value, file_id)`."""
    observations = file_observations(
        get_latest_valid_files(files, feeds).drop("fetched_at"), feeds=feeds
    )
    return observations.select(*SERIES_KEYS, "date", "value", "file_id")
