"""Ingest feed downloads: parse them, quarantine invalid data, store series and track revisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    col,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from monthwise.functions import delimited
from monthwise.functions.dates import start_of_day
from monthwise.functions.names import clean_header
from monthwise.operators.merge import LatestVersionTable
from monthwise.operators.skew import repartition_by_keys, with_previous_row
from monthwise.registry import job
from monthwise.sources.feeds import (
    DOWNLOAD_ORDER,
    explode_feed_cells,
    parse_feed_lines,
    parse_feed_series,
    file_observations,
    is_sound,
)
from monthwise.sources.inputs import Source, load
from monthwise.sources.landing import land_feeds, read_landed_feeds
from monthwise.storage.folders import Folder
from monthwise.storage.scratch import (
    cached,
    resolve_output_folder,
    create_scratch_folder,
)
from monthwise.storage.tables import save_table
from monthwise.window import DEFAULT_AS_OF, ReportingWindow


@job
def landed_feed_cells(spark: SparkSession, source: str) -> DataFrame:
    """Read the typed values from a landing folder of feed files, keeping duplicates and superseded downloads."""
    files = read_landed_feeds(Folder(spark, source)).filter(is_sound())
    return explode_feed_cells(parse_feed_lines(files)).select(
        "file_id", "feed", "date", "sex", "measure", "value"
    )


@job
def scan_csv_locale(spark: SparkSession, source: Source) -> DataFrame:
    """Write the stored downloads to CSV files in scratch space, and read them back as a table of cells."""
    folder = create_scratch_folder(spark)
    land_feeds(load(spark, source, "feed_files"), folder)
    return landed_feed_cells(spark, folder.path)


@job
def clean_names(spark: SparkSession, source: Source) -> DataFrame:
    """Map each download's header fields to unique ASCII snake_case names."""
    return (
        load(spark, source, "feed_files")
        .filter(delimited.header_line(col("csv_text")) != "")
        .withColumn("raw_name", delimited.parse_header_names(col("csv_text")))
        .withColumn("clean_name", clean_header(col("raw_name")))
        .select(
            "file_id",
            posexplode(arrays_zip("raw_name", "clean_name")).alias("offset", "field"),
        )
        .select("file_id", (col("offset") + 1).alias("pos"), "field.*")
    )


def validate_lines(valid_files: DataFrame) -> DataFrame:
    """Return every data line with its rejection `reason`, which is null for accepted lines."""
    lines = parse_feed_lines(
        repartition_by_keys(
            valid_files.select("file_id", "feed", "csv_text"), "file_id"
        )
    )
    last_valid_line_no = F.max(when(col("fits"), col("line_no"))).over(
        Window.partitionBy("file_id", "date", "sex")
    )
    reason = (
        when(~col("fits"), "field_count")
        .when(col("date").isNull(), "bad_month")
        .when(col("line_no") < last_valid_line_no, "superseded")
    )
    return lines.select(
        "file_id", "feed", "line_no", reason.alias("reason"), "line_text"
    )


@job
def feed_quarantine(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected files and lines with their reasons, and save the accepted lines to a separate table.

    A rejected file has a single row, with line number 0.
    """
    files = load(spark, source, "feed_files")
    output_dir = resolve_output_folder(spark, output_dir).path
    has_header = delimited.header_line(col("csv_text")) != ""
    rejected_files = files.filter(~is_sound()).select(
        "file_id",
        "feed",
        lit(0).alias("line_no"),
        when(has_header, "bad_header").otherwise("empty_file").alias("reason"),
    )
    with cached(validate_lines(files.filter(is_sound()))) as lines:
        save_table(
            lines.filter(col("reason").isNull()).drop("reason"),
            output_dir,
            "accepted_feed_lines",
        )
        rejected = lines.filter(col("reason").isNotNull()).unionByName(
            rejected_files, allowMissingColumns=True
        )
        return save_table(rejected, output_dir, "feed_quarantine")


@job
def feed_series_table(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Save the current files of all feeds as one long-format table of monthly series."""
    return save_table(
        parse_feed_series(load(spark, source, "feed_files")),
        output_dir,
        "feed_series_table",
    )


def series_store(folder: Folder) -> LatestVersionTable:
    """Return the series store, which keeps each month's value from the latest download containing that month."""
    return LatestVersionTable(
        folder, keys=["area_id", "measure", "date"], version=DOWNLOAD_ORDER
    )


def merge_downloads(store: LatestVersionTable, files: DataFrame) -> None:
    """Upsert a batch of feed files into the series store. Batches may arrive out of order or more than once."""
    observations = file_observations(
        repartition_by_keys(files.filter(is_sound()), "file_id")
    )
    latest = observations.groupBy(*store.keys).agg(
        F.max(struct(*DOWNLOAD_ORDER, "value")).alias("latest")
    )
    store.upsert(latest.select(*store.keys, "latest.*"))


@job
def series_store_upsert(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Upsert all downloads into a series store, retaining months that newer files no longer contain.

    The backlog from before the run month is one batch and the rest is another. The backlog is then replayed to
    simulate at-least-once delivery, which is a no-op. Use `merge_downloads` for routine incremental loads.
    """
    files = load(spark, source, "feed_files")
    store = series_store(resolve_output_folder(spark, output_dir) / "series_store")
    in_backlog = col("fetched_at") < start_of_day(ReportingWindow(as_of).current_month)
    for batch_filter in (in_backlog, ~in_backlog, in_backlog):
        merge_downloads(store, files.filter(batch_filter))
    return store.read().select("area_id", "measure", "date", "value", "file_id")


@job
def feed_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the values added, removed or revised between consecutive valid downloads of each feed.

    Downloads are ordered using only their keys. Both files of each pair are then placed in the same partition, so
    parsed lines are never shuffled, and a file with nothing to compare against is never parsed.
    """
    files = load(spark, source, "feed_files")
    downloads = files.filter(is_sound()).select("area_id", "feed", *DOWNLOAD_ORDER)
    pair_keys = ["area_id", "file_id", "previous_file_id"]
    paired_files = (
        with_previous_row(downloads, ["area_id", "feed"], DOWNLOAD_ORDER)
        .filter(col("previous").isNotNull())
        .withColumn("previous_file_id", col("previous.file_id"))
        .select(
            *pair_keys, explode(array("previous_file_id", "file_id")).alias("text_id")
        )
        .join(
            files.select(col("file_id").alias("text_id"), "feed", "csv_text"), "text_id"
        )
        .select(
            *pair_keys,
            (col("text_id") == col("file_id")).alias("is_new"),
            "feed",
            "csv_text"
        )
    )
    is_new, value = col("is_new"), col("value")
    old_value = F.max(when(~is_new, value))
    new_value = F.max(when(is_new, value))
    change = (
        when(bool_and(is_new), "added")
        .when(bool_and(~is_new), "removed")
        .when(~old_value.eqNullSafe(new_value), "revised")
    )
    return (
        file_observations(repartition_by_keys(paired_files, "file_id"))
        .groupBy(*pair_keys, "measure", "date")
        .agg(
            change.alias("change"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        .filter(col("change").isNotNull())
    )
