"""Streaming jobs for downloaded documents: price files, web pages with their workbooks, and rate archives."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct
from pyspark.sql.streaming import DataStreamWriter

from monthwise import indicators
from monthwise.operators.merge import LatestVersionTable
from monthwise.operators.skew import narrowed_to, salted_left_join, repartition_by_keys
from monthwise.registry import job
from monthwise.sources.feeds import (
    DOWNLOAD_ORDER,
    get_latest_valid_files,
    file_observations,
)
from monthwise.sources.inputs import Source, load
from monthwise.sources.pages import get_first_links
from monthwise.sources.rates import (
    percent_to_fraction,
    filter_monthly_rates,
    rate_observations,
)
from monthwise.sources.unemployed import explode_monthly_counts, read_workbook_counts
from monthwise.storage.folders import Folder
from monthwise.storage.scratch import cached
from monthwise.storage.tables import SavedTable
from monthwise.streaming.base import StreamingJob, run_stream
from monthwise.window import DEFAULT_AS_OF, ReportingWindow


class Inflation(StreamingJob):
    """Replaces an area's whole inflation series whenever a newer valid price file arrives."""

    inputs = ("feed_files",)

    def __init__(self, folder: Folder, window: ReportingWindow):
        super().__init__(folder)
        self.window = window
        self.store = LatestVersionTable(
            folder / "published", keys=["area_id"], version=DOWNLOAD_ORDER
        )

    def sink(self, files: DataFrame) -> DataStreamWriter:
        return files.filter(col("feed") == "prices").writeStream.foreachBatch(
            self.save_batch
        )

    def save_batch(self, files: DataFrame, batch_id: int) -> None:
        latest_files = get_latest_valid_files(files, ["prices"])
        inflation_df = indicators.inflation(
            file_observations(latest_files, feeds=["prices"]),
            self.window,
            carried=DOWNLOAD_ORDER,
        )
        # Add a null-date marker row per file, so that a file with no valid lines still replaces its area's series.
        self.store.upsert(
            inflation_df.unionByName(
                latest_files.select("area_id", *DOWNLOAD_ORDER),
                allowMissingColumns=True,
            )
        )

    def result(self) -> DataFrame:
        return (
            self.store.read()
            .filter(col("date") >= self.window.start)
            .drop("fetched_at")
        )


class RegisterCounts(StreamingJob):
    """Joins each page to the workbook it links to, regardless of arrival order or the delay between them.

    Both are parsed on arrival, and each link and each workbook's counts are stored once. A micro-batch joins its
    links to all workbooks and its workbooks to earlier links. The join is salted to avoid skew from popular workbooks.
    """

    inputs = ("link_pages", "workbooks")

    def __init__(self, folder: Folder, window: ReportingWindow):
        super().__init__(folder)
        self.window = window
        self.links, self.figures, self.pairs = (
            SavedTable(folder / name) for name in ("links", "figures", "pairs")
        )

    def sink(self, pages: DataFrame, workbooks: DataFrame) -> DataStreamWriter:
        links = get_first_links(pages).select("area_id", "url").dropna()
        workbook_counts = (
            read_workbook_counts(repartition_by_keys(workbooks, "url"))
            .filter(size("counts") > 0)
            .select("url", "counts")
        )
        return links.unionByName(
            workbook_counts, allowMissingColumns=True
        ).writeStream.foreachBatch(self.save_batch)

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            links = batch_df.select("area_id", "url").dropna()
            workbook_counts = batch_df.select("url", "counts").dropna()
            # Commit the joined pairs first, so the other two tables never contain a batch that is yet to be joined.
            self.pairs.append_batch(self._new_pairs(links, workbook_counts), batch_id)
            self.links.append_batch(links, batch_id)
            self.figures.append_batch(workbook_counts, batch_id)

    def result(self) -> DataFrame:
        return explode_monthly_counts(self.pairs.read()).filter(
            col("date") >= self.window.start
        )

    def _new_pairs(self, links: DataFrame, workbook_counts: DataFrame) -> DataFrame:
        def union_with_history(
            new_df: DataFrame,
            table: SavedTable,
            other_side_df: DataFrame,
            flag_column: str,
        ) -> DataFrame:
            flagged_df = new_df.withColumn(flag_column, lit(True))
            if not table.exists():
                return flagged_df
            return flagged_df.unionByName(
                narrowed_to(table.read(), other_side_df, ["url"]).withColumn(
                    flag_column, lit(False)
                )
            )

        all_links = union_with_history(
            links, self.links, workbook_counts, "is_new_link"
        )
        all_workbook_counts = union_with_history(
            workbook_counts, self.figures, links, "is_new_workbook"
        )
        joined_df = salted_left_join(
            all_links, all_workbook_counts, "url", salt_by="area_id"
        )
        return (
            joined_df.filter("is_new_link OR is_new_workbook")
            .select("area_id", "url", "counts")
            .dropna()
        )


class LatestPolicyRate(StreamingJob):
    """Maintains one row per country with the highest policy rate of its latest month."""

    inputs = ("rate_archives",)

    def __init__(self, folder: Folder, catalog: DataFrame, country_names: DataFrame):
        super().__init__(folder)
        self.catalog = catalog
        self.country_names = country_names
        self.store = LatestVersionTable(
            folder / "published", keys=["country"], version=["date", "policy_rate"]
        )

    def sink(self, archives: DataFrame) -> DataStreamWriter:
        return archives.writeStream.foreachBatch(self.save_batch)

    def save_batch(self, archives: DataFrame, batch_id: int) -> None:
        rates = filter_monthly_rates(rate_observations(archives, self.catalog))
        latest_rates = rates.groupBy("country").agg(
            F.max(struct("date", "obs_value")).alias("latest")
        )
        self.store.upsert(
            latest_rates.select(
                "country",
                "latest.date",
                percent_to_fraction("latest.obs_value").alias("policy_rate"),
            )
        )

    def result(self) -> DataFrame:
        return self.store.read().join(self.country_names, "country", "left")


@job
def stream_inflation(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Republish an area's inflation series whenever a newer price file arrives."""
    return run_stream(
        spark,
        source,
        output_dir,
        "stream_inflation",
        partial(Inflation, window=ReportingWindow(as_of)),
    )


@job
def stream_register_counts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Publish each area's registered unemployment counts once both its page and its workbook have arrived."""
    job_factory = partial(RegisterCounts, window=ReportingWindow(as_of))
    return run_stream(spark, source, output_dir, "stream_register_counts", job_factory)


@job
def stream_latest_policy_rate(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each country's latest monthly policy rate as archives arrive."""
    catalog = load(spark, source, "dataset_catalog")
    country_names = load(spark, source, "country_names")
    job_factory = partial(
        LatestPolicyRate, catalog=catalog, country_names=country_names
    )
    return run_stream(
        spark, source, output_dir, "stream_latest_policy_rate", job_factory
    )
