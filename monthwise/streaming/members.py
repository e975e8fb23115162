"""Streaming jobs for member records: deduplicated ingestion, incremental counts and late-report monitoring."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    date_add,
    date_trunc,
    lit,
    pmod,
    to_date,
)
from pyspark.sql.streaming import DataStreamWriter

from monthwise.functions.labels import citizenship
from monthwise.indicators import compute_citizenship_shares
from monthwise.operators.merge import insert_new_rows
from monthwise.operators.skew import narrowed_to, scale_shuffle_partitions
from monthwise.registry import job
from monthwise.sources.inputs import Source, load
from monthwise.sources.members import (
    get_active_records,
    get_dated_records,
    delay_days,
    get_rejected_records,
)
from monthwise.storage.folders import Folder
from monthwise.storage.scratch import cached
from monthwise.storage.tables import SavedTable
from monthwise.streaming.base import StreamingJob, run_stream
from monthwise.window import DEFAULT_AS_OF, ReportingWindow


class RecordIngest(StreamingJob):
    """Deduplicates valid records and quarantines invalid ones.

    Duplicates can be arbitrarily far apart in the stream, so stateful deduplication would keep the whole table in
    the state store. They do share `received_at`, so the table is partitioned by it and each micro-batch is checked
    only against the partitions it touches. A record with a null `received_at` is assigned a day in its reporting month
    by hashing `member_id`. At high volumes, set `partition_grain` to `day` before the first batch.
    """

    inputs = ("member_months",)

    def __init__(self, folder: Folder, partition_grain: str = "month"):
        super().__init__(folder)
        # The partition column's name includes the grain, so the table rejects batches written with a different one.
        self.partition_grain = partition_grain
        self.partition = f"received_{partition_grain}"
        self.accepted = SavedTable(folder / "accepted", partition_by=self.partition)
        self.quarantine = SavedTable(folder / "quarantine")

    def sink(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.foreachBatch(self.save_batch)

    def save_batch(self, records: DataFrame, batch_id: int) -> None:
        partition_date = coalesce(
            to_date("received_at"), date_add("date", pmod(F.hash("member_id"), lit(28)))
        )
        partition_value = to_date(date_trunc(self.partition_grain, partition_date))
        valid_df = get_dated_records(records.filter(col("member_id").isNotNull())).drop(
            "month_index"
        )
        insert_new_rows(
            self.accepted, valid_df.withColumn(self.partition, partition_value)
        )
        self.quarantine.append_batch(get_rejected_records(records), batch_id)

    def result(self) -> DataFrame:
        return self.accepted.read().drop(self.partition)


class MemberCounts(StreamingJob):
    """Maintains `n_members`, the distinct members per month and segment, at a cost proportional to the batch size.

    State is keyed by member, month and any columns in `by`. A micro-batch updates only the keys it contains. Keys
    seen for the first time are labelled by `segments` and added to the stored counts. All months are counted, so
    the table is valid for any run date.
    """

    inputs = ("member_months",)

    def __init__(
        self,
        folder: Folder,
        by: Sequence[str] = (),
        segments: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(folder)
        self.by, self.segments = by, segments
        self.table = SavedTable(folder / "counts")

    def sink(self, records: DataFrame) -> DataStreamWriter:
        # In a stream, `current_timestamp` is the micro-batch timestamp and is stable across retries. Unlike
        # `dropDuplicates`, aggregating it combines the collective account's records map-side, before the shuffle.
        timestamped_df = get_active_records(records).withColumn(
            "batch", current_timestamp()
        )
        updated_keys = timestamped_df.groupBy("member_id", "date", *self.by).agg(
            (F.min("batch") == F.max("batch")).alias("is_new")
        )
        return (
            updated_keys.filter("is_new")
            .drop("is_new")
            .writeStream.outputMode("update")
            .foreachBatch(self.save_batch)
        )

    def save_batch(self, member_months: DataFrame, batch_id: int) -> None:
        # Spark commits state only as the micro-batch is consumed, so materialize it even if it was already counted.
        with cached(member_months, StorageLevel.DISK_ONLY):
            member_months.count()
            if not self.table.has_batch(batch_id):
                with scale_shuffle_partitions(member_months):
                    self.table.replace(
                        self._counts_with(member_months), batch_id=batch_id
                    )

    def result(self) -> DataFrame:
        return self.table.read()

    def _counts_with(self, member_months: DataFrame) -> DataFrame:
        group_keys = (
            self.segments(member_months) if self.segments else member_months
        ).drop("member_id")
        counts = group_keys.withColumn("n_members", lit(1))
        if self.table.exists():
            counts = counts.unionByName(self.table.read())
        return counts.groupBy(*group_keys.columns).agg(
            F.sum("n_members").alias("n_members")
        )


class LateReports(StreamingJob):
    """Counts, per arrival date, the records that arrived too late for their month's first publication."""

    inputs = ("member_months",)

    def __init__(
        self, folder: Folder, hold_back_days: int = ReportingWindow.hold_back_days
    ):
        super().__init__(folder)
        self.hold_back_days = hold_back_days
        self.table = SavedTable(folder / "published")

    def sink(self, records: DataFrame) -> DataStreamWriter:
        daily_stats = (
            get_active_records(records.filter(col("received_at").isNotNull()))
            .groupBy(to_date("received_at").alias("received_on"))
            .agg(
                count("*").alias("n_records"),
                count_if(delay_days() >= self.hold_back_days).alias("n_late"),
                F.max(delay_days()).alias("max_delay_days"),
            )
        )
        return daily_stats.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self.table.replace(batch_df)
        )

    def result(self) -> DataFrame:
        return self.table.read()


@job
def stream_record_ingest(
    spark: SparkSession,
    source: Source,
    *,
    partition_grain: str = "month",
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest member records into a deduplicated table and quarantine invalid ones."""
    job_factory = partial(RecordIngest, partition_grain=partition_grain)
    return run_stream(spark, source, output_dir, "stream_record_ingest", job_factory)


@job
def stream_age_structure(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Update member counts by month and age band as reports arrive, including months that are not yet mature."""
    window = ReportingWindow(as_of)
    month = col("date")
    counts = run_stream(
        spark,
        source,
        output_dir,
        "stream_age_structure",
        partial(MemberCounts, by=["age_band"]),
    )
    counts_to_date = counts.filter(month.between(window.start, window.current_month))
    return counts_to_date.withColumn("is_mature", month <= window.mature.last)


@job
def stream_foreign_share(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the monthly share of foreign members as member records arrive.

    Citizenship is looked up in the `members` table at the time a member's month is first reported.
    """

    def with_citizenship(member_months: DataFrame) -> DataFrame:
        members = narrowed_to(
            load(member_months.sparkSession, source, "members"),
            member_months,
            ["member_id"],
        )
        citizenship_df = members.select(
            "member_id", citizenship(col("country")).alias("citizenship")
        )
        return member_months.join(citizenship_df, "member_id")

    span = ReportingWindow(as_of).mature
    job_factory = partial(MemberCounts, segments=with_citizenship)
    counts = run_stream(spark, source, output_dir, "stream_foreign_share", job_factory)
    return compute_citizenship_shares(
        counts.filter(col("date").between(span.first, span.last)), ["date"]
    )


@job
def stream_late_reports(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Monitor how many member records arrive each day for months that were already published."""
    return run_stream(spark, source, output_dir, "stream_late_reports", LateReports)
