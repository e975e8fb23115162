"""Tests that task count, not task size, grows with the input, even when the session has few shuffle partitions."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id

from monthwise.operators.skew import get_shuffle_partitions, spread_further
from monthwise.plans import feed_intake, national, series
from monthwise.session import using_defaults, using_settings
from monthwise.sources import feeds
from monthwise.sources.inputs import SCHEMAS
from monthwise.storage.folders import Folder
from monthwise.storage.tables import SavedTable
from monthwise.streaming import members
from monthwise.streaming.base import REPLAY_BATCHES
from tests.support.build import make_feed_file, make_feed_text, month, record, tables
from tests.support.compare import assert_rows_equal

JANUARY = month("2020-01")
RECORDS = [
    record(member_id, "202001", received="2020-02-01") for member_id in range(60)
]
WIDTH = "spark.sql.shuffle.partitions"
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return an untuned session with one shuffle partition and a target of ten rows per task."""
    monkeypatch.setattr("monthwise.operators.skew.ROWS_PER_TASK", 10)
    session = spark.newSession()
    session.conf.set(WIDTH, "1")
    return session


def test_settings_are_restored_on_error_and_defaults_do_not_override_session(narrow):
    with pytest.raises(ZeroDivisionError), using_settings(
        narrow, {WIDTH: 5, SPLIT_SIZE: "1m"}
    ):
        assert narrow.conf.get(WIDTH) == "5"
        raise ZeroDivisionError
    with using_defaults(narrow, {WIDTH: 5, SPLIT_SIZE: "2m"}):
        assert (narrow.conf.get(WIDTH), narrow.conf.get(SPLIT_SIZE)) == ("1", "2m")
    assert narrow.conf.get(SPLIT_SIZE, None) is None


def test_ingest_shuffle_partitions_scale_with_batch_and_existing_rows(
    narrow, folder, monkeypatch
):
    stream = members.RecordIngest(folder)
    original_write = SavedTable._write
    partition_counts = []

    def spy_write(table, df, level):
        if table is stream.accepted:
            partition_counts.append(get_shuffle_partitions(df))
        return original_write(table, df, level)

    monkeypatch.setattr(SavedTable, "_write", spy_write)
    for batch_id, batch in enumerate([RECORDS[:30], RECORDS + RECORDS[-10:]]):
        stream.save_batch(
            tables(narrow, member_months=batch)["member_months"], batch_id
        )
    assert (partition_counts, narrow.conf.get(WIDTH)) == ([3, 10], "1")
    assert_rows_equal(stream.result(), [(*row, JANUARY) for row in RECORDS])


def test_member_counts_state_is_on_disk_and_partitioned_by_backlog_size(
    narrow, tmp_path
):
    stream = members.MemberCounts(Folder(narrow, str(tmp_path)), by=["age_band"])
    stream.replay(tables(narrow, member_months=RECORDS), n_batches=1)
    assert len(list(tmp_path.glob("_progress/state/0/*/1.zip"))) == 6
    assert_rows_equal(stream.result(), [(JANUARY, "25-34 ára", 60)])


def make_area_inputs(spark, n_areas: int) -> dict:
    """Build price and survey files (about 1,500 bytes per area) plus one superseded file. Other tables are empty."""

    def make_area_file(area_id: int, feed_index: int, feed: str) -> tuple:
        columns = (
            [100 + (area_id + 1) * n**power % 23 for n in range(48)] for power in (2, 3)
        )
        return make_feed_file(
            2 * area_id + feed_index, feed, make_feed_text("2020-01", *columns), area_id
        )

    files = [
        make_area_file(area_id, *indexed_feed)
        for area_id in range(n_areas)
        for indexed_feed in enumerate(["prices", "survey"])
    ]
    files.append(
        make_feed_file(-1, "prices", files[2][-1], area=0, fetched="2025-01-01")
    )
    return tables(spark, **dict.fromkeys(SCHEMAS, []) | {"feed_files": files})


@pytest.mark.parametrize(
    "job",
    [
        series.series_lead_lag,
        series.series_coverage,
        national.all_area_indicators,
        series.yoy_change,
        series.area_month_panel,
        feed_intake.feed_series_table,
    ],
)
def test_feed_bytes_parsed_per_task_are_bounded(narrow, monkeypatch, job):
    original_parse = feeds.file_observations
    task_bytes_by_call = []

    def spy_parse(files_df, **kwargs):
        task_bytes_df = files_df.groupBy(spark_partition_id()).agg(
            F.sum(octet_length("csv_text"))
        )
        task_bytes_by_call.append([n_bytes for _, n_bytes in task_bytes_df.collect()])
        return original_parse(files_df, **kwargs)

    monkeypatch.setattr(feeds, "TEXT_BYTES_PER_TASK", 4000)
    monkeypatch.setattr(feeds, "file_observations", spy_parse)
    source = make_area_inputs(narrow, 20)
    (total_bytes,) = (
        source["feed_files"]
        .filter("file_id >= 0")
        .agg(F.sum(octet_length("csv_text")))
        .first()
    )
    assert job(narrow, source).collect()
    assert max(map(sum, task_bytes_by_call)) == total_bytes
    assert (
        max(n_bytes for task_bytes in task_bytes_by_call for n_bytes in task_bytes)
        <= 3 * 4000
    )


@pytest.mark.parametrize("n_tasks", [2, 300])
def test_repartitioned_result_is_not_coalesced_even_at_session_partition_count(
    narrow, n_tasks
):
    narrow.conf.set(
        WIDTH, n_tasks if n_tasks > narrow.sparkContext.defaultParallelism else 1
    )
    repartitioned_df = spread_further(
        narrow.range(20).groupBy((col("id") % 10).alias("key")).count(), n_tasks, "key"
    )
    assert repartitioned_df.rdd.getNumPartitions() >= n_tasks
    assert_rows_equal(repartitioned_df, [(key, 2) for key in range(10)])


def test_replay_uses_concurrent_file_writers_to_avoid_sort(narrow, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_write(writer, path):
        if path.endswith("waiting/member_months"):
            writer_limits.append(int(narrow.conf.get(conf_key)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    result = members.stream_late_reports(narrow, tables(narrow, member_months=RECORDS))
    assert (writer_limits, narrow.conf.get(conf_key, None)) == (
        [REPLAY_BATCHES + 1],
        None,
    )
    assert_rows_equal(result, [(month("2020-02"), 60, 0, 31)])


def test_foreign_share_uses_small_splits_and_sizes_shuffles_per_batch(
    narrow, monkeypatch
):
    original_write = SavedTable._write
    observed_settings = set()

    def spy_write(table, df, level):
        observed_settings.add(
            (df.sparkSession.conf.get(SPLIT_SIZE), get_shuffle_partitions(df))
        )
        return original_write(table, df, level)

    monkeypatch.setattr(SavedTable, "_write", spy_write)
    member_rows = [
        (member_id, None, "Ísland" if member_id % 4 else "Pólland")
        for member_id in range(60)
    ]
    source = tables(narrow, member_months=RECORDS, members=member_rows)
    source["member_months"] = source["member_months"].coalesce(1)
    assert_rows_equal(
        members.stream_foreign_share(narrow, source), [(JANUARY, 15, 45, 0.25)]
    )
    assert observed_settings == {("16m", 2)}
