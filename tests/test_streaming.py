"""Streams fed one delivery at a time, in awkward orders, with a crash after each batch's output is saved."""

import os
import time
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from monthwise.sources.inputs import SCHEMAS, table_path
from monthwise.storage.tables import SavedTable
from monthwise.streaming import documents, members
from monthwise.streaming.base import read_input_stream
from tests.support.build import (
    make_arrow_table,
    make_counts_workbook,
    make_feed_file,
    make_feed_text,
    month,
    make_rate_archive,
    record,
    tables,
)
from tests.support.compare import assert_rows_equal

JANUARY = month("2020-01")


@pytest.fixture
def deliver(spark, tmp_path):
    """Lands rows as new input files, lets a streaming job catch up, and returns its result."""

    def run(job, crash: bool = False, **rows_by_name) -> list:
        for name, rows in rows_by_name.items():
            inbox = Path(table_path(tmp_path / "in", name))
            inbox.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows),
                inbox / f"{uuid.uuid4().hex}.parquet",
            )
        result = job(spark, str(tmp_path / "in"), output_dir=str(tmp_path)).collect()
        if crash:
            # Without its commit, Spark takes the batch for unfinished and hands it over again on restart.
            commits = tmp_path / job.__name__ / "_progress" / "commits"
            last = max(path.name for path in commits.glob("[0-9]*"))
            for path in commits.glob(f"*{last}*"):
                path.unlink()
        return result

    return run


def test_copies_in_later_batches_are_ingested_once(deliver, folder):
    timed = record(1, "202001", received="2020-02-01")
    untimed = record(1, "202001")
    nameless = record(None, "202001")
    corrected = record(1, "202001", wage=101)
    deliver(
        members.stream_record_ingest,
        crash=True,
        member_months=[timed, untimed, nameless],
    )
    result = deliver(
        members.stream_record_ingest,
        member_months=[timed, untimed, nameless, corrected, corrected],
    )
    assert_rows_equal(result, [(*row, JANUARY) for row in (timed, untimed, corrected)])
    assert_rows_equal(
        SavedTable(folder / "stream_record_ingest" / "quarantine").read(),
        [(*nameless, "no_member")] * 2,
    )


def test_member_counts_follow_each_batch(deliver):
    first = deliver(
        members.stream_age_structure,
        crash=True,
        member_months=[record(1, "202508"), record(1, "202001")],
    )
    assert_rows_equal(
        first,
        [(JANUARY, "25-34 ára", 1, True), (month("2025-08"), "25-34 ára", 1, False)],
    )
    second = deliver(
        members.stream_age_structure,
        member_months=[record(1, "202001"), record(2, "202001")],
    )
    assert_rows_equal(
        second,
        [(JANUARY, "25-34 ára", 2, True), (month("2025-08"), "25-34 ára", 1, False)],
    )


def test_shares_count_each_member_month_once_across_batches_and_crashes(deliver):
    job = members.stream_foreign_share
    register = [(1, None, "Ísland"), (2, None, "Pólland"), (3, None, None)]
    first = deliver(
        job,
        crash=True,
        member_months=[record(member, "202001") for member in (1, 3, 4)],
        members=register,
    )
    assert_rows_equal(first, [(JANUARY, None, 1, None)])
    assert_rows_equal(
        deliver(job, member_months=[record(member, "202001") for member in (1, 2, 2)]),
        [(JANUARY, 1, 1, 0.5)],
    )


def test_a_one_record_batch_touches_one_row_of_state(spark, deliver, folder, tmp_path):
    deliver(
        members.stream_age_structure,
        member_months=[record(member, "202001") for member in range(2000)],
    )
    inbox = str(tmp_path / "in")
    late = make_arrow_table(SCHEMAS["member_months"], [record(7, "202002")])
    pq.write_table(late, f"{table_path(inbox, 'member_months')}/late.parquet")

    stream = members.MemberCounts(folder / "stream_age_structure", by=["age_band"])
    query = (
        stream.writer(read_input_stream(spark, inbox, "member_months", 2**30))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal) == (1, 2001)
    assert_rows_equal(
        stream.result(),
        [(JANUARY, "25-34 ára", 2000), (month("2020-02"), "25-34 ára", 1)],
    )


def test_a_repeated_batch_does_not_count_late_reports_twice(deliver):
    late = record(1, "202001", received="2020-03-16")
    in_time = record(1, "202002", received="2020-03-16")
    deliver(members.stream_late_reports, crash=True, member_months=[late])
    assert_rows_equal(
        deliver(members.stream_late_reports, member_months=[late, in_time]),
        [(late[-1].date(), 3, 2, 75)],
    )


def test_only_a_newer_sound_price_file_replaces_an_area(deliver):
    def prices(last: int) -> str:
        return make_feed_text("2019-01", *[[100] * 12 + [last]] * 2)

    files = [make_feed_file(area, "prices", prices(150), area) for area in (1, 2, 3, 4)]
    deliver(documents.stream_inflation, crash=True, feed_files=files)
    later = [
        make_feed_file(11, "prices", prices(200), area=1),
        make_feed_file(12, "prices", prices(200), area=2, fetched="2020-01-01"),
        make_feed_file(13, "prices", "<html>", area=3),
        make_feed_file(14, "prices", "only;a;header", area=4),
    ]
    result = deliver(documents.stream_inflation, feed_files=later)
    assert_rows_equal(
        [(row.area_id, row.value, row.file_id) for row in result],
        [(1, 1.0, 11), (2, 0.5, 2), (3, 0.5, 3)] * 2,
    )


def test_pages_and_workbooks_pair_in_either_order(deliver, folder):
    def page(area: int, name: str) -> tuple:
        return area, "http://a.example", f'<a href="/{name}.xlsx">'

    def book(name: str, count: int) -> tuple:
        return f"http://a.example/{name}.xlsx", make_counts_workbook(
            [0] * 239 + [count]
        )

    job = documents.stream_register_counts
    deliver(
        job,
        crash=True,
        link_pages=[page(1, "late"), page(2, "early")],
        workbooks=[book("early", 5)],
    )
    result = deliver(
        job,
        link_pages=[page(3, "early"), page(4, "never")],
        workbooks=[book("late", 7), ("x", None)],
    )
    assert_rows_equal(
        [row[:3] for row in result],
        [(1, JANUARY, 7.0), (2, JANUARY, 5.0), (3, JANUARY, 5.0)],
    )
    assert [
        SavedTable(folder / job.__name__ / name).read().count()
        for name in ("links", "figures")
    ] == [4, 2]


def test_older_rates_that_come_late_replace_nothing(deliver):
    deliver(
        documents.stream_latest_policy_rate,
        crash=True,
        dataset_catalog=[("WS_CBPOL_csv_flat", None, url) for url in "abc"],
        country_names=[("A", "Á")],
        rate_archives=[("a", make_rate_archive("A,2020-01,1", "B,2020-01,1"))],
    )
    later = [
        ("b", make_rate_archive("A,2019-12,9", "B,2020-01,2")),
        ("c", b""),
        ("unlisted", make_rate_archive("A,2030-01,1")),
    ]
    result = deliver(documents.stream_latest_policy_rate, rate_archives=later)
    assert_rows_equal(result, [("A", JANUARY, 0.01, "Á"), ("B", JANUARY, 0.02, None)])


def test_files_count_in_partition_folders_and_however_old_they_are(spark, tmp_path):
    for area, modified in [(1, time.time()), (2, time.time() - 365 * 86400)]:
        path = tmp_path / "feed_files.parquet" / "feed=prices" / f"{area}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        file = make_feed_file(area, "prices", make_feed_text("2020-01", [1], [1]), area)
        pq.write_table(
            make_arrow_table(SCHEMAS["feed_files"], [file]).drop_columns("feed"), path
        )
        os.utime(path, (modified, modified))
        result = documents.stream_inflation(
            spark, str(tmp_path), output_dir=str(tmp_path)
        )
    assert {row.area_id for row in result.collect()} == {1, 2}


def test_a_table_that_is_a_single_file_is_streamed_once(spark, small_data, folder):
    first, second = (
        members.stream_late_reports(spark, small_data, output_dir=folder.path)
        for _ in range(2)
    )
    assert first.count() > 0
    assert_rows_equal(second, first)


def test_replaying_an_empty_table_gives_an_empty_result(spark):
    result = members.stream_record_ingest(spark, tables(spark, member_months=[]))
    assert (result.columns[-1], result.count()) == ("date", 0)
