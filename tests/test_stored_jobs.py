"""Tests for the tables that jobs persist alongside their results, and for rerun behavior."""

from datetime import date

import pytest

from monthwise.plans import feed_intake, membership
from monthwise.storage.tables import SavedTable
from tests.support.build import make_feed_file, month, record, tables
from tests.support.compare import assert_rows_equal

JANUARY = month("2020-01")
FEBRUARY = month("2020-02")


def test_every_data_line_is_either_accepted_or_quarantined(spark, folder):
    csv_text = "m;s\n2020M01;1\n\n2020M01;..\n2020;3\n2020M01;1;1"
    files = [make_feed_file(1, "slack", csv_text), make_feed_file(2, "slack", "<html>")]
    feed_intake.feed_quarantine(
        spark, tables(spark, feed_files=files), output_dir=folder.path
    )
    assert_rows_equal(
        SavedTable(folder / "accepted_feed_lines").read(),
        [(1, "slack", 4, "2020M01;..")],
    )
    assert_rows_equal(
        SavedTable(folder / "feed_quarantine")
        .read()
        .select("file_id", "line_no", "reason"),
        [
            (1, 2, "superseded"),
            (1, 5, "bad_month"),
            (1, 6, "field_count"),
            (2, 0, "bad_header"),
        ],
    )


def test_late_arriving_older_download_only_fills_missing_months(spark, folder):
    older_file = make_feed_file(
        2, "slack", "m;s\n2020M01;1\n2020M02;2", fetched="2025-01-01"
    )
    newer_file = make_feed_file(1, "slack", "m;s\n2020M02;..", fetched="2025-02-01")
    store = feed_intake.series_store(folder)
    for file in (newer_file, older_file):
        feed_intake.merge_downloads(
            store, tables(spark, feed_files=[file])["feed_files"]
        )
    assert_rows_equal(
        store.read().select("date", "value", "file_id"),
        [(JANUARY, 1.0, 2), (FEBRUARY, None, 1)],
    )


def test_backfill_rerun_overwrites_only_requested_run_date(spark, folder):
    first_date = date(2021, 1, 15)
    second_date = date(2021, 2, 15)
    for country, run_dates in [
        ("Ísland", [first_date, second_date]),
        ("Noregur", [second_date]),
    ]:
        source = tables(
            spark, member_months=[record(1, "202001")], members=[(1, None, country)]
        )
        membership.foreign_share_backfill(
            spark, source, run_dates=run_dates, output_dir=folder.path
        )
    assert_rows_equal(
        SavedTable(folder / "foreign_share_backfill").read(),
        [(first_date, JANUARY, None, 1, None), (second_date, JANUARY, 1, None, None)],
    )
