import csv
import io
import math
import random
import zipfile
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from monthwise.plans import document_intake
from monthwise.plans.feed_intake import landed_feed_cells
from monthwise.sources.archives import (
    read_archive_observations,
    read_archive_records,
    summarize_archives,
)
from monthwise.sources.feeds import parse_feed_series
from monthwise.sources.inputs import SchemaError, conform_to_schema
from monthwise.sources.pages import get_first_links
from monthwise.sources.unemployed import extract_registered_unemployed
from monthwise.sources.workbooks import SheetRange, read_range_cells
from tests.support.build import (
    make_counts_workbook,
    make_feed_file,
    make_df,
    month,
    make_rate_archive,
    record,
    tables,
    workbook,
    make_zip,
)
from tests.support.compare import assert_rows_equal

JANUARY = month("2020-01")
FEBRUARY = month("2020-02")


def test_inputs_are_conformed_to_declared_schema(spark):
    input_df = make_df(
        spark,
        "note string, factor float, age_days int",
        [("a", 1.5, 1), ("b", math.nan, 2)],
    )
    conformed_df = conform_to_schema(input_df, "lag_factors")
    assert conformed_df.dtypes == [("age_days", "bigint"), ("factor", "double")]
    assert_rows_equal(conformed_df, [(1, 1.5), (2, None)])


def test_schema_error_lists_all_invalid_columns(spark):
    with pytest.raises(
        SchemaError,
        match="lag_factors: column 'age_days' is missing; column 'factor' is string",
    ):
        conform_to_schema(make_df(spark, "factor string", []), "lag_factors")


def test_only_latest_valid_download_is_used(spark):
    files = [
        make_feed_file(9, "slack", "m;s\n2020M01;1\n2019M12;1", fetched="2025-01-01"),
        make_feed_file(1, "slack", "m;s\n2020M01;2", fetched="2025-02-01"),
        make_feed_file(2, "slack", "m;s\n2020M01;3", fetched="2025-02-01"),
        make_feed_file(3, "slack", "m;extra;s\n2020M01;0;4", fetched="2025-03-01"),
        make_feed_file(4, "slack", None, fetched="2025-03-01"),
        make_feed_file(5, "unknown", "m;s\n2020M01;5"),
        make_feed_file(6, "slack", "m;s\n2020M01;6", area=2, fetched="2025-01-01"),
        make_feed_file(7, "slack", "header;only", area=2, fetched="2025-02-01"),
    ]
    assert_rows_equal(
        parse_feed_series(tables(spark, feed_files=files)["feed_files"]),
        [(1, "slack", JANUARY, 3.0, 2)],
    )


def test_last_valid_line_per_month_is_kept(spark):
    slack_csv = (
        '\N{BYTE ORDER MARK}\r\n2020M09;9\r\n2020M01;1\r\n\r\n" 2020M1 "; 1.234,5 \r\n'
    )
    slack_csv += "2020M01;7;7\r\n2020M02;2\n2020M02;.."
    hours_csv = 'm;s;u;h\n2020M01;Alls;"h; week";38.5\n2020M01;Konur;h;30.0\n2020M02;alls;h;1\n2020M02;;h;1'
    stays_csv = "y;m;n\n2020;Janúar;12.5\n2020;Febrúar;1,5\n2020;mars;3\n2020;Samtals;9"
    files = [
        make_feed_file(1, "slack", slack_csv),
        make_feed_file(2, "hours", hours_csv),
        make_feed_file(3, "stays", stays_csv),
    ]
    assert_rows_equal(
        parse_feed_series(tables(spark, feed_files=files)["feed_files"]).select(
            "measure", "date", "value"
        ),
        [
            ("slack", JANUARY, 1234.5),
            ("slack", FEBRUARY, None),
            ("hours_x10", JANUARY, 385.0),
            ("stays", JANUARY, 12.5),
            ("stays", FEBRUARY, None),
        ],
    )


def test_read_tolerates_misnamed_and_corrupt_landed_files(spark, folder):
    # These files are deliberately misnamed and corrupted.
    Path(folder.path, "stray.csv").write_bytes(b"m;s\n2020M01;1")
    Path(folder.path, "1_1_soon_slack.csv").write_bytes(
        b"M\xe1n;s\n\x00\xff\n2020M02;2"
    )
    assert_rows_equal(
        landed_feed_cells(spark, folder.path),
        [(1, "slack", FEBRUARY, None, "slack", 2.0)],
    )


def test_first_link_with_exact_suffix_is_selected(spark):
    hrefs = ["/a.pdf", "/b.XLSX", "/c.xlsx?v=2", "/d.xlsx", "/e.xlsx", "/d.xlsx"]
    html = "".join(f'<a href="{href}">' for href in hrefs)
    pages = [
        (1, "https://example.com/x/y", html),
        (2, "https://example.com", html),
        (3, "u", "<p>"),
        (4, "u", None),
    ]
    expected_link = (3, 4, "https://example.com/d.xlsx")
    assert_rows_equal(
        get_first_links(tables(spark, link_pages=pages)["link_pages"]),
        [
            (1, *expected_link),
            (2, *expected_link),
            (3, 0, None, None),
            (4, 0, None, None),
        ],
    )


def test_only_numeric_cells_within_range_are_read(spark):
    shared_strings_xml = "<si><r><t>2000</t></r><r><t>M02</t></r><rPh><t>hint</t></rPh></si><si><t>12</t></si>"
    rows_xml = """
        <row r="1"><c r="B1"><v>1</v></c></row>
        <row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t>inline</t></is></c>
                   <c r="D2"><v>36557</v></c><c r="E2"/></row>
        <row><c r="A3"><v>2</v></c><c><v>3</v></c><c t="n"><f>B3+1</f><v>4</v></c><c><v>5e0</v></c><c><v>0</v></c>
             <c r="AA3"><v>6</v></c><c r="AB3"><v>7</v></c></row>
        <row r="4"><c r="B4" t="s"><v>1</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c t="str"><v>8</v></c>
                   <c><f>1+1</f></c><c><v/></c></row>
        <row r="5"><c r="B5"><v>9</v></c></row>
    """
    workbooks_df = tables(
        spark, workbooks=[("u", workbook(rows_xml, shared_strings_xml, n_sheets=2))]
    )["workbooks"]
    assert_rows_equal(
        read_range_cells(workbooks_df, SheetRange.of(2, "B2:AA4")).drop("url"),
        [
            (3, 2, "2000M02", 3.0),
            (3, 3, "inline", 4.0),
            (3, 4, "36557", 5.0),
            (3, 5, None, 0.0),
            (3, 27, None, 6.0),
        ],
    )


def test_corrupt_workbooks_yield_no_cells(spark):
    valid_file = make_counts_workbook([1])
    # These files are deliberately corrupted.
    corrupt_files = [
        None,
        b"",
        valid_file[:-30],
        make_zip({"a": "b"}),
        workbook("<row>"),
        workbook("", n_sheets=4),
    ]
    workbooks_df = tables(
        spark,
        workbooks=[
            (str(n), file) for n, file in enumerate([valid_file, *corrupt_files])
        ],
    )["workbooks"]
    assert_rows_equal(
        read_range_cells(workbooks_df, SheetRange.of(5, "D6:XO8")),
        [("0", 7, 4, None, 1.0)],
    )


@pytest.mark.parametrize(("sheet", "cells"), [(0, "A1:B2"), (1, "A1"), (1, "a1:b2")])
def test_malformed_range_raises_value_error(sheet, cells):
    with pytest.raises(ValueError, match="expected a sheet number"):
        SheetRange.of(sheet, cells)


def test_registered_unemployed_counts_are_dated_by_position_with_no_link_fallback(
    spark,
):
    rows_xml = '<row r="7"><c r="D7"><v>10</v></c><c/><c><v>30</v></c></row><row r="8"><c r="D8"><v>40</v></c></row>'
    link = '<a href="/w.xlsx">'
    dead_link = '<a href="/gone.xlsx">'
    pages = [
        (1, "http://a.example/", link),
        (2, "http://a.example/", link),
        (3, "http://a.example/", dead_link + link),
    ]
    source = tables(
        spark,
        link_pages=pages,
        workbooks=[("http://a.example/w.xlsx", workbook(rows_xml))],
    )
    assert_rows_equal(
        extract_registered_unemployed(source["link_pages"], source["workbooks"]).drop(
            "url"
        ),
        [
            (area, month(f"2000-0{n}"), count)
            for area in (1, 2)
            for n, count in [(2, 10.0), (3, 30.0), (4, 40.0)]
        ],
    )


def test_archives_yield_only_complete_records(spark):
    entries = {
        "a.csv": '\N{BYTE ORDER MARK}OBS_VALUE,note,Ref_Area,time_period\r\n1.5,"x\r\ny, ""q""","A, B",2020-01\r\n',
        "b/c.csv": f"ref_area,time_period,obs_value,note\n X ,,NaN,{'n' * 200_000}\nshort,1\n\ntoo,long,1,2,3\n",
        "latin.csv": b"ref_area,time_period,obs_value\n\xd0,2020,-2",
        "lacks.csv": "ref_area,time_period,amount\nA,2020-01,1",
        "empty.csv": "",
        "other.txt": "ref_area,time_period,obs_value\nA,2020-01,1",
    }
    valid_zip = make_zip(entries, zipfile.ZIP_STORED)
    # These files are deliberately corrupted.
    corrupt_archives = [
        ("null", None),
        ("cut", valid_zip[:500]),
        ("garbled", valid_zip.replace(b"2020,-2", b"2020,-3")),
    ]
    archives_df = tables(
        spark,
        rate_archives=[("u", valid_zip), ("bare", make_zip({})), *corrupt_archives],
    )["rate_archives"]
    assert_rows_equal(
        read_archive_observations(archives_df),
        [
            ("u", "A, B", "2020-01", 1.5),
            ("u", " X ", None, None),
            ("u", "\N{REPLACEMENT CHARACTER}", "2020", -2.0),
        ],
    )
    assert_rows_equal(
        summarize_archives(archives_df),
        [
            ("u", True, 3),
            ("bare", True, 0),
            *[(url, False, 0) for url, _ in corrupt_archives],
        ],
    )


def test_corruption_outside_data_entries_drops_no_values_and_audit_matches_scans(spark):
    # These files are deliberately restructured and corrupted.
    sheet_xml = '<row r="6"><c r="D6" t="s"><v>0</v></c></row><row r="7"><c r="D7"><v>5</v></c></row><row r="9"/><!--end-->'
    with zipfile.ZipFile(
        io.BytesIO(workbook(sheet_xml, "<si><t>2000M02</t></si>"))
    ) as valid_zip:
        parts = {
            name: valid_zip.read(name).decode() for name in valid_zip.namelist()
        } | {"readme.txt": "notes"}
    rels_xml = '<Relationships><Relationship Id="s" Type="urn:types/sharedStrings" Target="/texts.xml"/>'
    relocated_parts = {
        name.replace("xl/sharedStrings", "texts"): text.replace(
            "<Relationships>", rels_xml
        )
        for name, text in parts.items()
    }
    uncompressed_zip = make_zip(parts, zipfile.ZIP_STORED)
    readable_workbooks = {
        "moved": (make_zip(relocated_parts), "2000M02"),
        "bad_readme": (uncompressed_zip.replace(b"notes", b"nodes"), "2000M02"),
        "bad_strings": (uncompressed_zip.replace(b"2000M02", b"2000M03"), None),
        "bad_index": (workbook(sheet_xml), None),
    }
    rates_csv = f'"{"h" * 200_000}\n""",ref_area,"TIME_period",obs_value\n,A,2020-01,1'
    archive = make_zip(
        {"readme.txt": "notes", "a.csv": rates_csv}, zipfile.ZIP_STORED
    ).replace(b"notes", b"nodes")
    files = {name: content for name, (content, _) in readable_workbooks.items()} | {
        "bad_sheet": uncompressed_zip.replace(b"-end", b"-and")
    }
    source = tables(
        spark,
        workbooks=[(f"http:{name}.xlsx", content) for name, content in files.items()],
        link_pages=[
            (area, "u", f"<a href=http:{name}.xlsx>") for area, name in enumerate(files)
        ],
        rate_archives=[("rates", archive)],
        dataset_catalog=[("any", None, "rates")],
    )
    expected_cells = [
        (f"http:{name}.xlsx", 7, 4, header, 5.0)
        for name, (_, header) in readable_workbooks.items()
    ]
    assert_rows_equal(document_intake.scan_xlsx_range(spark, source), expected_cells)
    assert_rows_equal(
        document_intake.scan_flat_archive(spark, source),
        [("rates", "A", "2020-01", 1.0)],
    )
    assert_rows_equal(
        document_intake.document_intake_audit(spark, source).select(
            "url", "status", "n_values"
        ),
        [
            *[(cell[0], "ok", 1) for cell in expected_cells],
            ("http:bad_sheet.xlsx", "unreadable", 0),
            ("rates", "ok", 1),
        ],
    )


def test_corrupt_archive_yields_no_records_even_when_too_large_to_buffer(spark):
    valid_zip = make_zip({"a.csv": "a\n" + "1\n" * 50_000 + "last"}, zipfile.ZIP_STORED)
    # This file is deliberately corrupted.
    archives_df = tables(
        spark, rate_archives=[("u", valid_zip.replace(b"last", b"lost"))]
    )["rate_archives"]
    assert (
        read_archive_records(archives_df, ["a"], block_characters=100).collect() == []
    )


@pytest.mark.parametrize("block_characters", [1, 7, 2**20])
def test_archive_records_match_csv_module_for_any_block_size(spark, block_characters):
    rng = random.Random(block_characters)
    fragments = ["x", "ð ", ",", ",", '"', '""', "\n", "\r\n"]
    texts = {str(n): "".join(rng.choices(fragments, k=60)) for n in range(200)}
    source = tables(
        spark,
        rate_archives=[
            (url, make_zip({"a.csv": "a,b\n" + text})) for url, text in texts.items()
        ],
    )
    records = [
        (url, *record)
        for url, text in texts.items()
        for record in csv.reader(io.StringIO(text, newline=""))
    ]
    assert_rows_equal(
        read_archive_records(source["rate_archives"], ["a", "b"], block_characters),
        [record for record in records if len(record) == 3],
    )


def test_large_archive_is_fully_parsed_across_multiple_partitions(spark):
    source = tables(
        spark,
        rate_archives=[
            ("u", make_rate_archive(*[f"A,2020-01,{n}" for n in range(50_000)]))
        ],
    )
    records_df = read_archive_records(
        source["rate_archives"], ["obs_value"], block_characters=10_000
    )
    records_pdf = records_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(records_pdf.obs_value.astype(int)) == list(range(50_000))
    assert records_pdf.task.value_counts(normalize=True).max() < 0.3
