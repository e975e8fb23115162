import csv
import io
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.sources.archives import read_archive_records
from monthwise.sources.records import HeaderLayout, CsvBlockReader
from tests.support.build import tables, make_zip
from tests.support.compare import assert_rows_equal

CSV_FRAGMENTS = ["x", "ð ", ",", ",", '"', '""', "\n", "\r\n"]
CSV_LINE = "Iceland,2020-01,1.5,\n"


def parse_csv_records(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline="")))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=60).map("".join),
    st.integers(1, 30),
)
def test_selected_fields_of_complete_records_are_preserved_for_any_block_size(
    text, block_size
):
    reader = CsvBlockReader(
        io.StringIO('\r\n\n"C",b,a\r\n' + text, newline=""), block_size
    )
    layout = reader.layout(["a", "c"])
    assert layout == HeaderLayout(3, [2, 0])
    records = [
        record for block in reader.blocks(layout) for record in parse_csv_records(block)
    ]
    assert [row[::2] for row in records if len(row) == 3] == [
        row[::2] for row in parse_csv_records(text) if len(row) == 3
    ]


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        ("", None),
        ("b", None),
        ("a" * 50, None),
        ('"b,a', None),
        ('"a\n",A,a,', HeaderLayout(4, [1])),
        ("a" * 50 + ',"a"', HeaderLayout(2, [1])),
    ],
)
def test_column_resolves_to_first_matching_header_field(header, expected):
    assert CsvBlockReader(io.StringIO(header), 4).layout(["a"]) == expected


# These inputs are deliberately malformed. Each defect merges all subsequent lines into a single record.
@pytest.mark.parametrize(
    ("start", "line", "expected"),
    [
        (
            'area,month,rate,remark\nNorway,2020-01,2,"open',
            CSV_LINE,
            [["Norway", "", "2", ""]],
        ),
        (
            'area,month,rate,remark\nNorway,2020-01,2,\n"open',
            CSV_LINE,
            [["Norway", "2020-01", "2", ""]],
        ),
        ("area,month,rate,remark\n", "x" * 500 + CSV_LINE.replace("\n", "\r"), []),
        ('area,month,rate,"remark\n', CSV_LINE, []),
    ],
    ids=[
        "quote in a remark",
        "quote in a wanted field",
        "no line feeds",
        "quote in the header",
    ],
)
def test_unterminated_record_is_not_fully_buffered(start, line, expected):
    content = (start + line * (20_000_000 // len(line))).encode()
    reader = CsvBlockReader(
        io.TextIOWrapper(io.BytesIO(content), encoding="utf-8", newline=""), 2**16
    )
    tracemalloc.start()
    try:
        blocks = list(reader.blocks(reader.layout(["area", "rate"])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [
        record for block in blocks for record in parse_csv_records(block)
    ] == expected
    assert peak_bytes < len(content) // 10


def test_long_fields_do_not_drop_records_or_truncate_selected_values(spark):
    long_value = 'a "quoted" word,\r\nð\r' * 500
    quoted_value = '"' + long_value.replace('"', '""') + '"'
    text = f"area,remark,rate\nA,{quoted_value},1\n{quoted_value},,2\nB,{quoted_value}\nC\rD,,3"
    archives_df = tables(spark, rate_archives=[("u", make_zip({"a.csv": text}))])[
        "rate_archives"
    ]
    for block_size in (3, 1000, 2**20):
        records_df = read_archive_records(archives_df, ["area", "rate"], block_size)
        assert_rows_equal(
            records_df, [("u", "A", "1"), ("u", long_value, "2"), ("u", "C\rD", "3")]
        )
