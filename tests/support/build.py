"""Builders for small test inputs. All generated data is synthetic."""

import io
import zipfile
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.sources.inputs import SCHEMAS
from monthwise.window import shift_months
from tests.support.slow_documents import COLUMN_LETTERS

_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def month(text: str) -> date:
    """Parse a `YYYY-MM` string as the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def tables(spark: SparkSession, **rows_by_name) -> dict[str, DataFrame]:
    """Build input DataFrames with their declared schemas, for use as a job's source."""
    return {
        name: make_df(spark, SCHEMAS[name], rows) for name, rows in rows_by_name.items()
    }


def evaluate_expression(
    spark: SparkSession, column_fn, values, data_type: str = "string"
) -> list:
    """Apply a single-column function to each value and return the results in input order."""
    df = make_df(spark, f"n int, value {data_type}", enumerate(values))
    result: Column = column_fn(col("value"))
    return [
        value
        for _, value in sorted(df.select("n", result).collect(), key=lambda row: row[0])
    ]


def make_monthly_rows(key, start_month: str, values, step: int = 1) -> list[tuple]:
    """Build `(key, date, value)` rows starting at `start_month`. An Ellipsis value skips its month."""
    return [
        (
            key,
            shift_months(month(start_month), n * step),
            None if value is None else float(value),
        )
        for n, value in enumerate(values)
        if value is not ...
    ]


def observed(rows) -> list[tuple]:
    """Convert `make_monthly_rows` output to stored series rows, timestamped at the start of each month."""
    return [(key, datetime(day.year, day.month, 1), value) for key, day, value in rows]


def record(
    member,
    period,
    status="A",
    age=30,
    employer=1,
    wage=100,
    received: str | None = None,
) -> tuple:
    return member, period, status, age, employer, wage, parse_timestamp(received)


def make_feed_file(
    file_id: int,
    feed: str,
    text: str | None,
    area: int = 1,
    fetched: str = "2025-08-10",
) -> tuple:
    return file_id, feed, area, parse_timestamp(fetched), text


def make_feed_text(start_month: str, *columns) -> str:
    """Build feed text with period codes starting at `start_month` and one integer column per item in `columns`."""
    lines = [
        ";".join([f"{shift_months(month(start_month), n):%YM%m}", *map(str, cells)])
        for n, cells in enumerate(zip(*columns, strict=True))
    ]
    return "\n".join([";".join("h" * (len(columns) + 1)), *lines])


def make_zip(
    entries: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in entries.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_rate_archive(*records: str) -> bytes:
    return make_zip(
        {"rates.csv": "\n".join(["ref_area,time_period,obs_value", *records])}
    )


def workbook(rows_xml: str, shared_strings_xml: str = "", n_sheets: int = 5) -> bytes:
    """Build an XLSX workbook with the rows in its last tab. Sheet files are numbered in reverse tab order."""
    sheet_ids = range(n_sheets, 0, -1)
    tabs = "".join(
        f'<sheet name="S{n}" sheetId="{n}" r:id="rId{n}"/>' for n in sheet_ids
    )
    relationships = "".join(
        f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml"/>'
        for n in sheet_ids
    )
    dummy_row = '<row r="7"><c r="D7"><v>-1</v></c></row>'
    sheets = {
        f"xl/worksheets/sheet{n}.xml": (
            f"<worksheet {_SHEET_NAMESPACE}><sheetData>{rows_xml if n == 1 else dummy_row}</sheetData></worksheet>"
        )
        for n in sheet_ids
    }
    return make_zip(
        {
            "xl/workbook.xml": f'<workbook {_SHEET_NAMESPACE} xmlns:r="urn:links"><sheets>{tabs}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
            "xl/sharedStrings.xml": f"<sst {_SHEET_NAMESPACE}>{shared_strings_xml}</sst>",
            **sheets,
        }
    )


def make_counts_workbook(counts) -> bytes:
    """Build a workbook with the counts in a single row starting at cell D7."""
    cells = "".join(
        f'<c r="{COLUMN_LETTERS[n]}7"><v>{count}</v></c>'
        for n, count in enumerate(counts, start=3)
    )
    return workbook(f'<row r="7">{cells}</row>')
