"""Read a single sheet's cell range from many XLSX workbooks in parallel."""

import math
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from monthwise.sources.containers import (
    CORRUPT_FILE_ERRORS,
    map_containers,
    drain_entry,
)

_CELLS_SCHEMA = (
    "cells array<struct<row_no int, col_no int, header string, value double>>"
)
_PARSE_ERRORS = (LookupError, ValueError, ElementTree.ParseError)


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


@dataclass(frozen=True)
class SheetRange:
    """A rectangular cell range whose first row contains headers. Sheet, row and column numbers are 1-based."""

    sheet: int
    rows: range
    columns: range

    @classmethod
    def of(cls, sheet: int, cell_range: str) -> "SheetRange":
        """Create a range from a sheet's position in tab order and an A1-style reference such as `D6:XO8`."""
        match = re.fullmatch(r"([A-Z]+)([0-9]+):([A-Z]+)([0-9]+)", cell_range)
        if sheet < 1 or match is None:
            raise ValueError(
                f"expected a sheet number from 1 and a range like 'D6:XO8', got {sheet} and {cell_range!r}"
            )
        left, top, right, bottom = match.groups()
        return cls(
            sheet,
            range(int(top), int(bottom) + 1),
            range(_column_number(left), _column_number(right) + 1),
        )


def _resolve_relationship_target(
    workbook: zipfile.ZipFile, predicate: Callable[[Element], bool], default: str = ""
) -> str:
    """Return the target path of the first workbook relationship matching `predicate`. Part names are arbitrary."""
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    target = next(
        (rel.get("Target", "") for rel in relationships if predicate(rel)), default
    )
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _resolve_sheet_part(workbook: zipfile.ZipFile, sheet: int) -> str:
    """Return the path of a sheet's XML part. Reordering tabs does not rename their parts."""
    sheet_element = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[sheet - 1]
    rel_id = {name.rpartition("}")[2]: value for name, value in sheet_element.items()}[
        "id"
    ]
    return _resolve_relationship_target(workbook, lambda rel: rel.get("Id") == rel_id)


def _read_shared_strings(workbook: zipfile.ZipFile) -> dict[str, Element]:
    """Return shared strings by index. Only headers use them, so a missing or corrupt part does not affect values."""
    part = _resolve_relationship_target(
        workbook,
        lambda rel: rel.get("Type", "").endswith("/sharedStrings"),
        "sharedStrings.xml",
    )
    try:
        return {
            str(index): element
            for index, element in enumerate(ElementTree.fromstring(workbook.read(part)))
        }
    except (*_PARSE_ERRORS, *CORRUPT_FILE_ERRORS):
        return {}


def _iter_range_cells(
    workbook: zipfile.ZipFile, bounds: SheetRange
) -> Iterator[tuple[int, int, Element]]:
    """Yield `(row_no, col_no, element)` for each cell in the range. A cell with no address follows the previous one."""
    row_no = 0
    with workbook.open(_resolve_sheet_part(workbook, bounds.sheet)) as part:
        for _, row in ElementTree.iterparse(part):
            if row.tag.rpartition("}")[2] != "row":
                continue
            row_no, col_no = int(row.get("r", row_no + 1)), 0
            if row_no >= bounds.rows.stop:
                break
            for cell in row if row_no in bounds.rows else ():
                col_no = _column_number(cell.get("r", "")) or col_no + 1
                if col_no in bounds.columns:
                    yield row_no, col_no, cell
            row.clear()
        drain_entry(part)


def _read_cell_value(cell: Element) -> str | None:
    return cell.findtext(cell.tag.removesuffix("c") + "v") or None


def _read_header_text(cell: Element, shared_strings: dict[str, Element]) -> str | None:
    if cell.get("t") == "s" and _read_cell_value(cell):
        string_element = shared_strings.get(_read_cell_value(cell).strip(), ())
    elif cell.get("t") == "inlineStr" and len(cell):
        string_element = cell[-1]
    else:
        return _read_cell_value(cell)
    # Rich text is stored as runs. Phonetic hints (`rPh`) are stored alongside them but are not part of the text.
    runs = (run for run in string_element if not run.tag.endswith("rPh"))
    return (
        "".join(
            node.text or ""
            for run in runs
            for node in run.iter(cell.tag.removesuffix("c") + "t")
        )
        or None
    )


def _read_numeric_cells(
    workbook: zipfile.ZipFile, bounds: SheetRange, with_headers: bool
) -> list[tuple]:
    shared_strings = _read_shared_strings(workbook) if with_headers else {}
    headers, values = {}, {}
    for row_no, col_no, cell in _iter_range_cells(workbook, bounds):
        if row_no == bounds.rows.start:
            headers[col_no] = (
                _read_header_text(cell, shared_strings) if with_headers else None
            )
        elif cell.get("t", "n") == "n" and (raw_value := _read_cell_value(cell)):
            values[row_no, col_no] = float(raw_value)
    return [
        (*position, headers.get(position[1]), value)
        for position, value in sorted(values.items())
        if math.isfinite(value)
    ]


def read_ranges(
    workbooks: DataFrame, bounds: SheetRange, with_headers: bool = True
) -> DataFrame:
    """Return `(url, readable, cells)` per workbook, where `cells` lists the range's numeric cells in row-major order.

    Formulas use their cached result; blank, text, boolean and error cells are skipped. A workbook that is corrupt or
    lacks the sheet has no cells, whereas an unreadable header is just null. Output row size is bounded by the range
    size. Workbooks are parsed in their current partitions, so distribute them with `repartition_by_keys` first.
    """

    def parse_workbook(workbook: zipfile.ZipFile) -> list[dict]:
        try:
            return [{"cells": _read_numeric_cells(workbook, bounds, with_headers)}]
        except _PARSE_ERRORS:
            return [{"cells": []}]

    return map_containers(workbooks, parse_workbook, _CELLS_SCHEMA)


def read_range_cells(workbooks: DataFrame, bounds: SheetRange) -> DataFrame:
    """Return `(url, row_no, col_no, header, value)` for each numeric cell below the range's header row."""
    return read_ranges(workbooks, bounds).select("url", inline("cells"))
