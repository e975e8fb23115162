"""Reference parsers for HTML pages, workbooks, archives and column headers, built on the standard library."""

import csv
import io
import re
import unicodedata
import zipfile
from html.parser import HTMLParser
from itertools import count, product
from string import ascii_uppercase
from xml.dom import minidom

COLUMN_LETTERS = [
    "".join(letters)
    for size in (1, 2, 3)
    for letters in product(ascii_uppercase, repeat=size)
]
_COLUMN_NUMBERS = {
    letters: number for number, letters in enumerate(COLUMN_LETTERS, start=1)
}


def links(html: str | None) -> list[str]:
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            hrefs.extend(
                [value or "" for name, value in attrs if tag == "a" and name == "href"][
                    :1
                ]
            )

    AnchorParser().feed(html or "")
    return hrefs


def is_zip(file_bytes: bytes | None) -> bool:
    return file_bytes is not None and zipfile.is_zipfile(io.BytesIO(file_bytes))


def _text(element, tag: str) -> str:
    return "".join(
        child.data
        for node in element.getElementsByTagName(tag)
        for child in node.childNodes
    )


def parse_workbook_cells(file_bytes: bytes | None) -> list[tuple]:
    """Return `(row_no, col_no, header, value)` for each numeric cell in D7:XO8 of the fifth tab."""
    if not is_zip(file_bytes):
        return []

    def read_elements(part_name: str, tag: str):
        return minidom.parseString(
            zipfile.ZipFile(io.BytesIO(file_bytes)).read(part_name)
        ).getElementsByTagName(tag)

    tabs = read_elements("xl/workbook.xml", "sheet")
    if len(tabs) < 5:
        return []
    (target,) = [
        relationship.getAttribute("Target")
        for relationship in read_elements("xl/_rels/workbook.xml.rels", "Relationship")
        if relationship.getAttribute("Id") == tabs[4].getAttribute("r:id")
    ]
    shared_strings = [
        _text(string, "t") for string in read_elements("xl/sharedStrings.xml", "si")
    ]
    headers, numeric_cells = {}, []
    for cell in read_elements("xl/" + target.removeprefix("/xl/"), "c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        column, cell_type, raw_value = (
            _COLUMN_NUMBERS[letters],
            cell.getAttribute("t"),
            _text(cell, "v"),
        )
        if row == "6":
            headers[column] = (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else _text(cell, "t") or raw_value
            ) or None
        elif (
            row in ("7", "8")
            and 4 <= column <= 639
            and cell_type in ("", "n")
            and raw_value
        ):
            numeric_cells.append((int(row), column, float(raw_value)))
    return [
        (row, column, headers.get(column), value)
        for row, column, value in sorted(numeric_cells)
    ]


def parse_archive_observations(file_bytes: bytes | None) -> list[tuple]:
    """`(ref_area, time_period, obs_value)` of every complete record."""
    if not is_zip(file_bytes):
        return []
    archive = zipfile.ZipFile(io.BytesIO(file_bytes))
    observations = []
    for name in filter(lambda name: name.endswith(".csv"), archive.namelist()):
        for record in csv.DictReader(
            io.StringIO(archive.read(name).decode(), newline="")
        ):
            if None in record or None in record.values():
                continue
            record = {column.lower(): text for column, text in record.items()}
            if {"ref_area", "time_period", "obs_value"} <= set(record):
                number_match = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", record["obs_value"])
                observations.append(
                    (
                        record["ref_area"] or None,
                        record["time_period"] or None,
                        number_match and float(number_match[0]),
                    )
                )
    return observations


def clean_names(names: list[str]) -> list[str]:
    unique_names = []
    for name in names:
        name = (
            unicodedata.normalize("NFD", name.lower())
            .replace("ð", "d")
            .replace("þ", "th")
            .replace("æ", "ae")
        )
        name = "".join(
            char for char in name if not unicodedata.category(char).startswith("M")
        )
        name = "_".join(re.findall("[a-z0-9]+", name))
        name = name if name[:1].isalpha() else "x" + name
        candidates = (name if n == 1 else f"{name}_{n}" for n in count(1))
        unique_names.append(
            next(candidate for candidate in candidates if candidate not in unique_names)
        )
    return unique_names
