"""Split a CSV text stream into blocks of complete records that Spark can distribute and parse.

Only one block is buffered at a time. An oversized record, such as one where an unclosed quote runs to the end of
the file, is streamed field by field instead and emitted with its unselected fields left empty.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple, TextIO

from monthwise.functions import delimited

_COMPLETE_RECORDS_PATTERN = re.compile(
    rf"(?:(?:{delimited.CSV_RECORD_PATTERN})?\r?\n)*+"
)
_QUOTE = re.compile('"')
_INSIDE_QUOTES = re.compile(delimited.QUOTED_CONTENT_PATTERN)
_OUTSIDE_QUOTES = re.compile(r".[^,\r\n]*+")
_FIELD_END = re.compile(r",|\r?\n|")
_LINE_ENDINGS = ("\n", "\r\n")


class HeaderLayout(NamedTuple):
    """A header's field count and the positions of the selected columns."""

    n_fields: int
    positions: list[int]


class CsvBlockReader:
    """Buffered RFC 4180 reader that loads `block_size` characters at a time. Call `layout` first, then `blocks`."""

    def __init__(self, text: TextIO, block_size: int):
        self._text, self._size = text, block_size
        self._held, self._at = "", 0

    def layout(self, columns: Sequence[str]) -> HeaderLayout | None:
        """Read the header and locate the first field with each lowercase name. Return None if any is missing."""
        while self._ahead(2).startswith(_LINE_ENDINGS):
            self._take(_FIELD_END)
        # Truncate to a length that no selected name can reach, even when quoted with every character escaped.
        truncate_length = 2 * max(map(len, columns)) + 3
        positions, n_fields = {}, 0
        for n_fields, chunks in enumerate(self._fields(), start=1):
            raw_name = ""
            for chunk in chunks:
                raw_name = (raw_name + chunk)[:truncate_length]
            (name,) = delimited.parse_csv_header_names(raw_name.lower())
            if name in columns:
                positions.setdefault(name, n_fields - 1)
        return (
            HeaderLayout(n_fields, [positions[name] for name in columns])
            if set(columns) <= set(positions)
            else None
        )

    def blocks(self, layout: HeaderLayout) -> Iterator[str]:
        """Yield blocks of the records after the header. Only selected fields can make a block exceed `block_size`."""
        while self._ahead(self._size):
            yield self._take(_COMPLETE_RECORDS_PATTERN) or self._wanted_part(layout)

    def _wanted_part(self, layout: HeaderLayout) -> str:
        """Return the next record with unselected fields left empty, or an empty string if its field count is wrong.

        The count is only known at the end of the record, so selected fields are buffered compressed, as in the archive.
        """
        compressed_fields, n_fields = {}, 0
        for n_fields, chunks in enumerate(self._fields(), start=1):
            for chunk in chunks:
                if n_fields - 1 in layout.positions:
                    compressed_fields.setdefault(n_fields - 1, []).append(
                        zlib.compress(chunk.encode())
                    )
        if n_fields != layout.n_fields:
            return ""
        return b",".join(
            b"".join(map(zlib.decompress, compressed_fields.get(i, ())))
            for i in range(n_fields)
        ).decode()

    def _fields(self) -> Iterator[Iterator[str]]:
        """Yield the next record's raw fields as chunk iterators. Exhaust each one before advancing to the next."""
        yield self._field()
        while self._take(_FIELD_END) == ",":
            yield self._field()

    def _field(self) -> Iterator[str]:
        if self._ahead(1) == '"':
            yield self._take(_QUOTE)
            while self._ahead(2) and (chunk := self._take(_INSIDE_QUOTES)):
                yield chunk
        while (lookahead := self._ahead(2)) and not lookahead.startswith(
            (",", *_LINE_ENDINGS)
        ):
            yield self._take(_OUTSIDE_QUOTES)

    def _ahead(self, count: int) -> str:
        """Peek at the next `count` characters without consuming them. Returns fewer only at the end of the stream."""
        if len(self._held) - self._at < count:
            remaining = self._held[self._at :]
            self._held, self._at = (
                remaining + self._text.read(max(count, self._size) - len(remaining)),
                0,
            )
        return self._held[self._at : self._at + count]

    def _take(self, pattern: re.Pattern) -> str:
        match = pattern.match(self._held, self._at)
        self._at = match.end()
        return match[0]
