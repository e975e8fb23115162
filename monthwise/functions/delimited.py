"""Split a column of delimited text into lines, records and fields.

Spark's CSV reader pads short lines and discards line numbers, but field counts and line numbers both determine which
values are used. Two dialects are supported, and in both a double-quoted field may contain delimiters and doubled quotes:

* Feeds are semicolon-delimited, may pad fields with spaces, and have no multiline fields.
* Bulk datasets follow RFC 4180 (the `csv_` functions): commas, significant spaces, line breaks inside quotes.

Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    locate,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_HEADER_PREFIX_PATTERN = rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+"
QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'"{QUOTED_CONTENT_PATTERN}"?'

# A quote opens a quoted field only at the start of a field. Anywhere else it is a literal character.
CSV_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
_CSV_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"


def unquote_field(raw_field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    quote = lit('"')
    quoted_content = regexp_extract(raw_field, rf'\A"({QUOTED_CONTENT_PATTERN})', 1)
    suffix = regexp_replace(raw_field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
    # Fast path: nearly all quoted fields contain only the two enclosing quotes and need no regex.
    return (
        when(~raw_field.startswith(quote), raw_field)
        .when(locate('"', raw_field, 2) == length(raw_field), replace(raw_field, quote))
        .otherwise(concat(replace(quoted_content, lit('""'), quote), suffix))
    )


def split_text_lines(text: Column) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def header_line(text: Column) -> Column:
    """Return the first non-empty line without a byte-order mark, or an empty string if there is none."""
    return regexp_extract(
        text, _HEADER_PREFIX_PATTERN + r"((?:[^\r\n]++|\r(?!\n))*+)", 1
    )


def header_line_number(text: Column) -> Column:
    """Return the 1-based line number of the header."""
    return regexp_count(regexp_extract(text, _HEADER_PREFIX_PATTERN, 0), lit(r"\n")) + 1


def split_raw_fields(line: Column) -> Column:
    """Split a feed line into raw fields, preserving quotes and padding."""
    return regexp_extract_all(
        concat(lit(";"), line), lit(rf";((?: *+{_QUOTED_FIELD_PATTERN})?+[^;]*+)"), 1
    )


def field_text(raw_field: Column) -> Column:
    """Unquote a raw feed field, trimming spaces both outside and inside the quotes."""
    return trim(unquote_field(trim(raw_field)))


def parse_header_names(text: Column) -> Column:
    """Parse the column names from a feed file's header."""
    return transform(split_raw_fields(header_line(text)), field_text)


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records without line endings."""
    return regexp_extract_all(text, lit(CSV_RECORD_PATTERN), 0)


def split_csv_raw_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def parse_csv_header_names(record: str) -> list[str]:
    """Parse a CSV header record with the same patterns in plain Python, for tasks that already hold the text."""
    quoted_pattern = re.compile(rf'\A"({QUOTED_CONTENT_PATTERN})"?')
    raw_fields = re.findall(_CSV_FIELD_PATTERN, "," + record)
    return [
        quoted_pattern.sub(lambda match: match[1].replace('""', '"'), field)
        for field in raw_fields
    ]
