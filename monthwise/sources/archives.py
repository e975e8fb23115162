"""Readers for bulk datasets: a catalogue of URLs, and zipped flat CSV files with one observation per record.

A single archive can hold most of a dataset, and ZIP entries are not splittable. The task that reads an archive
therefore only decompresses it and splits the text into blocks on record boundaries. Blocks from large archives are
repartitioned before parsing, while blocks from small archives are parsed without a shuffle.
"""

import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import IO

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode_outer,
    get,
    length,
    lit,
    nullif,
    size,
)

from monthwise.functions import delimited
from monthwise.functions.numbers import parse_plain_number
from monthwise.operators.columns import with_pushdown_barrier
from monthwise.operators.skew import repartition_by_keys, repartition_and_filter_files
from monthwise.sources.containers import map_containers, drain_entry
from monthwise.sources.records import CsvBlockReader

OBSERVATION_COLUMNS = ("ref_area", "time_period", "obs_value")
BLOCK_SIZE_CHARS = 2**20

_MAX_BLOCKS_IN_MEMORY = 32


def _iter_entry_blocks(
    entry: IO[bytes], columns: Sequence[str], block_size: int
) -> Iterator[dict]:
    """Yield the text blocks after an entry's header with the column positions, or nothing if a column is missing."""
    with io.TextIOWrapper(
        entry, encoding="utf-8-sig", errors="replace", newline=""
    ) as stream:
        reader = CsvBlockReader(stream, block_size)
        if layout := reader.layout(columns):
            yield from (
                {**layout._asdict(), "text": block} for block in reader.blocks(layout)
            )
        drain_entry(entry)


def _blocks(
    archive: zipfile.ZipFile, columns: Sequence[str], block_size: int
) -> Iterable[dict]:
    """Return the numbered blocks of all CSV entries, raising if any entry fails its checksum."""
    entries = [entry for entry in archive.infolist() if entry.filename.endswith(".csv")]
    entry_blocks = chain.from_iterable(
        _iter_entry_blocks(archive.open(entry), columns, block_size)
        for entry in entries
    )
    blocks = (
        {"block_no": block_no, **block} for block_no, block in enumerate(entry_blocks)
    )
    if sum(entry.file_size for entry in entries) <= _MAX_BLOCKS_IN_MEMORY * block_size:
        return list(blocks)
    # The text is too large to buffer until every checksum is verified, so verify them in a separate pass.
    for entry in entries:
        with archive.open(entry) as stream:
            drain_entry(stream)
    return blocks


def _parse_archives(
    archives: DataFrame,
    columns: Sequence[str],
    block_characters: int = BLOCK_SIZE_CHARS,
) -> DataFrame:
    """Return one row per record with its raw `fields`, and at least one row per archive.

    `fits` is true when the record has the same number of fields as its header.
    """

    def extract_blocks(df: DataFrame) -> DataFrame:
        block_schema = "block_no int, n_fields int, positions array<int>, text string"
        return map_containers(
            df,
            lambda archive: _blocks(archive, columns, block_characters),
            block_schema,
        )

    flagged = with_pushdown_barrier(
        archives,
        is_large=coalesce(length("file_bytes"), lit(0)) > block_characters // 8,
    )
    small_archive_blocks = extract_blocks(flagged.filter("NOT is_large"))
    large_archive_blocks = extract_blocks(flagged.filter("is_large"))
    blocks = small_archive_blocks.union(
        repartition_by_keys(large_archive_blocks, "url", "block_no")
    )
    records = blocks.withColumn(
        "record", explode_outer(delimited.split_csv_records(col("text")))
    )
    parsed = with_pushdown_barrier(
        records, fields=delimited.split_csv_raw_fields(col("record"))
    )
    return parsed.withColumn("fits", size("fields") == col("n_fields"))


def read_archive_records(
    archives: DataFrame,
    columns: Sequence[str],
    block_characters: int = BLOCK_SIZE_CHARS,
) -> DataFrame:
    """Return `url` and the given lower-case `columns` as strings for each complete record in the readable archives."""
    records = _parse_archives(archives, columns, block_characters).filter("fits")
    field_exprs = {
        name: delimited.unquote_field(get("fields", get("positions", i)))
        for i, name in enumerate(columns)
    }
    return with_pushdown_barrier(
        records.select("url", "fields", "positions"), **field_exprs
    ).select("url", *columns)


def read_archive_observations(archives: DataFrame) -> DataFrame:
    """`(url, ref_area, time_period, obs_value)`. Empty text and anything but a plain number are null."""
    return read_archive_records(archives, OBSERVATION_COLUMNS).select(
        "url",
        nullif("ref_area", lit("")).alias("ref_area"),
        nullif("time_period", lit("")).alias("time_period"),
        parse_plain_number(col("obs_value")).alias("obs_value"),
    )


def summarize_archives(archives: DataFrame) -> DataFrame:
    """Return `(url, readable, n_values)`: whether each archive is readable, and its observation count."""
    return (
        _parse_archives(archives, OBSERVATION_COLUMNS)
        .groupBy("url", "readable")
        .agg(count_if("fits").alias("n_values"))
    )


def filter_dataset_archives(
    archives: DataFrame, catalog: DataFrame, dataset_id: str
) -> DataFrame:
    """Return the downloaded archives of one dataset. Duplicate catalogue entries do not produce duplicate rows."""
    return repartition_and_filter_files(
        archives, catalog.filter(col("dataset_id") == dataset_id), "url"
    )
