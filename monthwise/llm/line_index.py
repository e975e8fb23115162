"""An index of each line's document frequency, stored in flat arrays under a sharded minimal perfect hash.

A line is identified by the 128-bit hash of its normalised key. The high half selects the shard, and both halves select
the slot within it. The slot stores the low half as a fingerprint, the document count, and the largest document id:
about 18 bytes per line, regardless of length. The false positive rate of a probe is one in 2 ** 64.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod

from monthwise.llm.arrays import lengths_to_offsets, chunk_batches, parent_indices
from monthwise.llm.corpus import select_id_and_text
from monthwise.llm.perfect_hash import PerfectHash
from monthwise.llm.shuffles import checkpoint_rows
from monthwise.storage.folders import Folder
from monthwise.storage.tables import SavedTable

LINES_PER_SHARD = 2**16
MAX_SHARDS = 2**20

_NULL_ID_SENTINEL = -(2**63)
_SHARD_SCHEMA = "shard long, words binary, level_sizes binary, fingerprints binary, counts binary, largest_ids binary"


class HashedLines(NamedTuple):
    """Per line in a batch: the index of its `text`, its line `number`, its document id (`holder`) and its hash."""

    text: np.ndarray
    number: np.ndarray
    holder: np.ndarray
    high: np.ndarray
    low: np.ndarray


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of lines and per-text offsets. An empty text has one line."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lengths_to_offsets(lines.value_lengths().to_numpy())


def hash_lines(documents: pa.RecordBatch, min_length: int) -> HashedLines:
    """Hash the lines with at least `min_length` code points, after ASCII whitespace trimming and ASCII lowercasing."""
    lines, offsets = split_lines(documents["text"])
    keys = pc.ascii_trim_whitespace(lines)
    line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    digests = map(
        xxhash.xxh3_128_digest,
        pc.ascii_lower(keys.take(line_indices)).cast(pa.binary()).to_numpy(False),
    )
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    text_indices = parent_indices(offsets)[line_indices]
    return HashedLines(
        text_indices,
        line_indices - offsets[text_indices],
        documents["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()[text_indices],
        high,
        low,
    )


@dataclass(frozen=True)
class LineShard:
    """One index shard: three parallel arrays and the perfect hash that maps each line to its slot in them."""

    places: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    largest_ids: np.ndarray

    @classmethod
    def of(
        cls,
        high: np.ndarray,
        low: np.ndarray,
        counts: np.ndarray,
        largest_ids: np.ndarray,
    ) -> "LineShard":
        keys = np.column_stack([high, low])
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return cls(
            perfect_hash,
            low[slot_order],
            counts[slot_order].astype(np.min_scalar_type(counts.max())),
            largest_ids[slot_order],
        )

    @classmethod
    def from_row(cls, row: dict) -> "LineShard":
        perfect_hash = PerfectHash(
            np.frombuffer(row["words"], "<u8"), np.frombuffer(row["level_sizes"], "<i8")
        )
        fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        largest_ids = np.frombuffer(row["largest_ids"], "<i8")
        counts = np.frombuffer(
            row["counts"], f"<u{len(row['counts']) // len(fingerprints)}"
        )
        return cls(perfect_hash, fingerprints, counts, largest_ids)

    def to_row(self) -> dict[str, bytes]:
        return {
            "words": self.places.words.tobytes(),
            "level_sizes": self.places.level_sizes.tobytes(),
            "fingerprints": self.fingerprints.tobytes(),
            "counts": self.counts.tobytes(),
            "largest_ids": self.largest_ids.tobytes(),
        }

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's document count (0 if it is not in the shard) and largest document id."""
        slots = self.places.slots(np.column_stack([high, low]))
        return (
            self.counts[slots] * (self.fingerprints[slots] == low),
            self.largest_ids[slots],
        )


@dataclass(frozen=True)
class LineIndex:
    """A table of `LineShard` rows indexing lines of at least `min_length` found in `min_documents` or more documents."""

    shards: DataFrame
    n_shards: int
    min_length: int
    min_documents: int

    def n_bytes(self) -> int:
        """Compute the total size of all shard arrays in bytes."""
        return (
            self.shards.agg(
                F.sum(sum(map(length, self.shards.drop("shard").columns)))
            ).first()[0]
            or 0
        )

    def save(self, path: str) -> None:
        """Save the index to `path`, overwriting any existing one, so later documents can be deduplicated against it."""
        table = SavedTable(Folder(self.shards.sparkSession, path))
        table.replace(
            self.shards,
            n_shards=self.n_shards,
            min_length=self.min_length,
            min_documents=self.min_documents,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load the index most recently saved to `path`."""
        table = SavedTable(Folder(spark, path))
        return cls(table.read(), **table.properties())


def shard_id(n_shards: int) -> Column:
    """Return the `shard` column, derived from the `high` half of the line hash."""
    return pmod("high", lit(n_shards)).alias("shard")


def build_line_index(
    documents: DataFrame,
    *,
    min_length: int = 40,
    min_documents: int = 2,
    shard_lines: int = LINES_PER_SHARD,
) -> LineIndex:
    """Count documents per distinct line over the full texts, and index the lines with a count of `min_documents` or more.

    By default only lines unique to one document are omitted, since a probe miss conveys the same information.
    Counts are pre-aggregated within each task, so a line present in every document causes no skew. Every row counts
    as a document, and a null id sorts lowest.
    """

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            by_line = pa.table(hash_lines(chunk, min_length)._asdict()).group_by(
                ["high", "low"], use_threads=False
            )
            chunk_counts = by_line.aggregate(
                [("text", "count_distinct"), ("holder", "max")]
            )
            yield from chunk_counts.rename_columns(
                ["high", "low", "n", "holder"]
            ).to_batches()

    def build_shard(lines: pa.Table) -> pa.Table:
        shard = LineShard.of(
            *(lines[name].to_numpy() for name in ("high", "low", "n", "holder"))
        )
        return pa.Table.from_pylist(
            [{"shard": lines["shard"][0].as_py(), **shard.to_row()}]
        )

    partial_counts = select_id_and_text(documents).mapInArrow(
        count_lines, "high long, low long, n long, holder long"
    )
    counts = partial_counts.groupBy("high", "low").agg(
        F.sum("n").alias("n"), F.max("holder").alias("holder")
    )
    lines = checkpoint_rows(counts.filter(col("n") >= min_documents))
    n_shards = min(lines.count() // shard_lines + 1, MAX_SHARDS)
    shards = (
        lines.select("*", shard_id(n_shards))
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    return LineIndex(checkpoint_rows(shards), n_shards, min_length, min_documents)
