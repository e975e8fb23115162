"""Vectorized NumPy and Arrow helpers for processing batches of text inside a task.

Texts, token ids and words are stored as a flat array plus offsets (`bounds`): segment `i` is
`flat[bounds[i]:bounds[i + 1]]`.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Bytes of text processed per chunk. Limits a task's memory use and does not affect results.
CHUNK_BYTES = 2**21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def lag_within_segments(
    flat: np.ndarray, bounds: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return each element's predecessor within its segment, or `fill_value` for the first element of a segment."""
    previous = np.roll(flat, 1).astype(np.int64)
    previous[bounds[:-1][np.diff(bounds) > 0]] = fill_value
    return previous


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty ones. Rounding error does not carry across segments."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(flat, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def coverage(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any interval."""
    non_empty = starts < stops
    # Sorting starts and stops independently changes their pairing but not the union of the intervals.
    starts = np.sort(starts[non_empty])
    stops = np.sort(stops[non_empty])
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    lengths = np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted, non-empty `keys` for each value. Return the indices and a mask of exact matches."""
    index = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return index, keys[index] == values


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array without nulls, along with its offsets."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_column(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each segment as one value."""
    offsets = (bounds * flat.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def pack_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Pack each sliding window of `width` bytes (at most eight) into an integer that preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(max(len(data) - width + 1, 0), ">u8", padded, strides=1)
    return windows.astype(np.uint64) >> np.uint64(64 - 8 * width)


def dictionary_encode_lists(
    string_lists: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode lists of strings, dropping empty strings. Return the dictionary, indices and list offsets."""
    strings = string_lists.flatten()
    non_empty = pc.greater(pc.binary_length(strings), 0)
    encoded = strings.filter(non_empty).dictionary_encode()
    bounds = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
        lengths_to_offsets(string_lists.value_lengths().to_numpy())
    ]
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), bounds


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding up to `max_bytes` of `column`. An oversized value gets its own chunk."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
                start + 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


class _PickledByValue:
    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its classes pickled by value, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def map_texts(
    df: DataFrame, measure: Callable[[pa.Array], Sequence], columns: str
) -> DataFrame:
    """Replace the non-null `text` column with the `columns` (a DDL schema) that `measure` computes from a text array."""
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(columns)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            yield pa.record_batch(
                [
                    *chunk.select(passthrough_schema.names).columns,
                    *measure(chunk["text"]),
                ],
                schema.names,
            )

    return df.mapInArrow(process_batches, schema)
