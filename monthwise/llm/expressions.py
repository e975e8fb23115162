"""N-gram features (stems, words and bigrams): count them and score texts against a table of term weights.

Each n-gram is hashed to a 64-bit lookup key. A bounded-size Bloom filter first discards nearly all keys that are not
in the table. The rest are looked up in a broadcast copy if the table is small enough, and joined to it otherwise.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from monthwise.llm import arrays
from monthwise.llm.kneser_ney import CLASSES, STEM_LENGTH
from monthwise.llm.shuffles import checkpoint_with_row_ids, salted_join

# Precedes the first word of a text. Words are never empty, so it cannot collide with one.
START_TOKEN = ""
EDGE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"

_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)
_SPARK_HASH_SEED = 42
# Weights are stored as fixed-point integers so that their sum does not depend on the order of addition.
_FIXED_POINT_SCALE = 2**28
# Each key sets four bits in one 64-bit cell of the Bloom filter. Each bit position comes from six bits of the key.
_BIT_PICKS, _MAX_CELLS = range(0, 24, 6), 2**22


def encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercase vocabulary, the vocabulary ids of each word and its predecessor, and per-text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    cleaned_texts = arrays.binary_column(_PUNCTUATION_TO_SPACE[data], offsets).view(
        pa.string()
    )
    # Trim first: after trailing whitespace Arrow decodes one character past the end and may leave it on the last word.
    raw_words, word_ids, offsets = arrays.dictionary_encode_lists(
        pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(cleaned_texts))
    )
    normalized_words = pc.utf8_trim(pc.utf8_lower(raw_words), EDGE_PUNCTUATION)
    encoded_words = pa.concat_arrays(
        [pa.array([START_TOKEN]), normalized_words]
    ).dictionary_encode()
    word_ids = encoded_words.indices.to_numpy().astype(np.int64)[word_ids + 1]
    word_ids, offsets = (
        word_ids[word_ids > 0],
        arrays.lengths_to_offsets(word_ids > 0)[offsets],
    )
    return (
        encoded_words.dictionary,
        word_ids,
        arrays.lag_within_segments(word_ids, offsets, 0),
        offsets,
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_SPARK_HASH_SEED)),
        np.uint64,
        len(strings),
    )


def count_bigrams(examples: DataFrame, shard: int, n_shards: int) -> DataFrame:
    """Return per-chunk bigram document frequencies by label, as `(previous, word, n_0, n_1)`, for one shard of words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_batches(batches, "text"):
            vocab, word_ids, previous_ids, offsets = encode_words(chunk["text"])
            vocab_size = len(vocab)
            in_shard = (_hash_strings(vocab) % n_shards == shard)[word_ids]
            occurrences = np.sort(
                (
                    (previous_ids * vocab_size + word_ids) * len(chunk)
                    + arrays.parent_indices(offsets)
                )[in_shard]
            )
            bigrams, text_indices = np.divmod(
                occurrences[np.diff(occurrences, prepend=-1) > 0], len(chunk)
            )
            starts, labels = (
                np.flatnonzero(np.diff(bigrams, prepend=-1)),
                chunk["label"].to_numpy()[text_indices],
            )
            counts = (
                np.add.reduceat(labels == label, starts, dtype=np.int64)
                for label in CLASSES
            )
            word_columns = map(vocab.take, np.divmod(bigrams[starts], vocab_size))
            yield pa.record_batch(
                [*word_columns, *counts], ["previous", "word", "n_0", "n_1"]
            )

    return examples.select("label", "text").mapInArrow(
        count_partition, "previous string, word string, n_0 long, n_1 long"
    )


def _ngram_key() -> Column:
    """Compute the lookup key of a row's n-gram. Must match the keys from `_extract_candidate_keys`."""
    stem_hash, word_hash, previous_hash = map(xxhash64, ("stem", "word", "previous"))
    bigram_hash = shiftleft(previous_hash, 1).bitwiseXOR(word_hash)
    return (
        when(isnull("word"), bitwise_not(stem_hash))
        .when(isnull("previous"), word_hash)
        .otherwise(bigram_hash)
    )


def _build_bloom_filter(keys_df: DataFrame, n_keys: int) -> np.ndarray:
    cells = np.zeros(min(1 << (n_keys // 2).bit_length(), _MAX_CELLS), np.int64)
    cell_index = (shiftrightunsigned("key", 32) % len(cells)).alias("cell")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_PICKS
        )
    )
    nonzero_cells = (
        keys_df.groupBy(cell_index).agg(bit_or(bitmask).alias("bits")).toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _extract_candidate_keys(
    texts: pa.Array, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stem, word and bigram keys that pass the Bloom filter, their per-text offsets, and word counts."""
    vocab, word_ids, previous_ids, offsets = encode_words(texts)
    stems = pc.utf8_slice_codeunits(vocab, 0, STEM_LENGTH).dictionary_encode()
    hashes = _hash_strings(vocab)
    stem_keys = ~_hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    keys = np.column_stack(
        [
            stem_keys[word_ids],
            hashes[word_ids],
            hashes[previous_ids] << 1 ^ hashes[word_ids],
        ]
    ).ravel()
    key_cells = bloom_filter[keys >> 32 & len(bloom_filter) - 1]
    positions = np.arange(len(keys))
    for shift in _BIT_PICKS:
        hits = np.flatnonzero(key_cells >> (keys >> shift & 63) & 1)
        keys = keys[hits]
        key_cells = key_cells[hits]
        positions = positions[hits]
    return (
        keys.view(np.int64),
        np.searchsorted(positions, 3 * offsets),
        np.diff(offsets),
    )


class TermLookup:
    """A lookup table of term weights keyed by `(stem, word, previous)`, used to score texts. It may be of any size."""

    def __init__(self, terms: DataFrame, weight_col: str, max_broadcast_bytes: int):
        scaled_weight = F.round(col(weight_col) * _FIXED_POINT_SCALE).cast("long")
        self._table = terms.select(
            _ngram_key().alias("key"), scaled_weight.alias("units")
        ).filter("units != 0")
        n_keys = self._table.count()
        self.is_broadcast = 0 < 16 * n_keys <= max_broadcast_bytes
        broadcast_columns = (
            self._table.toArrow().sort_by("key").columns if self.is_broadcast else []
        )
        model_arrays = _build_bloom_filter(self._table, n_keys), *(
            column.to_numpy() for column in broadcast_columns
        )
        self._shared = arrays.broadcast_model(terms.sparkSession, model_arrays)

    def mean_per_word(self, texts: DataFrame, output_col: str) -> DataFrame:
        """Replace `text` with `output_col`: the sum of its n-gram weights divided by its word count, or 0 if no words."""
        sums = (
            self._copied_sums(texts) if self.is_broadcast else self._joined_sums(texts)
        )
        mean = coalesce(try_divide("units", "n_words"), lit(0.0)) / _FIXED_POINT_SCALE
        return sums.select(*texts.drop("text").columns, mean.alias(output_col))

    def _copied_sums(self, texts: DataFrame) -> DataFrame:
        broadcast = self._shared

        def sum_weights(batch: pa.Array) -> list[np.ndarray]:
            bloom_filter, table_keys, weights = broadcast.value
            keys, offsets, n_words = _extract_candidate_keys(batch, bloom_filter)
            indices, is_match = arrays.find(table_keys, keys)
            return [
                np.diff(
                    arrays.lengths_to_offsets(is_match * weights[indices])[offsets]
                ),
                n_words,
            ]

        return arrays.map_texts(texts, sum_weights, "units long, n_words long")

    def _joined_sums(self, texts: DataFrame) -> DataFrame:
        broadcast = self._shared

        def extract_keys(batch: pa.Array) -> list:
            keys, offsets, n_words = _extract_candidate_keys(batch, *broadcast.value)
            return [pa.ListArray.from_arrays(offsets, keys), n_words]

        keys_df = checkpoint_with_row_ids(
            arrays.map_texts(texts, extract_keys, "keys array<long>, n_words long")
        )
        matched_df = salted_join(
            keys_df.select("row", explode("keys").alias("key")),
            self._table,
            "key",
            "row",
            "inner",
        )
        return keys_df.join(
            matched_df.groupBy("row").agg(F.sum("units").alias("units")), "row", "left"
        )
