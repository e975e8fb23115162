"""Tokenization of full texts using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from monthwise.llm.arrays import (
    binary_column,
    broadcast_model,
    chunk_batches,
    flatten_bytes,
    concat_ranges,
)
from monthwise.llm.corpus import select_id_and_text

# True for bytes that cannot start a whitespace character. The four excluded UTF-8 lead bytes can start Unicode spaces.
_IS_WORD_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)
_PROBE_STRINGS = (
    "It's",
    " 1",
    " 234.50",
    " of",
    " the ",
    " best",
    ",\n",
    "\nÉ \n\tx",
    "-ray",
    " 'll",
    "\nend",
    ".  ",
)
# A rare single-token word, appended to each word as a delimiter when encoding many words in one call.
_SEPARATOR = " ~"
_WORDS_PER_CALL = 100
_CHUNK_BYTES = 2**23
_MAX_CACHE_BYTES = 40 * 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_vocabulary_size(tokenizer_path: str) -> int:
    return Tokenizer.from_file(tokenizer_path).get_vocab_size()


class TextEncoder:
    """Tokenizer wrapper that caches token ids per word while producing the same ids as encoding full texts.

    Common tokenizers never merge across the space or newline before a word, or from a letter to a punctuation mark,
    so texts are split at those points. Splitting is disabled if it changes the ids of a probe text, or if the
    tokenizer has added tokens that a split could break. Special token strings are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self._cuts_words = True
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if self._tokenizer is None:
            self._load()
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = binary_column(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        probe_matches = np.array_equal(
            np.concatenate([*map(self._ask, _PROBE_STRINGS)]),
            self._ask("".join(_PROBE_STRINGS)),
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._cuts_words = probe_matches and all(
            token.special for token in added_tokens
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = self._opens_word(data, offsets)
        if self._cuts_words:
            is_letter = (data | 0x20) - ord("a") < 26
            is_punctuation = (data - ord("!") <= ord("/") - ord("!")) & (
                data != ord("'")
            )
            is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _opens_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and newlines that precede a word in the same text, of length `len(data) + 1`."""
        mask = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            space_indices = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            mask[space_indices] = _IS_WORD_START_BYTE[data[space_indices + 1]]
            mask[offsets - 1] = False
        return mask

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as one binary value per word, encoding only the cache misses."""
        indices = np.full(len(words), -1)
        cache_hits = pc.index_in(self._known_words, words)
        indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        data, offsets = flatten_bytes(words)
        can_batch = self._opens_word(data, offsets)[offsets[:-1]]
        batched = np.flatnonzero((indices < 0) & can_batch)
        unbatched = np.flatnonzero((indices < 0) & ~can_batch)
        misses = np.concatenate([batched, unbatched])
        indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_ids = [
            *self._ask_together(words.take(batched)),
            self._ask_each(words.take(unbatched)),
        ]
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if ids.nbytes + self._known_words.nbytes + words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(misses)]),
                ids,
            )
        return ids.take(indices)

    def _ask(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def _ask_each(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._ask(word.decode()).tobytes() for word in words.to_pylist()],
            pa.binary(),
        )

    def _ask_together(self, words: pa.Array) -> Iterator[pa.Array]:
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(words, b"", _SEPARATOR.encode())
        )
        separator_ids = self._ask(_SEPARATOR)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._ask(
                data[offsets[start] : offsets[start + len(batch)]].tobytes().decode()
            )
            is_separator = (
                ids == separator_ids
                if len(separator_ids) == 1
                else np.zeros(len(ids), bool)
            )
            if np.count_nonzero(is_separator) == len(batch):
                yield binary_column(
                    ids[~is_separator],
                    np.append(0, np.flatnonzero(is_separator) - np.arange(len(batch))),
                )
            else:
                yield self._ask_each(batch)


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    piece_length: int = 2**31,
    id_type: str = "<u4"
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `piece_length` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length`, and `ids` as binary
    with NumPy dtype `id_type`. A null or empty text produces only `end_id`. Every row is encoded, regardless of its
    `doc_id`. The tokenizer file is read on the driver and broadcast to the executors.
    """
    encoder = broadcast_model(
        documents.sparkSession, TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            ids, offsets = encoder.value.encode(chunk["text"])
            # Otherwise Arrow's pool would retain the memory of every replaced word cache for the worker's lifetime.
            pa.default_memory_pool().release_unused()
            ids = np.insert(ids, offsets[1:], end_id).astype(id_type)
            offsets = offsets + np.arange(len(offsets))
            n_pieces = -(-np.diff(offsets) // piece_length)
            doc_indices = np.repeat(np.arange(chunk.num_rows), n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * piece_length, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * piece_length,
                    "length": np.diff(piece_offsets),
                    "ids": binary_column(ids, piece_offsets),
                }
            )

    texts = select_id_and_text(documents).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
