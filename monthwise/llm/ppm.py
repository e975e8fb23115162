"""Byte-level prediction by partial matching (PPM), with escape method C and exclusions (Moffat, 1990).

An n-gram is a byte and the `order` bytes before it, packed into an integer with the last byte least significant.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from monthwise.llm.arrays import CHUNK_BYTES, find, flatten_bytes, pack_byte_windows

MAX_ORDER = 6
# Pads the context before the start of a text. This byte never occurs in UTF-8.
START_SYMBOL = 0xFF


def _encode_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    ngrams = pack_byte_windows(
        np.concatenate([np.zeros(order, np.uint8), data]), order + 1
    ).view(np.int64)
    for context_length in range(order):
        positions = offsets[:-1][np.diff(offsets) > context_length] + context_length
        ngrams[positions] |= int.from_bytes(
            [START_SYMBOL] * (order - context_length) + [0] * (context_length + 1)
        )
    return ngrams


def iter_ngram_slices(
    texts: pa.Array, order: int, slice_size: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one n-gram per byte of the texts, in slices of `slice_size`, with the per-text offsets in each slice.

    Each slice takes its initial context from the end of the previous one, so slice boundaries do not affect n-grams.
    """
    data, offsets = flatten_bytes(texts)
    for start in range(0, len(data), slice_size):
        context_start = max(start - order, 0)
        stop = start + slice_size
        ngrams = _encode_ngrams(
            data[context_start:stop],
            offsets.clip(context_start, stop) - context_start,
            order,
        )
        yield ngrams[start - context_start :], offsets.clip(start, stop) - start


class _TreeLevel(NamedTuple):
    """Context tree nodes at one depth: next-byte counts per context, plus escape and exclusion statistics."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_symbols: np.ndarray
    count_in_parent: np.ndarray


class ContextTree:
    """Static next-byte counts for every context of up to `order` bytes, built from distinct n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(ngrams)
        ngrams, counts = ngrams[sort_idx], counts[sort_idx].astype(np.float64)
        self._levels: dict[int, _TreeLevel] = {}
        for depth in range(order, -1, -1):
            contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
            parent_ngrams, parent_idx = np.unique(
                ngrams % 256**depth, return_inverse=True
            )
            parent_counts = np.bincount(parent_idx, counts)
            context_stats = [
                np.bincount(context_idx, weights)
                for weights in (counts, None, parent_counts[parent_idx])
            ]
            self._levels[depth] = _TreeLevel(ngrams, counts, contexts, *context_stats)
            ngrams, counts = parent_ngrams, parent_counts

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the number of bits an arithmetic coder needs for the last byte of each n-gram.

        Coding starts in the longest observed context. If the byte never followed that context, the coder emits an
        escape and backs off to the next shorter one, excluding the bytes already ruled out. The final fallback is a
        uniform distribution over the remaining bytes.
        """
        bits = np.zeros(len(ngrams))
        uncoded = np.ones(len(ngrams), bool)
        excluded_count = n_excluded = 0
        for depth, level in self._levels.items():
            suffixes = ngrams & (256 ** (depth + 1) - 1)
            context_idx, has_context = find(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = find(level.grams, suffixes)
            escape_counts = level.n_symbols[context_idx]
            total = level.totals[context_idx] - excluded_count + escape_counts
            bits += (uncoded & has_context) * np.log2(
                total / np.where(has_ngram, level.counts[ngram_idx], escape_counts)
            )
            uncoded &= ~has_ngram
            excluded_count = has_context * level.count_in_parent[context_idx]
            n_excluded = has_context * escape_counts
        return bits + uncoded * np.log2(np.maximum(256 - n_excluded, 1))
