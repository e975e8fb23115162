"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved coders (Giesen, 2014).

A block distributes its ids round-robin across lanes. Each lane has a 64-bit state, all lanes share one stream of
32-bit words, and one vectorized NumPy step advances them together. A checkpoint stores the states, the stream offset
and a checksum of the ids up to the next checkpoint, so each such span can be decoded and verified independently.
"""

import zlib
from collections.abc import Mapping

import numpy as np

PRECISION_BITS = 20
BLOCK_SCHEMA = "n_ids long, words binary, checkpoints array<struct<word: long, states: binary, crc32: long>>"

_MAX_LANES = 1024
_STEPS_PER_CHECKPOINT = 512
_STATE_LOWER_BOUND = np.uint64(2**31)
_WORD_BITS = np.uint64(32)
_SLOT_BITS = np.uint64(PRECISION_BITS)
_SLOT_MASK = np.uint64(2**PRECISION_BITS - 1)


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were encoded."""


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to integer frequencies that sum to `2**PRECISION_BITS`. Every id that occurs gets at least 1."""
    is_present = counts > 0
    remaining_slots = 2**PRECISION_BITS - int(is_present.sum())
    if remaining_slots < 0:
        raise ValueError(f"more than {2**PRECISION_BITS} different ids")
    frequencies = is_present + (counts / max(counts.sum(), 1) * remaining_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += 2**PRECISION_BITS - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a fixed frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._id_in_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(self, ids: np.ndarray) -> dict:
        """Encode a non-empty array of ids as a block matching `BLOCK_SCHEMA`."""
        n_lanes = min(-(-len(ids) // _STEPS_PER_CHECKPOINT), _MAX_LANES)
        steps = np.pad(
            ids.astype("<u4"), (0, -len(ids) % n_lanes), mode="edge"
        ).reshape(-1, n_lanes)
        states, emitted, n_words, snapshots = (
            np.full(n_lanes, _STATE_LOWER_BOUND),
            [],
            0,
            [],
        )
        # rANS is last-in, first-out, so encode in reverse to let decoding run forwards.
        for step_idx in reversed(range(len(steps))):
            step = steps[step_idx].astype(np.intp)
            frequency = self._frequency[step]
            overflow_lanes = np.flatnonzero(
                states >= frequency << np.uint64(63 - PRECISION_BITS)
            )
            emitted.append(states[overflow_lanes].astype("<u4"))
            n_words += len(overflow_lanes)
            states[overflow_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(states, frequency)
            states = (quotient << _SLOT_BITS) + remainder + self._first_slot[step]
            if step_idx % _STEPS_PER_CHECKPOINT == 0:
                snapshots.append(
                    (
                        n_words,
                        states.astype("<u8"),
                        zlib.crc32(steps[step_idx : step_idx + _STEPS_PER_CHECKPOINT]),
                    )
                )
        checkpoints = [
            {
                "word": n_words - words_after,
                "states": saved_states.tobytes(),
                "crc32": checksum,
            }
            for words_after, saved_states, checksum in reversed(snapshots)
        ]
        return {
            "n_ids": len(ids),
            "words": np.concatenate(emitted[::-1]).tobytes(),
            "checkpoints": checkpoints,
        }

    def decode(
        self, block: Mapping, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode a block's ids, or the non-empty range `[start, stop)`. Only spans overlapping the range are decoded."""
        stop = block["n_ids"] if stop is None else stop
        ids_per_span = (
            _STEPS_PER_CHECKPOINT * len(block["checkpoints"][0]["states"]) // 8
        )
        words = np.frombuffer(block["words"], "<u4", len(block["words"]) // 4)
        span_offsets = range(start - start % ids_per_span, stop, ids_per_span)
        spans = [
            self._span(
                words,
                block["checkpoints"][offset // ids_per_span],
                block["n_ids"] - offset,
            )
            for offset in span_offsets
        ]
        return np.concatenate(spans)[
            start - span_offsets.start : stop - span_offsets.start
        ]

    def _span(
        self, words: np.ndarray, checkpoint: Mapping, remaining_ids: int
    ) -> np.ndarray:
        states = np.frombuffer(checkpoint["states"], "<u8")
        word_offset = checkpoint["word"]
        steps = np.empty(
            (min(-(-remaining_ids // len(states)), _STEPS_PER_CHECKPOINT), len(states)),
            "<u4",
        )
        for step in steps:
            slots = states & _SLOT_MASK
            step[:] = ids = self._id_in_slot[slots.view(np.int64)].astype(np.intp)
            states = (
                self._frequency[ids] * (states >> _SLOT_BITS)
                + slots
                - self._first_slot[ids]
            )
            underflow_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            if word_offset + len(underflow_lanes) > len(words):
                raise CorruptBlockError("a block's stream ends early")
            states[underflow_lanes] = (
                states[underflow_lanes] << _WORD_BITS
                | words[word_offset : word_offset + len(underflow_lanes)]
            )
            word_offset += len(underflow_lanes)
        if zlib.crc32(steps) != checkpoint["crc32"]:
            raise CorruptBlockError("a block's ids do not match their checksum")
        return steps.ravel()
