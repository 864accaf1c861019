"""A static range asymmetric numeral system (rANS) coder for blocks of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Token ``i`` of a block is assigned to lane ``i mod n_lanes``. Each lane has a 64-bit state, all
lanes share one stream of 32-bit words, and each step advances them with a few vectorized
operations. A checkpoint records the states every ``STEPS_PER_SECTION`` steps, so each section can
be decoded and verified independently.

Block layout (little-endian): ``n_ids`` u64 and ``n_lanes`` u64; for each section, the index of its
first word u32, the CRC-32 of its ids u32 and ``n_lanes`` states u64; then the stream of words u32.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

STEPS_PER_SECTION = 512
MAX_LANES = 2048
MAX_ID = (1 << 20) - 1

# Frequencies sum to a power of two that is at least 16 times the number of distinct ids. More
# precision would gain little, and the decoder's lookup table would no longer fit in the CPU cache.
_SPARE_BITS = 4
_MIN_PRECISION = 16
_WORD_BITS = 32
# Between steps, each state is in the range [2^31, 2^63).
_LOWEST_STATE = 1 << 31
_HEADER = struct.Struct("<QQ")


class CorruptDataError(ValueError):
    """Raised when stored token data is malformed or fails checksum validation."""


def checksum(ids: np.ndarray) -> int:
    """Compute the CRC-32 of ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class FrequencyTable:
    """Quantized token id frequencies that can be shared across blocks."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.total = int(self.frequencies.sum())
        self.precision = self.total.bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Quantize token counts, giving every observed id a frequency of at least 1."""
        is_present = counts > 0
        total = 1 << max(
            int(is_present.sum()).bit_length() + _SPARE_BITS, _MIN_PRECISION
        )
        if not is_present.any():
            return cls(np.array([total]))
        frequencies = (counts / counts.sum() * (total - is_present.sum())).astype(
            np.int64
        ) + is_present
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Compress ids into an independently decodable block. Every id needs a nonzero frequency."""
    n_lanes = min(max(-(-len(ids) // STEPS_PER_SECTION), 1), MAX_LANES)
    section_size = n_lanes * STEPS_PER_SECTION
    checkpoints = np.zeros(-(-len(ids) // section_size), _checkpoint_dtype(n_lanes))
    states = np.full(n_lanes, _LOWEST_STATE, np.uint64)
    # rANS is LIFO, so encode in reverse for the decoder to emit ids in their original order.
    word_chunks, n_words = [np.zeros(0, "<u4")], 0
    for start in reversed(range(0, len(ids), n_lanes)):
        step_ids = ids[start : start + n_lanes].astype(np.intp)
        frequencies = table.frequencies[step_ids]
        active_states = states[: len(step_ids)]
        if not frequencies.all():
            raise ValueError("The frequency table lacks one of the ids")
        renorm_lanes = np.flatnonzero(
            active_states >> (63 - table.precision) >= frequencies
        )
        word_chunks.append(active_states[renorm_lanes].astype("<u4"))
        n_words += len(renorm_lanes)
        active_states[renorm_lanes] >>= _WORD_BITS
        active_states += (
            active_states // frequencies * (table.total - frequencies)
            + table.first_slots[step_ids]
        )
        if start % section_size == 0:
            section = ids[start : start + section_size]
            checkpoints[start // section_size] = n_words, checksum(section), states
    checkpoints["word"] = n_words - checkpoints["word"]
    words = np.concatenate(word_chunks[::-1])
    return _HEADER.pack(len(ids), n_lanes) + checkpoints.tobytes() + words.tobytes()


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the ids at positions ``[start, end)``, decoding only the overlapping sections."""
    n_ids, n_lanes = _HEADER.unpack_from(block)
    section_size, end = n_lanes * STEPS_PER_SECTION, n_ids if end is None else end
    n_sections = -(-n_ids // section_size)
    checkpoints = np.frombuffer(
        block, _checkpoint_dtype(n_lanes), n_sections, _HEADER.size
    )
    words = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    first_section = start // section_size
    sections = [
        _decode_segment(
            checkpoints[i], words, min(section_size, n_ids - i * section_size), table
        )
        for i in range(first_section, -(-end // section_size))
    ]
    ids = np.concatenate([np.zeros(0, np.int32), *sections])
    return ids[
        start - first_section * section_size : end - first_section * section_size
    ]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, n_ids: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].astype(np.uint64)
    word_offset = int(checkpoint["word"])
    ids = np.empty(n_ids, np.int32)
    for start in range(0, n_ids, len(states)):
        active_states = states[: n_ids - start]
        slots = active_states & (table.total - 1)
        step_ids = table.id_of_slot[slots.view(np.int64)].astype(np.intp)
        ids[start : start + len(step_ids)] = step_ids
        active_states >>= table.precision
        active_states *= table.frequencies[step_ids]
        active_states += slots - table.first_slots[step_ids]
        renorm_lanes = np.flatnonzero(active_states < _LOWEST_STATE)
        if word_offset + len(renorm_lanes) > len(words):
            raise CorruptDataError("A block ends before its last id")
        active_states[renorm_lanes] = (
            active_states[renorm_lanes] << _WORD_BITS
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    if checksum(ids) != checkpoint["checksum"]:
        raise CorruptDataError("Decoded ids do not match their checksum")
    return ids


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
