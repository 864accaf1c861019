"""A per-worker, direct-mapped cache from words to token ids, with vectorized lookups.

Keys are the words' raw bytes, so lookups are exact. A new entry evicts the one in its hash slot,
and the cache is cleared when the token id buffer fills up, capping memory usage at about 100 MB.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from paytide.llm.batches import concat_ranges
from paytide.llm.words import HASH_MULTIPLIER

# Only words shorter than this are cached; the last byte of a key stores the word length.
KEY_BYTES = 24

_SLOT_BITS = 21
_ROOM_FOR_IDS = 1 << 23
_KEY_PARTS = KEY_BYTES // 8
# Bit masks selecting the bytes a word occupies, indexed by key part and word length.
_KEY_MASKS = (
    (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 0xFF).view("<u8").T.copy()
)

# Maps word indices to (flattened token ids, per-word offsets, per-word token counts).
EncodeWordsFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class WordCache:
    """A hash table whose slots store a word's key and the offset and count of its token ids."""

    def __init__(self) -> None:
        self._slots = np.zeros((1 << _SLOT_BITS, _KEY_PARTS + 1), np.uint64)
        self._ids = np.empty(_ROOM_FOR_IDS, np.int32)
        self._n_ids = 0

    def look_up(
        self,
        content: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        encode: EncodeWordsFn,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts for the given spans of ``content``.

        ``content`` must have at least ``KEY_BYTES`` bytes of padding after the last word.
        """
        if self._n_ids > _ROOM_FOR_IDS * 7 // 8:
            self._slots[:], self._n_ids = 0, 0
        keys = _keys(content, starts, lengths)
        hashes = np.uint64(0)
        for part in keys:
            hashes = (hashes ^ hashes >> 32 ^ part) * HASH_MULTIPLIER
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        *stored_keys, values = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            np.any(list(map(np.not_equal, keys, stored_keys)), axis=0)
        )
        if len(misses):
            ids, offsets, counts = encode(misses)
            values[misses] = (self._store(ids) + offsets) << 32 | counts
            cacheable = misses[lengths[misses] < KEY_BYTES]
            self._slots[slots[cacheable]] = np.column_stack(
                [part[cacheable] for part in (*keys, values)]
            )
        values = values.astype(np.int64)
        counts = values & 0xFFFFFFFF
        return self._ids.take(concat_ranges(values >> 32, counts)), counts

    def _store(self, ids: np.ndarray) -> int:
        offset, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids)
        self._ids[offset : self._n_ids] = ids
        return offset


def _keys(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    u64_windows = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    lengths = np.minimum(lengths, KEY_BYTES)
    parts = [
        u64_windows[8 * i :][starts] & _KEY_MASKS[i].take(lengths)
        for i in range(_KEY_PARTS)
    ]
    parts[-1] = parts[-1] & _KEY_MASKS[0][7] | lengths.view(np.uint64) << 56
    return parts
