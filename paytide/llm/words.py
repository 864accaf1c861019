"""Flat array representations of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from paytide.llm.batches import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)

# An odd 64-bit multiplier, 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    Word ``i`` is ``vocabulary[codes[i]]``, and the words of text ``t`` start at ``offsets[t]``.
    """

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(list_lengths(word_lists))
        # Drop the empty strings produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(np.delete(codes, empty_indices), offsets, encoded.dictionary)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and starting word index of every n-gram within each text."""
        counts = np.maximum(self.lengths - n + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each span of words into a space-separated string."""
        words = self.vocabulary.take(self.codes[concat_ranges(starts, lengths)]).cast(
            pa.string()
        )
        return pc.binary_join(to_list_array(words, lengths), " ")


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` word hashes into a 64-bit n-gram hash."""
    n_windows = max(len(hashes) - n + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(n):
        combined += hashes[offset : offset + n_windows]
        combined *= HASH_MULTIPLIER
    return combined
