"""Encode text columns as token ids using a ``tokenizers`` file, caching the ids of each word."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain
from pathlib import Path
from typing import Generic, NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from paytide.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from paytide.llm.word_memory import KEY_BYTES, WordCache
from paytide.sources import files

WORD_TOKENIZER = "word_bpe_49k.json"

# A tokenizer with this pipeline drops all whitespace and encodes whitespace-separated words
# independently. Word-by-word encoding is only valid under these conditions.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin letters and symbols: stable across Unicode versions and unaffected by NFC.
_PLAIN_WORD_PATTERN = "^[!-~¡-ſ]{1,40}$"
_PRE_TOKEN_WITH_SPACE_RE = regex.compile(f"(?:{_PRE_TOKEN_PATTERN}) ?")
# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 and above.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(0x100, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 0x100 + np.arange(len(_UNPRINTABLE_BYTES))

# Each of these characters starts a new pre-token when it follows an ASCII letter.
_PUNCTUATION = ".,!?;:"
_BATCH_BYTES = 1 << 20

_Built = TypeVar("_Built")


class EncodedBatch(NamedTuple):
    """Flattened token ids for a batch of strings, with the token count of each string."""

    ids: np.ndarray
    lengths: np.ndarray


class Encoder(Protocol):
    """Encodes raw texts or normalized, pre-tokenized pieces."""

    def encode_texts(self, texts: Sequence[str]) -> EncodedBatch: ...

    def encode_pieces(self, pieces: Sequence[str]) -> EncodedBatch: ...


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


@dataclass
class SharedTokenizer(Generic[_Built]):
    """A tokenizer built lazily from its definition, once per worker, and reused across tasks.

    The cached instance is released when the worker evicts the broadcast because a task no longer
    needs it.
    """

    definition: str
    build: Callable[[str], _Built]

    @cached_property
    def built(self) -> _Built:
        return self.build(self.definition)


def broadcast_tokenizer(
    spark: SparkSession, path: str, build: Callable[[str], _Built]
) -> Broadcast[SharedTokenizer[_Built]]:
    """Broadcast a tokenizer to the executors. ``path`` is local unless it has a URI scheme."""
    definition = (
        files.read_text(spark, path) if "://" in path else Path(path).read_text("utf-8")
    )
    return spark.sparkContext.broadcast(SharedTokenizer(definition, build))


def make_column_encoder(
    encoder: Encoder, config: dict
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text column encoder, working word by word if ``config`` guarantees the same ids."""
    added_tokens = [token["content"] for token in config["added_tokens"]]
    is_wordwise = (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not any(map(str.isspace, "".join(added_tokens)))
        and not any(token["normalized"] for token in config["added_tokens"])
    )
    if is_wordwise:
        return _WordwiseEncoder(encoder, added_tokens).encode
    return lambda texts: to_list_array(*encoder.encode_texts(texts.to_pylist()))


def library_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a ``tokenizers`` column encoder that does not pad, truncate or add special tokens."""
    return make_column_encoder(_HuggingFaceEncoder(definition), json.loads(definition))


class _HuggingFaceEncoder:
    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode_texts(self, texts: Sequence[str]) -> EncodedBatch:
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        lengths = np.fromiter(map(len, ids_per_text), np.int64)
        return EncodedBatch(
            np.fromiter(chain.from_iterable(ids_per_text), np.int32), lengths
        )

    def encode_pieces(self, pieces: Sequence[str]) -> EncodedBatch:
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, pieces):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return EncodedBatch(np.array(ids, np.int32), np.diff(offsets))


class _WordwiseEncoder:
    """Splits texts into words with vectorized operations and encodes only the cache misses."""

    def __init__(self, encoder: Encoder, added_tokens: Sequence[str]) -> None:
        self._encoder, self._memory = encoder, WordCache()
        self._added_token = "|".join(map(regex.escape, added_tokens)) or r"\z."
        self._marks = [
            ord(mark) for mark in _PUNCTUATION if mark not in "".join(added_tokens)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
        return pa.concat_arrays(
            [self._encode_portion(texts[chunk]) for chunk in chunks]
        )

    def _encode_portion(self, texts: pa.Array) -> pa.ListArray:
        # Added tokens are matched before normalization, so their case must be preserved.
        preserve_case = pc.match_substring_regex(
            texts, self._added_token, ignore_case=True
        )
        text_bytes = pc.if_else(preserve_case, texts, pc.ascii_lower(texts)).cast(
            pa.large_binary()
        )
        content = np.frombuffer(
            b" ".join([b"", *text_bytes.to_pylist(), b" " * KEY_BYTES]), np.uint8
        )
        starts, lengths = self._words(content)

        def encode_misses(
            indices: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            buffers = (
                lengths_to_offsets(lengths[indices]),
                content[concat_ranges(starts[indices], lengths[indices])],
            )
            words = pa.LargeStringArray.from_buffers(
                len(indices), *map(pa.py_buffer, buffers)
            )
            dict_encoded = words.dictionary_encode()
            ids, offsets, counts = self._encode_words(dict_encoded.dictionary)
            return ids, offsets[dict_encoded.indices], counts[dict_encoded.indices]

        ids, counts = self._memory.look_up(content, starts, lengths, encode_misses)
        text_starts = lengths_to_offsets(pc.binary_length(text_bytes).to_numpy() + 1)
        return to_list_array(
            ids,
            np.diff(lengths_to_offsets(counts)[np.searchsorted(starts, text_starts)]),
        )

    def _words(self, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word offsets and lengths, splitting on whitespace and at punctuation after a-z."""
        is_space = (content == ord(" ")) | (
            content - ord("\t") <= ord("\r") - ord("\t")
        )
        is_punctuation = reduce(
            np.logical_or, (content[1:] == mark for mark in self._marks), False
        )
        is_boundary = is_punctuation & (content[:-1] - ord("a") <= ord("z") - ord("a"))
        starts = np.flatnonzero((is_space[:-1] > is_space[1:]) | is_boundary)
        ends = np.flatnonzero((is_space[:-1] < is_space[1:]) | is_boundary)
        return starts + 1, ends - starts

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, plus each word's offset into them and token count."""
        is_plain = np.array(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        is_plain &= ~np.asarray(pc.match_substring_regex(words, self._added_token))
        strings = words.to_numpy(zero_copy_only=False)
        strategies = (
            (is_plain, self._encode_plain),
            (~is_plain, self._encoder.encode_texts),
        )
        batches = [encode(strings[mask]) for mask, encode in strategies if mask.any()]
        ids, counts = map(np.concatenate, zip(*batches, strict=True))
        inverse_order = np.argsort(np.argsort(~is_plain, kind="stable"))
        return ids, lengths_to_offsets(counts)[inverse_order], counts[inverse_order]

    def _encode_plain(self, words: Sequence[str]) -> EncodedBatch:
        """Encode plain words, batching pre-tokenization because it dominates the per-word cost."""
        lines = "\n".join(
            _PRE_TOKEN_WITH_SPACE_RE.findall(" ".join([*words, ""]).lower())
        )
        content = np.frombuffer(lines.encode(), np.uint8)
        is_word_end = content == ord(" ")
        separator = chr(_BYTE_TO_UNICODE[ord("\n")])
        byte_level_text = (
            _BYTE_TO_UNICODE[content[~is_word_end]].tobytes().decode("utf-16-le")
        )
        ids, lengths = self._encoder.encode_pieces(byte_level_text.split(separator))
        last_piece_indices = np.cumsum(content == ord("\n"))[is_word_end]
        return EncodedBatch(
            ids, np.diff(np.cumsum(lengths)[last_piece_indices], prepend=0)
        )
