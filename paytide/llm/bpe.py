"""Byte-pair encoding (BPE) with vectorized merge rounds, and decoding.

The symbols of many words are stored in one flat array. Each round merges the lowest-ranked pair
of every word at once; ranks are looked up by binary search over the sorted pair keys.
The ``tokenizers`` library performs no merges. It normalizes and pre-tokenizes words that are not
plain Latin, so that results follow its Unicode tables. Neither encoding nor decoding shuffles.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paytide.llm.batches import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    find_run_starts,
    split_lists,
    with_arrow_columns,
)
from paytide.llm.corpus import sanitized_text
from paytide.llm.tokenizing import (
    EncodedBatch,
    make_column_encoder,
    broadcast_tokenizer,
)

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add token ``ids``, matching the ``tokenizers`` library when it adds no special tokens.

    Null or empty text produces no ids, and text is never truncated. A tokenizer that is not
    plain BPE raises an error.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path, BytePairCodec)
    return with_arrow_columns(
        docs,
        lambda texts: [tokenizer_bc.value.built.encode(texts)],
        sanitized_text(),
        ids="array<int>",
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    tokenizer_bc = broadcast_tokenizer(
        encoded.sparkSession, tokenizer_path, BytePairCodec
    )
    return with_arrow_columns(
        encoded,
        lambda ids: [tokenizer_bc.value.built.decode(ids)],
        F.col("ids"),
        decoded="string",
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode documents in one pass, adding ``ids``, ``decoded`` and ``ids_sha256``.

    ``ids_sha256`` is the digest of the ids as little-endian unsigned 32-bit integers.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path, BytePairCodec)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        codec = tokenizer_bc.value.built
        ids = codec.encode(texts)
        digests = [sha256(row.astype("<u4")).hexdigest() for row in split_lists(ids)]
        return [ids, pa.array(digests), codec.decode(ids)]

    output_types = {"ids": "array<int>", "ids_sha256": "string", "decoded": "string"}
    return with_arrow_columns(docs, round_trip, sanitized_text(), **output_types)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted pair ``keys``, their ``ranks``, and the merged token id per rank."""

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> MergeTable:
        """Build a table from ``(left, right, merged)`` token ids in rank order."""
        left, right, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids), dtype=np.int32)
        creation_ranks = np.full(np.max(merges, initial=0).astype(int) + 1, -1)
        np.maximum.at(creation_ranks, merged_ids, ranks)
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError("A merge uses a token that a later merge makes")
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        # Append a maximal sentinel key so that the binary search needs no bounds check.
        keys = np.append(keys[order], np.iinfo(np.int64).max)
        return cls(keys, np.append(ranks[order], np.int32(_NO_MERGE)), merged_ids)

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols within each word. ``word_ids`` must be sorted in ascending order.

        Returns the tokens and their word ids. Fully merged words are excluded from later rounds.
        """
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = find_run_starts(word_ids)
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            merged_ids = self.products[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            merge_idx = np.searchsorted(active_idx, merge_idx)
            symbols[merge_idx] = merged_ids
            changed_idx = np.concatenate([merge_idx, merge_idx[merge_idx > 0] - 1])
            ranks[changed_idx] = self._ranks_at(changed_idx, symbols, word_ids)

        symbols, word_ids = map(np.concatenate, zip(*finished, strict=True))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = _pair_keys(symbols[positions], symbols[next_positions])
        key_idx = np.searchsorted(self.keys, keys)
        is_pair = (next_positions > positions) & (
            word_ids[next_positions] == word_ids[positions]
        )
        return np.where(
            is_pair & (self.keys[key_idx] == keys), self.ranks[key_idx], _NO_MERGE
        )


class BytePairCodec:
    """Encodes and decodes columns using the JSON definition of a BPE tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_TOKEN_OPTIONS
            if any(t[name] for t in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Only plain BPE is supported, not {model['type']} with {unsupported}"
            )

        vocabulary = self._vocabulary = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable.of(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._special).items()
        }
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

        pipeline_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        pipeline = Tokenizer.from_str(json.dumps(pipeline_config))
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        self._decoder = pipeline.decoder
        self.encode = make_column_encoder(self, config)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        null_idx = np.flatnonzero(tokens.is_null())
        offsets = lengths_to_offsets(list_lengths(ids))
        token_lists = to_list_array(
            tokens.drop_null(), np.diff(offsets - np.searchsorted(null_idx, offsets))
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())

    def encode_texts(self, texts: Sequence[str]) -> EncodedBatch:
        """Encode raw texts as token ids."""
        pieces, text_offsets, special_ids = [], [0], {}
        for text in texts:
            # The split alternates between regular text and special tokens.
            for i, segment in enumerate(self._special_pattern.split(text)):
                if i % 2:
                    special_ids[len(pieces)] = self._special[segment]
                    pieces.append(segment[0])
                else:
                    pieces += self._pieces_of(segment)
            text_offsets.append(len(pieces))
        ids, lengths = self.encode_pieces(pieces, special_ids)
        return EncodedBatch(ids, np.diff(lengths_to_offsets(lengths)[text_offsets]))

    def encode_pieces(
        self, pieces: Sequence[str], special_ids: Mapping[int, int] | None = None
    ) -> EncodedBatch:
        """Encode pre-tokenized pieces. ``special_ids`` overrides one-character pieces by index."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbols = self._symbols(code_points, "")
        symbols[offsets[1:] - 1] = self._symbols(
            code_points[offsets[1:] - 1], self._word_end
        )
        if special_ids:
            symbols[offsets[list(special_ids)]] = list(special_ids.values())
        word_ids = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        ids, word_ids = self._merges.apply(
            symbols[symbols >= 0], word_ids[symbols >= 0]
        )
        return EncodedBatch(ids, np.bincount(word_ids, minlength=len(pieces)))

    def _pieces_of(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _symbols(self, code_points: np.ndarray, suffix: str) -> np.ndarray:
        """Map each code point to its token id, or -1 if it is out of vocabulary."""
        ids = np.zeros(code_points.max(initial=0) + 1, np.int32)
        unique_codes = np.flatnonzero(np.bincount(code_points))
        ids[unique_codes] = [
            self._vocabulary.get(chr(code) + suffix, -1) for code in unique_codes
        ]
        return ids[code_points]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run such as ``aaaa``, starting with the first."""
    starts = find_run_starts(positions - np.arange(len(positions)))
    first_in_run = np.repeat(positions[starts], np.diff(starts, append=len(positions)))
    return positions[(positions - first_in_run) % 2 == 0]
