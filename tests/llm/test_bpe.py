"""Tests that batched byte-pair encoding exactly matches the tokenizers library."""

from __future__ import annotations

import json
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paytide.llm import word_memory
from paytide.llm.bpe import (
    BytePairCodec,
    MergeTable,
    decode_documents,
    encode_documents,
)
from paytide.llm.queries import byte_pair_round_trip
from paytide.llm.tokenizing import WORD_TOKENIZER, library_encoder, get_tokenizer_path
from tests.compare import collect_by_key, collect_values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_text,
    get_sample_dir,
    read_sample_rows,
)

TEXT_FRAGMENT_STRATEGY = st.text(max_size=8) | st.sampled_from(
    [
        " ",
        "\n",
        " ",
        "́",
        "'s",
        "aaa",
        "the",
        "İ",
        "Σ",
        "1",
        "<|endoftext|>",
        "<|",
        ".",
        "A,",
    ]
)
TEXT_LIST_STRATEGY = st.lists(
    st.lists(TEXT_FRAGMENT_STRATEGY, max_size=12).map("".join), min_size=1, max_size=5
)


@cache
def loaded(name: str = WORD_TOKENIZER) -> tuple[str, Tokenizer, BytePairCodec]:
    definition = Path(get_tokenizer_path(name)).read_text("utf-8")
    return definition, Tokenizer.from_str(definition), BytePairCodec(definition)


def round_trip_with_reference_tokenizer(
    text: str | None, name: str = WORD_TOKENIZER
) -> tuple[list[int], str]:
    tokenizer = loaded(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=150, database=None)
@given(texts=TEXT_LIST_STRATEGY)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    definition, _, codec = loaded(name)
    ids = codec.encode(pa.array(texts))
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True))
    assert actual == [round_trip_with_reference_tokenizer(text, name) for text in texts]
    assert library_encoder(definition)(pa.array(texts)) == ids


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_memory, "_SLOT_BITS", 3)
    monkeypatch.setattr(word_memory, "_ROOM_FOR_IDS", 600)
    codec = BytePairCodec(Path(get_tokenizer_path(WORD_TOKENIZER)).read_text("utf-8"))
    shared_prefix_texts = [
        " ".join("a" * n + suffix for n in range(30))
        for suffix in ("b", "c", "\0", "\x17", "")
    ]
    for text in [
        *(generate_random_text(seed, 99) for seed in (1, 2, 1, 3, 2)),
        *shared_prefix_texts,
    ]:
        assert (
            codec.encode(pa.array([text]))[0].as_py()
            == round_trip_with_reference_tokenizer(text)[0]
        )


def test_latin_character_encoding_matches_reference_tokenizer():
    texts = [f"{c} a{c}b 1{c}2 ?{c}! '{c} {c}{c}'S" for c in map(chr, range(0x250))]
    assert loaded()[2].encode(pa.array(texts)).to_pylist() == [
        round_trip_with_reference_tokenizer(text)[0] for text in texts
    ]


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    table = MergeTable.of([(0, 0, 1), (1, 0, 2)])
    symbols, word_indices = table.apply(
        np.zeros(8, np.int32), np.array([0, 0, 0, 0, 0, 1, 2, 2])
    )
    assert (symbols.tolist(), word_indices.tolist()) == ([1, 2, 0, 1], [0, 0, 1, 2])


def test_rejects_unsupported_tokenizer_definitions():
    definition = json.loads(loaded()[0])
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(json.dumps(definition))
    with pytest.raises(ValueError, match="later merge"):
        MergeTable.of([(1, 0, 2), (0, 0, 1)])


def test_decode_skips_null_and_unknown_ids():
    ids = pa.array([None, [], [0, None, -1, 10**6, 1]], pa.list_(pa.int32()))
    assert loaded()[2].decode(ids).to_pylist() == ["", "", '! "']


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_encodes_and_decodes_edge_case_documents(spark, rows):
    path = get_tokenizer_path(WORD_TOKENIZER)
    result_df = decode_documents(
        encode_documents(documents(spark, rows, clashing=True), path), path
    )
    actual = collect_values(result_df, "doc_id", "ids", "decoded")
    assert Counter(map(repr, actual)) == Counter(
        repr((i, *round_trip_with_reference_tokenizer(text))) for i, text in rows
    )


def test_round_trip_query_digests_match_reference_tokenizer(spark):
    results_by_id = collect_by_key(
        byte_pair_round_trip(spark, get_sample_dir("sf0.001")), "doc_id"
    )
    for row in read_sample_rows("documents", "sf0.001"):
        ids, decoded = round_trip_with_reference_tokenizer(row["text"])
        assert results_by_id.pop(row["doc_id"]) == {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(np.array(ids, "<u4")).hexdigest(),
            "decoded_sha256": sha256(decoded.encode()).hexdigest(),
        }
    assert not results_by_id
