"""Tests for lossless token file round trips and corruption detection."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from paytide.llm import rans
from paytide.llm.queries import token_file_round_trip
from paytide.llm.token_files import read_token_files, write_token_files
from paytide.llm.tokenizing import WORD_TOKENIZER, get_tokenizer_path
from tests.compare import collect_values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_sample_dir,
    read_sample_rows,
)
from tests.llm.test_bpe import round_trip_with_reference_tokenizer

TOKENS_PER_SECTION = rans.MAX_LANES * rans.STEPS_PER_SECTION


def generate_skewed_ids(n: int) -> tuple[np.ndarray, rans.FrequencyTable]:
    ids = np.random.default_rng(n).zipf(1.3, n) % 70_000
    return ids, rans.FrequencyTable.from_counts(np.bincount(ids))


@pytest.mark.parametrize(
    "n", [0, 1, 511, 513, 10_001, TOKENS_PER_SECTION, TOKENS_PER_SECTION + 1]
)
def test_block_of_any_length_round_trips(n):
    ids, table = generate_skewed_ids(n)
    assert np.array_equal(rans.decode_block(rans.encode_block(ids, table), table), ids)


@pytest.mark.parametrize("counts", [[0, 5], [10**15, 1]])
def test_ids_with_extreme_probabilities_round_trip(counts):
    ids = np.ones(2_000, int)
    table = rans.FrequencyTable.from_counts(np.array(counts))
    assert np.array_equal(rans.decode_block(rans.encode_block(ids, table), table), ids)


def test_encoded_size_is_within_three_percent_of_entropy():
    ids, table = generate_skewed_ids(TOKENS_PER_SECTION)
    entropy_bits = -np.log2(np.bincount(ids)[ids] / len(ids)).sum()
    assert entropy_bits < 8 * len(rans.encode_block(ids, table)) < 1.03 * entropy_bits


def test_sections_are_decoded_and_verified_independently():
    ids, table = generate_skewed_ids(2 * TOKENS_PER_SECTION + 77)
    block = bytearray(rans.encode_block(ids, table))
    # Simulate corruption by flipping a bit in the first section's encoded words.
    block[len(block) // 4] ^= 1
    assert np.array_equal(
        rans.decode_block(block, table, TOKENS_PER_SECTION + 5),
        ids[TOKENS_PER_SECTION + 5 :],
    )
    with pytest.raises(rans.CorruptDataError):
        rans.decode_block(block, table, 0, 10)


def test_stores_edge_case_rows_in_order_and_detects_corruption(spark, tmp_path):
    output_dir = tmp_path / "my tokens"
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    write_token_files(
        docs_df, str(output_dir), tokenizer_path, end_id=70_000, block_ids=300
    )

    stored_rows = sorted(
        collect_values(
            read_token_files(spark, str(output_dir)), "start", "doc_id", "ids"
        )
    )
    start_offsets, doc_ids, ids = zip(*stored_rows, strict=True)
    expected = [
        (doc_id, (*round_trip_with_reference_tokenizer(text)[0], 70_000))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(zip(doc_ids, map(tuple, ids), strict=True)) == Counter(expected)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(start_offsets) == [0, *accumulate(map(len, ids[:-1]))]
    filtered_rows = collect_values(
        read_token_files(spark, str(output_dir), (3, 8)), "start", "doc_id", "ids"
    )
    assert sorted(filtered_rows) == [
        row for row in stored_rows if row[1] in range(3, 9)
    ]

    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), tokenizer_path, end_id=2)
    # Simulate corruption by truncating the first file.
    first_file = min(output_dir.glob("*.rans"))
    first_file.write_bytes(first_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="does not match its checksum"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_query_assigns_contiguous_token_offsets_across_files(spark):
    expected, offset = [], 0
    for row in sorted(
        read_sample_rows("documents", "sf0.001"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*round_trip_with_reference_tokenizer(row["text"])[0], 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    result_df = token_file_round_trip(spark, get_sample_dir("sf0.001"))
    assert (
        sorted(collect_values(result_df, "doc_id", "start", "n_tokens", "ids_crc32"))
        == expected
    )
