"""Read and write a tokenized corpus as entropy-coded binary files, sorted by ascending ``doc_id``.

Directory layout (all numbers are little-endian):

- ``frequencies.bin``: one frame with the u32 frequency of each token id across the whole corpus.
- ``tokens-START.rans``: frames of whole documents, beginning at global token offset START. Each
  frame contains its token offset i64 and document count i64; for each document, its ``doc_id``
  i64, token count u32 and ``has_id`` flag u32; then one ``rans`` block.
- ``manifest``: a Parquet table with one row per frame, written last. Readers use it to decode
  frames in parallel and to skip orphaned files from failed tasks.

A frame consists of the magic bytes ``rANS``, the payload CRC-32 u32, the payload length u64 and
the payload. Tasks access the directory via Arrow filesystems: local or mounted, HDFS, S3 and GCS.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paytide.llm import rans
from paytide.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    split_lists,
    split_text_batches,
)
from paytide.llm.corpus import sanitized_text
from paytide.llm.tokenizing import library_encoder, broadcast_tokenizer
from paytide.operators.rows import with_duplicate_salt
from paytide.runtime import materialize, release_shuffles, short_lived_tables
from paytide.sources import files

_MAGIC = b"rANS"
_FRAME_HEADER = struct.Struct("<4sIQ")
_DOCUMENTS_HEADER = struct.Struct("<qq")
_DOCUMENT_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "<u4")]
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
    }
)
_SPOOL_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "counts": pa.list_(pa.int64()),
    }
)
_MANIFEST, _SPOOL = map(from_arrow_schema, (_MANIFEST_SCHEMA, _SPOOL_SCHEMA))
_FRAMES_PER_TASK = 64


class _Document(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each row, append ``end_id`` and write the token ids to a new or empty directory.

    Null or empty text is stored as just ``end_id``. Duplicate rows are preserved. Rows with the
    same ``doc_id`` are ordered by text hash, and rows with a null ``doc_id`` sort last. Each block
    holds about ``block_ids`` tokens, but a document is never split across blocks.
    """
    spark = docs.sparkSession
    if not 0 <= end_id <= rans.MAX_ID:
        raise ValueError(f"Ids must lie between 0 and {rans.MAX_ID}")
    if files.glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")

    salted_docs = with_duplicate_salt(
        docs.select(F.col("doc_id").cast("bigint"), "text")
    )
    sorted_docs = salted_docs.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text"), "copy"
    )
    sorted_docs = sorted_docs.select("doc_id", sanitized_text())
    tokenizer = broadcast_tokenizer(spark, tokenizer_path, library_encoder)
    tokenize = partial(_tokenize_shard, tokenizer, end_id)
    with short_lived_tables():
        # Encoding needs the frequency table up front. Tokenization is expensive, so run it once.
        spool = materialize(map_batches(sorted_docs, tokenize, _SPOOL))
        release_shuffles(spark)
        shard_stats = spool.where(F.isnull("start"))
        frequencies = _build_frequency_bytes(shard_stats)
        files.write_bytes(spark, f"{folder}/frequencies.bin", _pack_frame(frequencies))

        shard_sizes = dict(sorted(shard_stats.select("shard", "n_tokens").collect()))
        shard_starts = dict(
            zip(
                shard_sizes,
                lengths_to_offsets(list(shard_sizes.values())).tolist(),
                strict=False,
            )
        )
        metadata_bc = spark.sparkContext.broadcast((frequencies, shard_starts))
        write_partition = partial(
            _write_files, files.qualify_path(spark, folder), metadata_bc, block_ids
        )
        manifest = map_batches(
            spool.where(F.isnotnull("start")).drop("counts"), write_partition, _MANIFEST
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Decode ``(doc_id, start, n_tokens, ids_crc32, ids)`` for each stored document.

    ``start`` is the document's global token offset. If ``doc_ids`` (an inclusive range) is given,
    only the sections containing those documents are decoded. Corrupt data fails the job.
    """
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    if doc_ids is not None:
        min_id, max_id = doc_ids
        manifest = manifest.where(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
    frequencies = _unpack_frame(files.read_bytes(spark, f"{folder}/frequencies.bin"))
    frequencies_bc = spark.sparkContext.broadcast(frequencies)
    n_partitions = max(
        manifest.count() // _FRAMES_PER_TASK, 2 * spark.sparkContext.defaultParallelism
    )
    return map_batches(
        manifest.repartition(n_partitions),
        partial(
            _read_frames, files.qualify_path(spark, folder), frequencies_bc, doc_ids
        ),
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>",
    )


def _tokenize_shard(tokenizer: Broadcast, end_id: int, batches: Batches) -> Batches:
    """Yield one row per document with a shard-relative ``start``, then a row of shard totals."""
    shard = TaskContext.get().partitionId()
    token_offset = 0
    counts = np.zeros(rans.MAX_ID + 1, np.int64)
    for batch in split_text_batches(batches):
        encoded = tokenizer.value.built(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        counts[: ids.max() + 1] += np.bincount(ids)
        ids = ids.astype(f"<u{np.min_scalar_type(ids.max()).itemsize}")
        yield _build_spool_batch(
            shard=np.full(len(batch), shard),
            doc_id=batch["doc_id"],
            start=token_offset + offsets[:-1],
            n_tokens=np.diff(offsets),
            ids=[ids[start:end].tobytes() for start, end in pairwise(offsets.tolist())],
        )
        token_offset += len(ids)
    yield _build_spool_batch(
        shard=[shard], n_tokens=[token_offset], counts=[np.trim_zeros(counts, "b")]
    )


def _build_spool_batch(**columns) -> pa.RecordBatch:
    nulls = [None] * len(columns["shard"])
    arrays = [
        pa.array(columns.get(field.name, nulls), field.type) for field in _SPOOL_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_SPOOL_SCHEMA)


def _build_frequency_bytes(shard_stats: DataFrame) -> bytes:
    def sum_counts(batches: Batches) -> Batches:
        totals = np.zeros(rans.MAX_ID + 1, np.int64)
        for counts in (
            row for batch in batches for row in split_lists(batch["counts"])
        ):
            totals[: len(counts)] += counts
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    counts = map_batches(
        shard_stats.select("counts"), sum_counts, "id bigint, n bigint"
    )
    totals = counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    table = rans.FrequencyTable.from_counts(np.bincount(totals["id"], totals["n"]))
    return table.frequencies.astype("<u4").tobytes()


def _write_files(
    folder: str, shared: Broadcast, block_ids: int, batches: Batches
) -> Batches:
    """Write one file per contiguous run of documents. Task retries produce identical bytes."""
    frequencies, shard_starts = shared.value
    table = rans.FrequencyTable(np.frombuffer(frequencies, "<u4"))
    file_system, path = _resolve_filesystem(folder)
    for run_start, run in groupby(
        _iter_document_runs(batches, shard_starts), key=itemgetter(0)
    ):
        file_name = f"tokens-{run_start:016d}.rans"
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        entries = []
        with file_system.open_output_stream(temp_path) as output:
            for _, block in groupby(
                run, key=lambda item: (item[1].start - item[0]) // block_ids
            ):
                documents = [document for _, document in block]
                frame = _pack_frame(_encode_documents(documents, table))
                entries.append(
                    _build_manifest_entry(file_name, output.tell(), frame, documents)
                )
                output.write(frame)
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)


def _iter_document_runs(
    batches: Batches, shard_starts: dict[int, int]
) -> Iterator[tuple[int, _Document]]:
    """Yield each document, keyed by the starting token offset of its contiguous run."""
    run_start = expected_start = None
    for batch in batches:
        for shard, doc_id, offset, n_tokens, packed_ids in zip(
            *batch.columns, strict=True
        ):
            start = shard_starts[shard.as_py()] + offset.as_py()
            id_bytes = packed_ids.as_py()
            ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // n_tokens.as_py()}")
            run_start = run_start if start == expected_start else start
            expected_start = start + len(ids)
            yield run_start, _Document(doc_id.as_py(), start, ids)


def _build_manifest_entry(
    file_name: str, offset: int, frame: bytes, documents: list[_Document]
) -> dict:
    doc_ids = [document.doc_id for document in documents if document.doc_id is not None]
    return {
        "file": file_name,
        "offset": offset,
        "n_bytes": len(frame),
        "start": documents[0].start,
        "n_tokens": sum(len(document.ids) for document in documents),
        "first_doc_id": min(doc_ids, default=None),
        "last_doc_id": max(doc_ids, default=None),
    }


def _encode_documents(documents: list[_Document], table: rans.FrequencyTable) -> bytes:
    index = [
        (doc_id or 0, len(ids), doc_id is not None) for doc_id, _, ids in documents
    ]
    return (
        _DOCUMENTS_HEADER.pack(documents[0].start, len(documents))
        + np.array(index, _DOCUMENT_INDEX_DTYPE).tobytes()
        + rans.encode_block(
            np.concatenate([document.ids for document in documents]), table
        )
    )


def _read_frames(
    folder: str,
    frequencies: Broadcast[bytes],
    doc_ids: tuple[int, int] | None,
    batches: Batches,
) -> Batches:
    table = rans.FrequencyTable(np.frombuffer(frequencies.value, "<u4"))
    file_system, path = _resolve_filesystem(folder)
    for batch in batches:
        for entry in batch.to_pylist():
            with file_system.open_input_file(f"{path}/{entry['file']}") as source:
                frame = source.read_at(entry["n_bytes"], entry["offset"])
            yield from _decode_documents(_unpack_frame(frame), table, doc_ids)


def _decode_documents(
    payload: bytes, table: rans.FrequencyTable, doc_ids: tuple[int, int] | None
) -> Batches:
    start, n_documents = _DOCUMENTS_HEADER.unpack_from(payload)
    index = np.frombuffer(
        payload, _DOCUMENT_INDEX_DTYPE, n_documents, _DOCUMENTS_HEADER.size
    )
    block = payload[_DOCUMENTS_HEADER.size + index.nbytes :]
    offsets = lengths_to_offsets(index["n_tokens"])
    if doc_ids is not None:
        non_null_ids = index["doc_id"][index["has_id"] == 1]
        first = np.searchsorted(non_null_ids, doc_ids[0])
        end = np.searchsorted(non_null_ids, doc_ids[1], "right")
        if first >= end:
            return
        index = index[first:end]
        offsets = offsets[first : end + 1]
    ids = rans.decode_block(block, table, int(offsets[0]), int(offsets[-1]))
    bounds = pairwise((offsets - offsets[0]).tolist())
    yield pa.record_batch(
        {
            "doc_id": pa.array(index["doc_id"].copy(), mask=index["has_id"] == 0),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [rans.checksum(ids[first:end]) for first, end in bounds],
            "ids": to_list_array(ids, np.diff(offsets)),
        }
    )


def _pack_frame(payload: bytes) -> bytes:
    return _FRAME_HEADER.pack(_MAGIC, zlib.crc32(payload), len(payload)) + payload


def _unpack_frame(frame: bytes) -> bytes:
    payload = frame[_FRAME_HEADER.size :]
    if frame != _pack_frame(payload):
        raise rans.CorruptDataError("A frame does not match its checksum")
    return payload


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
