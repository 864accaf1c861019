"""Predefined queries that run each operator over the full tables in a corpus directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``conversations``. Large outputs such as token ids and cleaned text are reported as digests, which
can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.llm.bpe import encode_and_decode
from paytide.llm.chat import render_per_participant
from paytide.llm.corpus import is_held_out, read_corpus_table, read_documents
from paytide.llm.decontamination import find_contamination
from paytide.llm.jaccard import find_similar_documents
from paytide.llm.language import identify_languages, train_language_model
from paytide.llm.neighbours import build_index, find_nearest_neighbours
from paytide.llm.passages import remove_repeated_passages
from paytide.llm.pii import find_personal_data, train_span_model
from paytide.llm.pii_spans import BASE_KINDS
from paytide.llm.quality import score_quality, train_quality_model
from paytide.llm.token_files import read_token_files, write_token_files
from paytide.llm.tokenizing import WORD_TOKENIZER, get_tokenizer_path
from paytide.runtime import new_scratch_path

END_OF_DOCUMENT = 2
QUERY_STRIDE = 100
GOOD_SCORE = 0.7


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to entropy-coded token files, read them back and return the metadata."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, output_dir).drop("ids")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(build_index(vectors), queries)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts by kind and a digest of the base spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    detections = find_personal_data(docs, train_span_model(docs))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_format_structs(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and count near matches that differ by one word."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_documents(spark, data_dir), benchmark, slop=1
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_quality(docs, train_quality_model(docs, train_labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def rotated_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one chat sample per speaker, with loss mask spans."""
    samples = render_per_participant(
        read_corpus_table(spark, data_dir, "conversations")
    )
    return samples.withColumn(
        "mask", _format_structs(F.col("mask"), "start", "end")
    ).drop("messages")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    clusters = find_similar_documents(read_documents(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and output text digest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_and_decode(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as text, with colons between fields and commas between structs."""
    entries = F.transform(
        structs, lambda entry: F.concat_ws(":", *(entry[f] for f in fields))
    )
    return F.array_join(entries, ",")
