"""Five-stage preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns. Empty input produces empty output, and extra columns
pass through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.llm.bpe import encode_and_decode
from paytide.llm.corpus import is_held_out, read_corpus_table, read_documents
from paytide.llm.decontamination import drop_contaminated
from paytide.llm.jaccard import drop_near_duplicates
from paytide.llm.language import filter_by_language, train_language_model
from paytide.llm.pii import redact_personal_data, train_span_model
from paytide.llm.tokenizing import WORD_TOKENIZER, get_tokenizer_path
from paytide.runtime import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language well.

    The model is trained on rows labeled with ``lang``; unlabeled rows are scored like any other.
    If no rows are labeled, there are no known languages and the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs.filter(~is_held_out())))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, and recompute ``n_chars`` if present."""
    redacted = redact_personal_data(docs, train_span_model(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids``, with SHA-256 hashes of the ids and the decoded text.

    Null or empty text produces no ids.
    """
    encoded = encode_and_decode(
        docs.select("doc_id", "text"), get_tokenizer_path(WORD_TOKENIZER)
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
