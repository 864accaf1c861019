"""Entry points that run the privacy jobs against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide import trial
from paytide.privacy import erasure, masking
from paytide.runtime import new_scratch_path
from paytide.schemas import PAYMENTS
from paytide.sources.warehouse import read_table_repartitioned


def client_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the erasure requests and return a receipt per client."""
    output = new_scratch_path(spark, "erased")
    return erasure.erase_clients(
        trial.create_scratch_warehouse(spark, data_dir), data_dir, output
    )


def pseudonymize_payments(
    spark: SparkSession, data_dir: str, secret: str = trial.PUBLIC_SECRET
) -> DataFrame:
    """Write and return a copy of the payments with tokenized client ids and phone numbers."""
    return _write_and_read_back(
        masking.pseudonymize(
            read_table_repartitioned(spark, data_dir, PAYMENTS), secret
        )
    )


def encrypt_phone_numbers(
    spark: SparkSession, data_dir: str, secret: str = trial.PUBLIC_SECRET
) -> DataFrame:
    """Write payments with encrypted phone numbers and return each ciphertext and its plaintext."""
    encrypted = _write_and_read_back(
        masking.encrypt_phones(
            read_table_repartitioned(spark, data_dir, PAYMENTS), secret
        )
    )
    decrypted = masking.decrypt_phones(encrypted, secret)
    return decrypted.select(
        "transaction_id", "phone_cipher", F.col("phone").alias("phone_restored")
    )


def _write_and_read_back(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "masked-payments")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
