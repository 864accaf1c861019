"""Mask client ids and phone numbers in payments using keyed tokenization and encryption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.functions.crypto import derive_key, hmac_sha256

_TOKEN_COLUMNS = {"phone": "phone_token", "client_id": "client_token"}


def pseudonymize(payments: DataFrame, secret: str) -> DataFrame:
    """Replace client ids and phone numbers with deterministic tokens for grouping and joining."""
    tokens = {
        column: hmac_sha256(
            payments.sparkSession, derive_key(secret, token_column), F.col(column)
        )
        for column, token_column in _TOKEN_COLUMNS.items()
    }
    return payments.withColumns(tokens).withColumnsRenamed(_TOKEN_COLUMNS)


def encrypt_phones(payments: DataFrame, secret: str) -> DataFrame:
    """Replace ``phone`` with ``phone_cipher``, hex-encoded non-deterministic AES-GCM ciphertext."""
    ciphertext = F.aes_encrypt(
        F.col("phone").cast("binary"), _derive_row_key(payments, secret), F.lit("GCM")
    )
    return payments.withColumn("phone", F.hex(ciphertext)).withColumnRenamed(
        "phone", "phone_cipher"
    )


def decrypt_phones(encrypted: DataFrame, secret: str) -> DataFrame:
    """Decrypt ``phone_cipher`` into a ``phone`` column.

    The result is null if the secret is wrong, or the ciphertext was altered or belongs to another
    payment.
    """
    plaintext = F.try_aes_decrypt(
        F.unhex("phone_cipher"), _derive_row_key(encrypted, secret), F.lit("GCM")
    )
    return encrypted.withColumn("phone", plaintext.cast("string"))


def _derive_row_key(df: DataFrame, secret: str) -> Column:
    """Derive a key per payment, since random GCM nonces are safe for only 2^32 uses of a key."""
    master_key = derive_key(secret, "phone_cipher")
    return F.unhex(hmac_sha256(df.sparkSession, master_key, F.col("transaction_id")))
