"""Commands that protect personal data."""

from __future__ import annotations

from paytide.cli.options import Invocation, command
from paytide.plans.snapshot import copy_tables
from paytide.privacy import erasure, masking
from paytide.schemas import DAILY_STATS, FX_RATES, PAYMENTS, PRODUCTS


@command("--data", "--warehouse", "--output")
def erase(job: Invocation) -> None:
    """Write a new warehouse seed that excludes the clients in the erasure_requests table."""
    erasure.erase_clients(job.warehouse, job.args.data, job.args.output)
    copy_tables(job.warehouse, (FX_RATES, PRODUCTS, DAILY_STATS), job.args.output)


@command("--warehouse", "--secret-file", "--output")
def pseudonymize(job: Invocation) -> None:
    """Write a copy of the payments with client ids and phone numbers replaced by tokens."""
    pseudonymized = masking.pseudonymize(job.warehouse.read(PAYMENTS), job.args.secret)
    pseudonymized.write.parquet(job.args.output)


@command("--warehouse", "--secret-file", "--output")
def encrypt_phones(job: Invocation) -> None:
    """Write a copy of the payments with encrypted phone numbers."""
    encrypted = masking.encrypt_phones(job.warehouse.read(PAYMENTS), job.args.secret)
    encrypted.write.parquet(job.args.output)


@command("--encrypted", "--secret-file", "--save")
def decrypt_phones(job: Invocation) -> None:
    """Read an encrypted copy of the payments and decrypt its phone numbers."""
    job.present(
        masking.decrypt_phones(
            job.spark.read.parquet(job.args.encrypted), job.args.secret
        )
    )
