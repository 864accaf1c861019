"""Convert streamed payments to USD using the latest streamed rate as of each transaction.

Either side may arrive first or arbitrarily late, which a watermarked stream-stream join does not
support. Each payment is converted immediately with the quotes received so far, and recomputed if a
more recent applicable quote arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytide.domain import XOF
from paytide.functions.times import day_of, expand_days
from paytide.ingest.decode import filter_valid_rates
from paytide.operators.rows import collect_distinct_days, union_by_name
from paytide.reports.rates import filter_currency_pair, usd_amount, with_effective_rate
from paytide.schemas import FX_RATES, MONEY, RATE, TIMESTAMP, Table
from paytide.sources.topics import Topic
from paytide.streaming.consumer import Consumer, MicroBatch
from paytide.streaming.dedup import first_payments

CONVERSIONS = Table.of(
    "conversions",
    key=("transaction_id",),
    time="txn_ts",
    transaction_id="string",
    txn_ts=TIMESTAMP,
    amount=MONEY,
    rate=RATE,
    rate_at=TIMESTAMP,
    amount_usd="decimal(20,2)",
)
_QUOTES = Table(
    "quotes", FX_RATES.pick("collected_at", "rate"), time_column="collected_at"
)


def start_usd_conversion(
    consumer: Consumer,
    payment_topic: Topic,
    rate_topic: Topic,
    max_age: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Maintain a table of XOF payments converted at the latest quote no older than ``max_age``.

    Each batch recomputes only the days of its payments and the days its quotes can apply to.
    """
    conversions_table = consumer.keyed_table(CONVERSIONS)
    quotes_table = consumer.append_table(_QUOTES)

    def process_batch(batch: MicroBatch) -> None:
        is_payment = F.col("transaction_id").isNotNull()
        new_payments_df = batch.rows.filter(is_payment).select(
            "transaction_id", "txn_ts", "amount"
        )
        new_quotes_df = batch.rows.filter(~is_payment)
        quotes_table.append(new_quotes_df, batch.name)

        quote_days = collect_distinct_days(new_quotes_df, day_of("collected_at"))
        affected_days = {
            *collect_distinct_days(new_payments_df, day_of("txn_ts")),
            *expand_days(quote_days, max_age),
        }
        candidate_quotes_df = quotes_table.read(expand_days(affected_days, -max_age))
        affected_df = union_by_name(
            [
                new_payments_df,
                conversions_table.read(affected_days).select(new_payments_df.columns),
            ]
        )
        conversions_table.replace(
            _convert_to_usd(affected_df, candidate_quotes_df, max_age), batch.number
        )

    payments_df = first_payments(
        consumer.payments(payment_topic), ["txn_ts", "amount", "currency"]
    )
    input_streams = [
        payments_df.filter(F.col("currency") == XOF).select(
            "transaction_id", "txn_ts", "amount"
        ),
        filter_currency_pair(filter_valid_rates(consumer.rates(rate_topic))).select(
            *_QUOTES.columns
        ),
    ]
    return consumer.launch(
        union_by_name(input_streams), process_batch, large_state=True
    )


def _convert_to_usd(
    payments_df: DataFrame, quotes_df: DataFrame, max_age: timedelta
) -> DataFrame:
    is_fresh = F.col("rate_at") >= F.col("txn_ts") - max_age
    with_rate_df = with_effective_rate(payments_df, quotes_df).withColumns(
        {name: F.when(is_fresh, F.col(name)) for name in ("rate", "rate_at")}
    )
    return with_rate_df.withColumn("amount_usd", usd_amount())
