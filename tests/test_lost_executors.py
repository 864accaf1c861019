"""Tests that jobs produce the same results after all executor state is lost."""

from __future__ import annotations

import pytest
from paytide.streaming.consumer import Consumer
from tests.compare import QUERIES, assert_same_rows, run_reference_sql, collect_rows


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when executors are lost."""
    java_context = spark.sparkContext._jsc
    block_manager = java_context.env().blockManager()
    java_context.env().mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in list(java_context.getPersistentRDDs().keySet()):
        block_manager.master().removeRdd(rdd_id, True)


class ExecutorLossConsumer(Consumer):
    """Consumer that simulates executor loss between computing and writing each micro-batch."""

    def launch(self, stream, batch_handler, *args, **options):
        def handle_after_executor_loss(batch):
            simulate_executor_loss(self.spark)
            batch_handler(batch)

        return super().launch(stream, handle_after_executor_loss, *args, **options)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["catalog_listing", "client_velocity", "payments_in_usd"]
)
def test_queries_with_sampled_range_bounds_recompute_deterministically(
    spark, awkward, name
):
    result_df = QUERIES[name](spark, awkward)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(collect_rows(result_df), run_reference_sql(awkward, name))
