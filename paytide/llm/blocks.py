"""Cogroup two DataFrames by key in size-bounded blocks, regardless of key skew."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.llm.batches import prepare_workers
from paytide.operators.joins import broadcast_if_small
from paytide.runtime import materialize


@dataclass(frozen=True)
class JoinSide:
    """One side of a blocked cogroup. ``rows`` is scanned twice, so it should be cheap to read.

    ``load`` is the fraction of a block that a row occupies. ``row_id`` identifies it within a key.
    """

    rows: DataFrame
    row_id: Column | str
    load: Column


def cogroup_in_blocks(
    join_key: str,
    build: JoinSide,
    probe: JoinSide,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func(build, probe)`` to blocks, covering each same-key pair of rows exactly once.

    A key that exceeds one block is salted into several on either side, with one call per pair of
    blocks. No rows are dropped. Either table may be empty.
    """
    loads = build.rows.select(
        join_key, build.load.alias("stored"), F.lit(0.0).alias("visiting")
    )
    loads = loads.union(probe.rows.select(join_key, F.lit(0.0), probe.load))
    block_counts = loads.groupBy(join_key).agg(
        F.ceil(F.sum("stored")).alias("n_stored"),
        F.ceil(F.sum("visiting")).alias("n_visiting"),
    )
    skewed_keys = materialize(
        block_counts.filter(F.greatest("n_stored", "n_visiting") > 1)
    )
    skewed_keys = broadcast_if_small(skewed_keys)

    def group_by_block(side: JoinSide, side_name: str, other_name: str):
        n_blocks, n_other_blocks = (
            F.greatest(f"n_{name}", F.lit(1)) for name in (side_name, other_name)
        )
        salted = (
            side.rows.join(skewed_keys, join_key, "left")
            .withColumn(f"{side_name}_block", F.pmod(F.xxhash64(side.row_id), n_blocks))
            .withColumn(
                f"{other_name}_block",
                F.explode(F.sequence(F.lit(0), n_other_blocks - 1)),
            )
            .drop("n_stored", "n_visiting")
        )
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        return salted.toDF(*salted.columns).groupBy(
            join_key, "stored_block", "visiting_block"
        )

    prepare_workers(build.rows.sparkSession)
    left = group_by_block(build, "stored", "visiting")
    right = group_by_block(probe, "visiting", "stored")
    return left.cogroup(right).applyInArrow(lambda lhs, rhs: func(lhs, rhs), schema)
