"""Assignment of rows to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone: no ring table.
With one more shard, only the rows that belong there move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fadewatch.llm.tables import stored

#: Multiplier of the linear congruential generator that drives the jumps.
JUMP_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards of unsigned 64-bit keys; all keys jump together until each has landed."""
    state = keys.astype(np.uint64)
    landed = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(JUMP_MULTIPLIER) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = ((landed[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = target < shards
        moving = moving[inside]
        landed[moving] = target[inside]
    return landed


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a bigint key, which is hashed first so that dense ids spread evenly."""
    if shards < 1:
        raise ValueError("shards must be positive")

    @F.pandas_udf("int")
    def land(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return land(F.xxhash64(key))


def shard(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Rows are numbered
    within the tasks that read them, and each task's numbers start after those
    of the tasks before it, so that neither a large shard nor a key that holds
    many rows meets in one task.  Null keys form one key.  Repeated rows get
    slots of their own.  Pass only columns that are needed: the rows are stored once.
    """
    part, order = "_part", "_order"
    placed = stored(
        rows.withColumns({
            "shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1),
            part: F.spark_partition_id(), order: F.monotonically_increasing_id(),
        }),
        "placed",
    )
    counts = placed.groupBy("shard", part).count()
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", part).orderBy(order)
    return (
        placed.withColumn("_rank", F.row_number().over(within).cast("long") - 1)
        .join(starts, ["shard", part])
        .select(*rows.columns, "shard", "grown_shard", (F.col("_rank") + F.col("_start")).alias("slot"))
    )
