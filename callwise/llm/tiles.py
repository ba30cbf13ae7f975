"""Splitting large groups of a similarity join without losing a pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_tiles(rows: DataFrame, key: str, item: str, limit: int) -> DataFrame:
    """Adds ``chunk`` and ``tile`` such that all rows of a (key, tile) fit in one task.

    A key with at most ``limit`` rows is one tile. The rows of a larger one are dealt by
    ``item`` into chunks of about ``limit``; each row goes to a tile for its chunk alone and
    one for its chunk with each other chunk. So every two rows of a key meet: in (c, c) if
    they share chunk c, in exactly one tile otherwise. Keys over the limit are at most
    rows / limit in number, which keeps their table small enough to broadcast.
    """
    large = (rows.groupBy(key).count().where(F.col("count") > limit)
             .select(key, F.ceil(F.col("count") / limit).cast("int").alias("chunks")))
    dealt = rows.join(F.broadcast(large), key, "left").withColumns({
        "chunks": F.coalesce("chunks", F.lit(1))}).withColumn("chunk", F.pmod(F.xxhash64(item), "chunks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.struct(F.least("chunk", other).alias("low"), F.greatest("chunk", other).alias("high")))
    return dealt.withColumn("tile", F.explode(pairs)).drop("chunks")
