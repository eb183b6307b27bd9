"""Sharding by rendezvous hashing: every record goes to the shard that draws highest for its key.

A record's draw for a shard depends on nothing but the two, so adding a shard
moves records only into the new one, and removing one moves only its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_GROUPS = 4096


def rendezvous_shard(key: str, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the record; a shard's share follows its weight.

    A null key is a key like any other.  A shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 or not math.isfinite(w) for w in weights):
        raise ValueError("weights must be finite, not negative, and at least one above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.lit(shard)), 11)
            uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
            draws.append(F.struct((F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def place_records(
    df: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Size, checksum, shard and slot of every record.

    Returns the key, ``size`` (bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2, ... within the shard, in a fixed random
    order) and ``grown_shard``, the shard under the weights ``grown`` or null.
    A null text has no bytes.  Equal keys share a shard and keep a slot each.
    Other columns of ``df`` play no part.

    Slots are numbered in up to 4096 groups a shard, so no task sorts a shard.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = df.select(
        F.col(key),
        (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        (rendezvous_shard(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    ).withColumn("_order", F.xxhash64(F.lit("slot"), F.col(key), F.col("text_crc32")))
    placed = placed.withColumn("_group", F.pmod("_order", F.lit(SLOT_GROUPS)))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_group").orderBy("_order", key, "text_crc32", "size")
    return (
        placed.withColumn("_row", F.row_number().over(within))
        .join(starts, ["shard", "_group"])
        .select(key, "size", "text_crc32", "shard", (F.col("_start") + F.col("_row") - 1).alias("slot"), "grown_shard")
    )


def write_shards(df: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write whole records to one folder a shard below ``path``; a column ``shard`` of ``df`` is replaced."""
    df.withColumn("shard", rendezvous_shard(key, weights)).write.partitionBy("shard").parquet(path)
