"""Balanced shards of a corpus through fixed virtual slots.

Each record's key hashes into one of ``SLOTS`` virtual slots, for good.  A small
versioned map says which shard holds which slot.  ``plan_map`` lays out a first
map from the bytes per slot; ``rebalance`` edits it when the corpus or the
number of shards has changed, moving few slots.  Records never move between
slots, so only the moved slots' records are rewritten.  ``save_map`` appends each
version to a table, and ``place`` follows one of them.

Law kept: the shards' byte totals are near equal, up to the size of one slot.

Edge cases: a null text has no bytes but still takes ``ROW_BYTES``; null keys
share a slot; an empty corpus gives no rows and an even map.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
ROW_BYTES = 16


def slot_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def record_size(text: Column) -> Column:
    """Bytes that a record takes in its shard."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def slot_bytes(records: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot of records with columns vslot and size; at most ``SLOTS`` numbers."""
    return {r["vslot"]: r["size"] for r in records.groupBy("vslot").agg(F.sum("size").alias("size")).collect()}


def plan_map(sizes: dict[int, int], shards: int) -> list[int]:
    """Shard of every slot: the largest slots first, each to the emptiest shard."""
    return rebalance([-1] * SLOTS, sizes, shards)


def rebalance(slot_map: list[int], sizes: dict[int, int], shards: int, slack: float = 0.001) -> list[int]:
    """The next version of a map for changed sizes or another number of shards.

    A shard keeps its slots, the largest first, while they fit into an equal
    share plus ``slack``; the rest go to the emptiest shards.
    """
    room = sum(sizes.values()) / shards * (1 + slack)
    load, new, homeless = [0] * shards, list(slot_map), []
    for slot in sorted(range(len(slot_map)), key=lambda s: (-sizes.get(s, 0), s)):
        shard, size = slot_map[slot], sizes.get(slot, 0)
        if 0 <= shard < shards and load[shard] + size <= room:
            load[shard] += size
        else:
            homeless.append(slot)
    emptiest = [(n, shard) for shard, n in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in homeless:
        n, shard = emptiest[0]
        new[slot] = shard
        heapq.heapreplace(emptiest, (n + sizes.get(slot, 0), shard))
    return new


def map_frame(spark: SparkSession, slot_map: list[int], version: int = 1) -> DataFrame:
    """A map as a table: version, vslot, shard."""
    slots = spark.range(len(slot_map)).select(F.col("id").cast("int").alias("vslot"))
    shard = F.element_at(F.lit(slot_map), F.col("vslot") + 1)
    return slots.select(F.lit(version).alias("version"), "vslot", shard.alias("shard"))


def _versions(spark: SparkSession, path: str) -> set[int]:
    try:
        return {r[0] for r in spark.read.parquet(path).select("version").distinct().collect()}
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def save_map(spark: SparkSession, path: str, slot_map: list[int], version: int | None = None) -> DataFrame:
    """Append a version to the table of maps at ``path``, and return the table with all versions.

    It gets the next number unless ``version`` gives one, which must be new.
    """
    known = _versions(spark, path)
    if version in known:
        raise ValueError(f"version {version} of the slot map exists")
    version = max(known, default=0) + 1 if version is None else version
    map_frame(spark, slot_map, version).coalesce(1).write.mode("append").parquet(path)  # one row per virtual slot
    return spark.read.parquet(path)


def place(records: DataFrame, slot_map: DataFrame, order: str, version: int | None = None) -> DataFrame:
    """Shard and position of each record; positions run from 0 without gaps in each shard.

    ``slot_map`` may hold several versions; the latest counts unless ``version`` names one.
    Records are numbered within their virtual slot, and slots of a shard follow
    one another, so no task orders a whole shard.
    """
    if version is None:
        slot_map = slot_map.join(F.broadcast(slot_map.agg(F.max("version").alias("version"))), "version")
    else:
        slot_map = slot_map.where(F.col("version") == version)
    counts = records.groupBy("vslot").count().join(slot_map, "vslot")
    before = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("vslot", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    # Only rows that are equal in every column tie, so a task that runs again numbers alike.
    total_order = [order, *[c for c in records.columns if c not in (order, "vslot")]]
    within = F.row_number().over(Window.partitionBy("vslot").orderBy(*total_order)) - 1
    return (
        records.withColumn("within", within)
        .join(F.broadcast(starts), "vslot")  # one row per virtual slot
        .withColumn("position", F.col("start") + F.col("within"))
        .drop("start", "within")
    )
